"""Accepted polls whose file never reached the raw zone in time.

Responses and the zone's write log are read as streams and meet by file key in
the streaming state. That state has no watermark: some responses are loaded
days late, and a watermark would drop them. Responses that still wait for their
file are carried from one micro-batch to the next; there are only as many as
were captured within the last minutes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlake.functions.jsonfns import array_elements
from chatlake.functions.timefns import batch_key
from chatlake.operators.responses import RESPONSE_CHECKS_CTE, parse_responses

TWO_MINUTES = {"processingTime": "2 minutes"}
WAIT = 600
"""Seconds after its capture within which a response must have landed."""
LOST = ["response_id", "captured_at", "file_key", "updates"]
REPORT = "response_id BIGINT, captured_at TIMESTAMP_NTZ, file_key STRING, updates BIGINT, landed BOOLEAN, batch INT"


def expected_files(responses: DataFrame) -> DataFrame:
    """The file that each accepted response should land as, and its number of updates."""
    updates = F.coalesce(F.array_size(array_elements("value", "$.result")), F.lit(0)).cast("bigint")
    # A filter on a generated column keeps the parse from being copied into a filter pushed below it.
    counted = F.explode_outer(F.array(F.when(F.col("accepted"), updates))).alias("updates")
    checked = parse_responses(responses).select("response_id", "captured_at", batch_key("captured_at").alias("file_key"), counted)
    return checked.where(F.col("updates").isNotNull())


def start_landing_watch(responses: DataFrame, landings: DataFrame, root: str, checkpoint: str,
                        trigger: dict | None = None, wait: int = WAIT) -> StreamingQuery:
    """Start the watch; :func:`lost_polls` reads what it has found under ``root``.

    A loss is reported by the first micro-batch that has seen the log go on
    past the response's wait, or polls go on for another wait while the log is
    silent. If the log turns out to be behind and shows the file after all, the
    report is withdrawn. A replayed micro-batch writes the same rows again.
    """
    poll = F.struct("response_id", "captured_at", "updates")
    told = expected_files(responses).select("file_key", poll.alias("poll"), F.lit(None).cast("timestamp_ntz").alias("landed_at"))
    kind = dict(told.dtypes)["poll"]
    written = landings.select("file_key", F.lit(None).cast(kind).alias("poll"), "landed_at")
    met = told.union(written).groupBy("file_key").agg(F.collect_set("poll").alias("polls"), F.collect_set("landed_at").alias("landed"))

    def judge(batch: DataFrame, number: int) -> None:
        batch.persist()
        seen = batch.agg(F.max(F.array_max("landed")), F.max(F.array_max(F.transform("polls", lambda p: p["captured_at"])))).first()
        after = F.make_dt_interval(secs=F.lit(wait))
        now = F.greatest(F.lit(seen[0]).cast("timestamp_ntz"), F.lit(seen[1]).cast("timestamp_ntz") - after)
        in_time = F.exists("landed", lambda t: t.between(F.col("p.captured_at"), F.col("p.captured_at") + after))
        touched = batch.select("file_key", "landed", F.explode("polls").alias("p")).select(
            "p.response_id", "p.captured_at", "file_key", "p.updates", in_time.alias("landed")
        )
        reports = _read(batch.sparkSession, f"{root}/reports").where(F.col("batch") < number)
        waited = _read(batch.sparkSession, f"{root}/waiting/turn={(number - 1) % 2}").where((F.col("batch") == number - 1) & F.col("response_id").isNotNull())
        open_ones = touched.where("NOT landed").unionByName(waited.join(touched, "response_id", "left_anti").drop("batch"))
        over = F.coalesce(F.col("captured_at") + after < now, F.lit(False))
        found = touched.where("landed").join(reports.where("NOT landed"), "response_id", "left_semi")
        fresh = open_ones.where(over).join(reports, "response_id", "left_anti").select(touched.columns).unionByName(found)
        if not fresh.isEmpty():
            fresh.write.mode("overwrite").parquet(f"{root}/reports/batch={number}")
        # Two folders take turns, so that a replay finds what the micro-batch before it left. One empty row marks each.
        mark = batch.sparkSession.range(1).select(*(F.lit(None).alias(c) for c in touched.columns))
        kept = open_ones.where(~over).unionByName(mark).withColumn("batch", F.lit(number))
        kept.write.mode("overwrite").parquet(f"{root}/waiting/turn={number % 2}")
        batch.unpersist()

    return (
        met.writeStream.outputMode("update")
        .foreachBatch(judge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or TWO_MINUTES))
        .start()
    )


def _read(spark: SparkSession, folder: str) -> DataFrame:
    """What the micro-batches have left in the folder; no rows if there is none yet."""
    try:
        return spark.read.schema(REPORT).parquet(folder).select(*LOST, "landed", "batch")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], REPORT)


def lost_polls(spark: SparkSession, root: str, complete: bool = False) -> DataFrame:
    """The losses reported so far, each once.

    With ``complete``, nothing more will arrive: responses that still wait are lost too.
    """
    reports = _read(spark, f"{root}/reports")
    lost = reports.where("NOT landed").join(reports.where("landed"), "response_id", "left_anti")
    if complete:
        waiting = _read(spark, f"{root}/waiting")
        lost = lost.unionByName(waiting.where((F.col("batch") == waiting.agg(F.max("batch")).scalar()) & F.col("response_id").isNotNull()))
    return lost.select(LOST)


# The same result in DuckDB over complete ``poll_responses`` and ``landings``.
LOST_POLLS_SQL = f"""
WITH {RESPONSE_CHECKS_CTE},
accepted AS (
  SELECT response_id, captured_at, captured_at - INTERVAL 3 HOUR AS t,
         CASE WHEN json_type(b, '$.result') = 'ARRAY' THEN json_array_length(b, '$.result') ELSE 0 END::BIGINT AS updates
  FROM classified WHERE reason IS NULL),
expected AS (
  SELECT response_id, captured_at, updates,
         'chat/context_date=' || strftime(t, '%Y-%m-%d') || '/' || strftime(t, '%Y%m%d%H%M%S')
           || lpad(CAST(microsecond(t) % 1000000 AS VARCHAR), 6, '0') || '.json' AS file_key
  FROM accepted)
SELECT response_id, captured_at, file_key, updates FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM landings l WHERE l.file_key = e.file_key
                  AND l.landed_at BETWEEN e.captured_at AND e.captured_at + INTERVAL {WAIT} SECOND)
"""
