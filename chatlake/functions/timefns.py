"""Clock expressions.

Instants are UTC ``TIMESTAMP_NTZ`` columns and offsets are explicit
parameters, so no result depends on the session time zone: formatting goes
through ``CAST(ts AS STRING)`` (zone-free for NTZ) rather than
``date_format``, and epoch seconds are added to a zone-less epoch literal
rather than passed through ``from_unixtime``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlake.schemas import CAPTURE_OFFSET, ETL_CLOCK_OFFSET, ZONE_FOLDER



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts, offset: str = CAPTURE_OFFSET) -> Column:
    """Wall-clock time at a fixed UTC offset such as '-03:00'."""
    return F.convert_timezone(F.lit("UTC"), F.lit(offset), _col(ts))


def capture_date(ts, offset: str = CAPTURE_OFFSET) -> Column:
    """Capture day: calendar date of the instant at the capture offset."""
    return F.to_date(local_time(ts, offset))


def previous_day(ts, offset: str = ETL_CLOCK_OFFSET) -> Column:
    """The day a daily run started at ``ts`` processes: yesterday at ``offset``."""
    return F.date_sub(F.to_date(local_time(ts, offset)), 1)


def _seconds_text(ts: Column) -> Column:
    # 'YYYY-MM-DD HH:MM:SS': NTZ casts print the seconds part in full.
    return F.substring(ts.cast("string"), 1, 19)


def _micros_of_second(ts: Column) -> Column:
    # EXTRACT(SECOND) is a DECIMAL(8,6) holding the fraction exactly.
    return ((F.extract(F.lit("SECOND"), ts) * 1000000).cast("int") % 1000000)


def local_stamp(ts, offset: str = CAPTURE_OFFSET) -> Column:
    """20-digit stamp yyyyMMddHHmmss + six microsecond digits at ``offset``."""
    local = local_time(ts, offset)
    return F.concat(
        F.translate(_seconds_text(local), "-: ", ""),
        F.lpad(_micros_of_second(local).cast("string"), 6, "0"),
    )


def batch_key(ts, folder: str = ZONE_FOLDER, ext: str = "json",
              offset: str = CAPTURE_OFFSET) -> Column:
    """Raw-zone object key '<folder>/context_date=<day>/<stamp>.<ext>'."""
    return F.concat(
        F.lit(f"{folder}/context_date="),
        capture_date(ts, offset).cast("string"),
        F.lit("/"),
        local_stamp(ts, offset),
        F.lit(f".{ext}"),
    )


def processing_timestamp(run_at: datetime) -> Column:
    """The run instant as 'YYYY-MM-DD HH:MM:SS' text, one literal per run."""
    return F.lit(run_at.strftime("%Y-%m-%d %H:%M:%S"))


def epoch_to_timestamp(seconds) -> Column:
    """Epoch seconds to a UTC TIMESTAMP_NTZ; NULL stays NULL."""
    return F.timestamp_add("SECOND", _col(seconds), _epoch())


def whole_seconds(ts) -> Column:
    """The timestamp without its fraction of a second; years beyond 9999 are fine."""
    return F.timestamp_add("MICROSECOND", -_micros_of_second(_col(ts)), _col(ts))


def hour_of_day(ts) -> Column:
    return F.hour(_col(ts))


def iso_weekday(ts) -> Column:
    """Monday 1 ... Sunday 7."""
    return F.weekday(_col(ts)) + 1


def iso_week(ts) -> Column:
    """ISO 8601 week number, 1-53."""
    return F.weekofyear(_col(ts))
