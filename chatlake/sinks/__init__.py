"""Writers for the raw zone, the enriched message table, quarantines and exports."""
