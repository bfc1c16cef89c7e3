"""Validate leg records, splitting them into a clean table for route search and a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from milepost.operators.quality import CLEAN, classify_legs
from milepost.schemas import require_columns
from milepost.sources.tables import TABLE_SCHEMAS
from milepost.storage import folders
from milepost.storage.quarantine import quarantine_rows


def validate_route_legs(
    legs: DataFrame,
    clean_path: str,
    quarantine: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write each leg to either the clean or the quarantine Parquet table; quarantined rows include their `verdict`.

    Missing or mistyped columns raise ValueError. Without a `quarantine` path, any invalid leg raises
    RejectedRowsError before anything is written.
    """
    require_columns(legs, TABLE_SCHEMAS["route_legs"])
    folders.validate_output_paths(
        legs.sparkSession,
        [clean_path, quarantine] if quarantine else [clean_path],
        mode,
    )
    classified_legs = classify_legs(legs)
    is_clean = col("verdict") == CLEAN
    quarantine_rows(classified_legs.filter(~is_clean), quarantine, mode)
    classified_legs.filter(is_clean).drop("verdict").write.mode(mode).parquet(
        clean_path
    )
