"""Handle invalid rows by quarantining them or failing the job."""

from pyspark.sql import DataFrame


class RejectedRowsError(ValueError):
    """Raised when the input contains invalid rows and no quarantine path is configured."""


def quarantine_rows(
    rejected_df: DataFrame, quarantine: str | None, mode: str = "errorifexists"
) -> None:
    """Write `rejected_df` as Parquet to `quarantine`. If no path is given, fail on any rejected row."""
    if quarantine is None:
        raise_if_rejected(rejected_df)
    else:
        rejected_df.write.mode(mode).parquet(quarantine)


def raise_if_rejected(rejected_df: DataFrame) -> None:
    """Raise RejectedRowsError with a sample row if `rejected_df` is not empty."""
    if sample_rows := rejected_df.take(1):
        raise RejectedRowsError(
            f"the input holds unusable rows, such as {sample_rows[0].asDict()}"
        )
