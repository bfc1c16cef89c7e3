"""Batch and streaming transformations for change events that open, update or close an undirected link."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from milepost.functions.distances import is_valid_length
from milepost.operators.edges import has_distinct_endpoints, sorted_endpoints
from milepost.schemas import ENDPOINT_COLUMNS

SET = "set"
KIND_CLOSE = "close"

LINK_STATE_SCHEMA = "city_a string, city_b string, changed_at timestamp, change_id bigint, is_open boolean, distance double"


def is_valid_change() -> Column:
    """Check that an event has a timestamp and distinct endpoints, and closes the link or sets a valid distance."""
    kind = col("kind")
    is_valid_action = (kind == KIND_CLOSE) | (
        (kind == SET) & is_valid_length(col("distance"))
    )
    return coalesce(
        col("changed_at").isNotNull() & has_distinct_endpoints() & is_valid_action,
        lit(False),
    )


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the change events that fail validation and should be quarantined."""
    return changes.filter(~is_valid_change())


def get_latest_link_states(changes: DataFrame) -> DataFrame:
    """Return each link's state from its latest valid change event, breaking ties by highest `change_id`."""
    is_open = col("kind") == SET
    state = struct(
        "changed_at",
        "change_id",
        is_open.alias("is_open"),
        when(is_open, col("distance")).alias("distance"),
    )
    latest_states = (
        changes.filter(is_valid_change())
        .groupBy(sorted_endpoints())
        .agg(F.max(state).alias("state"))
    )
    return latest_states.select(*ENDPOINT_COLUMNS, "state.*")
