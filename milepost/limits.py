"""Size thresholds that control how work is distributed.

They only select between exact algorithms. Results can differ only in floating-point rounding, when legs
are summed in a different order, or in which of several equally good routes is returned.
"""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.milepost.broadcastBytes"
TASK_BYTES = "spark.milepost.taskBytes"
HOT_KEY_ROWS = "spark.milepost.hotKeyRows"
GIANT_HUB_LINKS = "spark.milepost.giantHubLinks"
STATE_ROWS = "spark.milepost.stateRows"

DEFAULTS = {
    BROADCAST_BYTES: 64 << 20,
    TASK_BYTES: 64 << 20,
    HOT_KEY_ROWS: 64,
    GIANT_HUB_LINKS: 2000,
    STATE_ROWS: 1 << 32,
}


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of a broadcast table. The default is lower on a small heap."""
    return _get_int_setting(
        spark,
        BROADCAST_BYTES,
        min(DEFAULTS[BROADCAST_BYTES], _heap_bytes(spark.sparkContext) // 32),
    )


def task_bytes(spark: SparkSession) -> int:
    """Return the maximum network size that a task may hold in memory. Larger networks are handled by joins."""
    return _get_int_setting(spark, TASK_BYTES)


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count per join key above which a many-to-many join salts that key."""
    return _get_int_setting(spark, HOT_KEY_ROWS)


def giant_hub_links(spark: SparkSession) -> int:
    """Return the minimum degree at which a hub gets one search of its own instead of being traversed by every search."""
    return _get_int_setting(spark, GIANT_HUB_LINKS)


def state_rows(spark: SparkSession) -> int:
    """Return the maximum number of routes a join-based search may hold. Above it, sources are processed in slices."""
    return _get_int_setting(spark, STATE_ROWS)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle whose tasks output far more rows than they read."""
    return max(task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


@lru_cache(maxsize=1)
def _heap_bytes(context: SparkContext) -> int:
    return context._jvm.java.lang.Runtime.getRuntime().maxMemory()


def _get_int_setting(spark: SparkSession, name: str, default: int | None = None) -> int:
    value = int(spark.conf.get(name, str(default or DEFAULTS[name])))
    if value < 1:
        raise ValueError(f"{name} must be at least 1, not {value}")
    return value
