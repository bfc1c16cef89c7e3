"""SparkSession setup with defaults tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by hub cities, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the plan description after every stage, and the default format is slow to build.
    "spark.sql.ui.explainMode": "simple",
    # Avoid recompiling the same generated code in jobs with many stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit.

    The default configuration does not affect results: every function also works with your own session.
    """
    builder = SparkSession.builder.appName("milepost").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
