import pytest

from milepost import limits
from tests.conftest import FIXED_PARTITIONS, settings

# Disable broadcasts and partition coalescing, and limit Arrow batches to a few rows.
FORCE_SHUFFLE_CONF = {
    limits.BROADCAST_BYTES: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    **FIXED_PARTITIONS,
}


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    with settings(spark, FORCE_SHUFFLE_CONF if request.param == "shuffled" else {}):
        yield


@pytest.fixture(scope="session")
def tables(data_root):
    return f"{data_root}/sf0.01"
