import pytest

from fwdlake.session import get_spark_session, temporarily
from fwdlake.sinks.warehouse import Warehouse
from tests.rough_campaign import write_edge_case_campaign
from tests.support import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_spark_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark):
    with temporarily(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=[{}, LARGE_SCALE_CONF], ids=["small", "as_if_huge"])
def either_size(spark, request):
    with temporarily(spark, request.param):
        yield


@pytest.fixture
def twenty_rows_a_task(spark):
    conf = {
        "spark.fwdlake.taskRows": "20",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    with temporarily(spark, conf):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def rough_campaign(spark, tmp_path_factory):
    return write_edge_case_campaign(tmp_path_factory.mktemp("rough"))
