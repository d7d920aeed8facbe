import pytest

from tallyrec.session import session_builder, session_settings
from tests.support import LOW_LIMITS_CONFIG


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, so the optimizing JIT compiler and codegen aren't worth their overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
    }
    session = (
        session_builder("tallyrec-tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cramped(spark):
    """Lower the limits so that small tables exercise the code paths for large or skewed data."""
    with session_settings(spark, LOW_LIMITS_CONFIG):
        yield


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(request, spark):
    """Run a test with both the default limits and low limits."""
    with session_settings(
        spark, LOW_LIMITS_CONFIG if request.param == "cramped" else {}
    ):
        yield
