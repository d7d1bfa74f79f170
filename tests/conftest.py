import functools
import os
import re
import sys
from pathlib import Path

import pytest

from tests import shops
from tillsight.queries.catalog import QUERIES
from tillsight.queries.shop import Shop
from tillsight.session import JAVA_OPTIONS, build_session
from tillsight.sources.files import Folder


def _with_plan_checks(action):
    @functools.wraps(action)
    def wrapper(df, *args, **kwargs):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
        ), plan
        return action(df, *args, **kwargs)

    return wrapper


@pytest.fixture(scope="session")
def spark():
    """Yield a session where writes, checkpoints and collects fail on a cross join or row-at-a-time Python UDF."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose code that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    dataframe_cls = type(session.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for action in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                dataframe_cls, action, _with_plan_checks(getattr(dataframe_cls, action))
            )
        patch.setattr(
            dataframe_cls,
            "write",
            property(_with_plan_checks(dataframe_cls.write.fget)),
        )
        yield session


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture(scope="session")
def sample_shop():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return shops.write_retail_tables(
        tmp_path_factory.mktemp("awkward"), shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return shops.write_retail_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def run(spark):
    """Yield a function that runs a query by name. Upstream stages are cached per directory to speed up the suite."""
    cached_shop = functools.cache(Shop)
    with pytest.MonkeyPatch.context() as patch:
        for query in QUERIES.values():
            patch.setattr(sys.modules[query.__module__], "Shop", cached_shop)
        yield functools.cache(lambda name, data_dir: QUERIES[name](spark, data_dir))


@pytest.fixture(scope="session", params=["sample_shop", "awkward_shop"])
def shop(request):
    """Parametrize a test over the shop datasets that contain customers."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the Spark configuration for a single test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
