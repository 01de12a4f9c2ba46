"""Shared pytest fixtures for Spark sessions and test tables."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from roadflow.session import build_session
from roadflow.sources.warehouse import Warehouse
from roadflow.streaming.run import StreamRun
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with DST; results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark):
    """Provide a session without partition coalescing or auto-broadcast, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the paths of the generated, edge-case and empty input datasets."""
    edge_case_tables = generate_edge_case_tables(seed=1)
    return {
        "generated": get_data_folder("sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), edge_case_tables),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), {name: [] for name in edge_case_tables}
        ),
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"))


@pytest.fixture
def written_plans(capsys):
    """Capture the physical plan of every Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_parquet(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
