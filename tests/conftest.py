import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = str(tmp_path_factory.mktemp("shared"))
    s = (
        SparkSession.builder.master("local[4]")
        .appName("loglift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", shared)
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    s.sparkContext.setCheckpointDir(shared)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def table_dir(tmp_path, spark):
    """A folder to which a test writes small input tables as ``<name>.parquet``."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


LINE_SCHEMA = "file_name string, line_no bigint, value string"


def lines_df(spark, values, file_name="f1.csv"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)], LINE_SCHEMA)
