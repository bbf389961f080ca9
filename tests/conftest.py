import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from folders import data_folder


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="biaslens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("biaslens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_folder("odd")
