import os
import sys
import tempfile

import pyarrow.parquet as pq
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    ckpt = tempfile.mkdtemp(prefix="tablestage-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("tablestage-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def current_lines():
    t = pq.read_table(f"{os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")}/source_lines.parquet").to_pylist()
    best = {}
    for r in t:
        k = (r["arrived_at"], r["file_id"])
        if r["file_path"] not in best or k > best[r["file_path"]]:
            best[r["file_path"]] = k
    return [r for r in t if (r["arrived_at"], r["file_id"]) == best[r["file_path"]]]
