import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_dir(scale: str) -> str:
    """Folder of landed tables at one scale, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="inkwell-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("inkwell-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def seeds(spark):
    """Small made-up dimension seeds."""
    return {
        "article_type": spark.createDataFrame([(1, "News")], "article_type_id int, article_type string"),
        "news_desk": spark.createDataFrame([(1, "City"), (2, "World")], "news_desk_id int, news_desk string"),
        "section_name": spark.createDataFrame([(1, "Arts")], "section_name_id int, section_name string"),
    }
