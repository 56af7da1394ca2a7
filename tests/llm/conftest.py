"""A shared folder for stored steps, where the session names none."""

import pytest


@pytest.fixture(scope="session", autouse=True)
def shared_folder(spark, tmp_path_factory):
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents from (doc_id, text) pairs."""
    def build(rows, more=""):
        return spark.createDataFrame(list(rows), "doc_id long, text string" + more)
    return build
