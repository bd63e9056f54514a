import pytest


@pytest.fixture
def docs_of(spark):
    """A table of documents from (doc_id, text) rows."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
