import pytest

TEXT_SCHEMA = "doc_id bigint, text string, score string, kept string, label string"


@pytest.fixture
def documents(spark):
    """Rows of (doc_id, text) as a table with extra columns whose names operators also use."""

    def make(rows):
        return spark.createDataFrame([(i, text, "x", "y", None) for i, text in rows], TEXT_SCHEMA)

    return make
