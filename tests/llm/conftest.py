import pytest


@pytest.fixture
def docs(spark):
    """Build documents from (doc_id, text) pairs, with an extra column that operators must ignore."""
    def build(rows):
        return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int")
    return build


ODD = [(None, None), (1, ""), (2, "  \n\t "), (3, "one"), (3, "one"), (None, "null id"), (4, "ä" * 300_000), (5, "x " * 60_000)]


@pytest.fixture
def odd(docs):
    """Null ids and texts, empty and very long texts, and repeated rows."""
    return docs(ODD)
