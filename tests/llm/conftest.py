import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                         T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                         T.StructField("n_chars", T.LongType())])


@pytest.fixture
def documents(spark):
    """Rows of the documents table from texts; ids count from ``first``."""
    def make(texts, first=0, ids=None):
        ids = ids or range(first, first + len(texts))
        return spark.createDataFrame(
            [(i, t, None, "a", None if t is None else len(t)) for i, t in zip(ids, texts)], DOCUMENT)
    return make
