import os
from pathlib import Path

import pytest

# Spark's Python workers import the library by this path.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(Path(__file__).parents[2]), *filter(None, [os.environ.get("PYTHONPATH")])])

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def build(rows):
        return spark.createDataFrame([(*row, None, None, None)[:2] + ((*row, None, None)[2:4]) + (None,)
                                      for row in rows], DOCUMENT)
    return build


@pytest.fixture
def odd_documents(documents):
    """Nulls, empty and very long texts, repeated rows, and column names that operators use inside."""
    from pyspark.sql import functions as F

    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id here"), (None, None),
            (5, "ä" * 100_000), (6, "word " * 50_000), (7, "123 !?   ...")]
    names = ["row", "fp", "doc", "number", "bucket", "place", "kind", "start", "label", "found", "size", "score",
             "shard", "_source", "copies", "host", "lines"]
    return documents(rows).withColumns({name: F.lit("x") for name in names})
