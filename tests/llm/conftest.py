"""Made-up documents with every kind of odd row, shared by the corpus tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string"


@pytest.fixture()
def make_docs(spark):
    """Builds a documents table from texts or (doc_id, text) pairs, with extra columns whose names operators also use."""

    def make(texts: list, langs: list | None = None, sources: list | None = None) -> DataFrame:
        pairs = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
        rows = [(i, t, langs[k] if langs else "en", sources[k] if sources else "web") for k, (i, t) in enumerate(pairs)]
        docs = spark.createDataFrame(rows, DOCUMENTS)
        return docs.select("*", *[F.lit(7).alias(c) for c in ("size", "score", "node", "fp", "label", "count", "words", "shard", "taken")])

    return make


ODD_TEXTS = [None, "", "  \n ", "...", "one", "two words", "same text here again", "same text here again", "x " * 60_000, "é" * 5_000]


@pytest.fixture()
def odd_docs(make_docs):
    """Null, empty and blank texts, one without words, short, repeated and very long ones, and a row that occurs twice."""
    return make_docs([*enumerate(ODD_TEXTS), (6, ODD_TEXTS[6]), (None, "no id at all")])


@pytest.fixture()
def no_docs(make_docs):
    return make_docs(["gone"]).where("false")
