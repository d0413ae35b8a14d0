"""Rows for the corpus operators; every text in these tests is made up."""

import pytest

from tracemine.llm.tables import documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def table(spark):
    """Build a documents table from a list of texts or (doc_id, text) pairs."""
    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(
            [(i, t, "en", f"src{n % 3}", None if t is None else len(t)) for n, (i, t) in enumerate(rows)], SCHEMA)
    return build


@pytest.fixture(scope="session")
def sample(spark, sf0001):
    return documents(spark, sf0001)
