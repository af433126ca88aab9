"""Small tables with odd rows for the corpus operators."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, source string, component_id string, _key string, n_words int"


@pytest.fixture(scope="session")
def docs(spark):
    """Builds documents that carry extra columns named like the operators' own."""
    def build(rows):
        return spark.createDataFrame([(i, text, source, "x", "y", 7) for i, text, source in rows], DOCS)

    return build


def words(first: int, n: int) -> str:
    """Made-up prose of ``n`` distinct words."""
    return " ".join(f"word{i}x" for i in range(first, first + n))
