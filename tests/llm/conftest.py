"""Helpers for small tables that the corpus tests build themselves."""

import pytest


@pytest.fixture
def docs(spark):
    """Build a documents table from (doc_id, text) pairs, with extra columns that operators must ignore."""

    def build(rows, **extra):
        names = {"fingerprint": "x", "component_id": "y", "score": "z"} | extra
        return spark.createDataFrame([(i, t, *names.values()) for i, t in rows],
                                     "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))

    return build
