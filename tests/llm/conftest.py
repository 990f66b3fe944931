"""Rows that every operator must take: nulls, empty and long texts, repeats, and columns of their own names."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, part int, spans string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made up for the tests."""
    prose = "The cat sat on the mat and then it went to see what the old dog had found near the river bank today. "
    texts = [None, "", " \n\t ", "one", prose, prose, prose * 400, "é　ü 漢字 🙂\r\nÀ B", "x" * 70_000, "### !!!", "İstanbul Σίσυφος don't 123"]
    rows = [(i, t, None, "s", None, "own", 7, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_texts(odd_documents) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in odd_documents.collect()}
