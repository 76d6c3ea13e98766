from __future__ import annotations

import os

import pytest

from tripmart.llm.batches import let_workers_import

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts (``doc_id`` from 0) or from pairs of ``doc_id`` and text."""
    let_workers_import(spark)

    def build(texts, lang="en"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
