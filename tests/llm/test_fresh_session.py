"""Queries that run Python in workers can be the first of a session started elsewhere."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

import tripmart

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from tripmart.llm import queries
from tripmart.session import build_session
spark = build_session("local[2]", 2)
print("rows", getattr(queries, sys.argv[2])(spark, sys.argv[3]).count())
spark.stop()
"""


@pytest.mark.parametrize("query", ["document_token_counts", "byte_level_round_trip"])
def test_first_query_of_a_session(query, documents, tokenizer_dir, tmp_path):
    documents(["Some words.", None]).write.parquet(str(tmp_path / "documents.parquet"))
    script = tmp_path / "first.py"
    script.write_text(SCRIPT)
    library = str(Path(tripmart.__file__).parents[1])
    done = subprocess.run([sys.executable, str(script), library, query, str(tmp_path)], cwd=tmp_path, text=True,
                          capture_output=True, timeout=300)
    assert "rows 2" in done.stdout, done.stderr[-2000:]
