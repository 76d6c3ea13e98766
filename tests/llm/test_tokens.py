"""Tokens, ids and packing against the tokeniser libraries themselves. Texts are made up."""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.batches import Memo
from tripmart.llm import byte_level, packing, token_counts

TEXTS = ["The cat, the CAT.\nthe cat's hat!", "", None, "é é İi Σσς \t\x85 ½²", "<|endoftext|>a <|startoftext|>",
         "日本語 🎉‍🎉 한글", "it's " * 3000, "a" * 5000]
ODD_TEXT = st.text(st.sampled_from("aAb cİé́Σς \n\t\x1c\x85.,!'s1½中🎉<|>"), max_size=40)


def _reference(folder):
    return Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))


@settings(max_examples=300, deadline=None)
@given(text=ODD_TEXT)
def test_ids_and_counts_equal_the_library(tokenizer_dir, text):
    own = token_counts.tokenizer(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    ids = own.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
    assert own.count(text) == len(ids)


@settings(max_examples=300, deadline=None)
@given(text=ODD_TEXT)
def test_byte_level_ids_offsets_and_round_trip(tokenizer_dir, text):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    own = byte_level.codec(path)
    ids = own.encode(text).tolist()
    assert ids == _tiktoken(path).encode_ordinary(text)
    assert own.decode(ids) == text
    spans = own.offsets(text)
    assert len(spans) == len(ids) and {i for a, b in spans for i in range(a, b)} == set(range(len(text)))


def _tiktoken(path, loaded={}):
    if path not in loaded:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        loaded[path] = tiktoken.Encoding("own", pat_str=byte_level.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return loaded[path]


def test_a_cut_character_decodes_to_a_replacement(tokenizer_dir):
    own = byte_level.codec(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    ids = own.encode("🎉").tolist()
    assert own.decode(ids) == "🎉" and (len(ids) == 1 or "�" in own.decode(ids[:1]))


def test_sentencepiece_counts(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = documents(TEXTS).select("text", token_counts.token_count(F.col("text"), path).alias("n")).collect()
    assert [r["n"] for r in rows] == [len(model.encode(t or "")) for t in TEXTS]


def test_packing_is_whole_gapless_and_tight(documents, tokenizer_dir):
    path, reference = os.path.join(tokenizer_dir, "word_bpe_49k.json"), _reference(tokenizer_dir)
    texts = TEXTS + ["cat " * n for n in range(60)] + ["same text"] * 40
    rows = packing.pack_documents(documents(texts), path, capacity=256).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    total = 0
    for doc_id, text in enumerate(texts):
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        total += len(ids)
        own = sorted(pieces[doc_id], key=lambda r: r["piece"])
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (a, len(ids[a:a + 256]), zlib.crc32(ids[a:a + 256].tobytes())) for a in range(0, len(ids), 256)]
    assert len(sequences) <= -(-total // 256) + 1


def test_no_documents_pack_into_nothing(documents, tokenizer_dir):
    assert packing.pack_documents(documents([]), os.path.join(tokenizer_dir, "word_bpe_49k.json")).count() == 0


def test_memo_is_bounded_by_bytes():
    calls = []
    memo = Memo(lambda key: calls.append(key) or key * 2, max_bytes=100_000)
    for i in range(3_000):
        assert memo[f"{i}"] == f"{i}{i}"
        assert memo.held <= 100_000
    long = "字" * 10_000
    assert memo[long] == memo[long] == long * 2 and long not in memo and calls.count(long) == 2
