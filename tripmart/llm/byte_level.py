"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

A rank file lists every token's bytes and rank. ``tokenizers`` works on
characters, so each byte is written as one printable character; decoding
reverses that table and joins bytes before it reads characters, so characters
split between tokens come back whole.

Null text encodes like empty text: no tokens.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tripmart.llm.batches import Memo

# How public byte-level vocabularies cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> str:
    """Character ``i`` stands for byte ``i``: printable Latin-1 for itself, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


BYTE_CHARACTERS = byte_characters()
_TO_CHARACTERS = dict(enumerate(BYTE_CHARACTERS))
_TO_BYTES = {ord(c): b for b, c in enumerate(BYTE_CHARACTERS)}


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTERS)


def as_bytes(characters: str) -> bytes:
    return characters.translate(_TO_BYTES).encode("latin-1")


class ByteLevelCodec:
    """Encodes and decodes with the ranks of one ``.tiktoken`` file."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            ranks = {as_characters(base64.b64decode(token)): int(rank) for token, rank in map(bytes.split, lines)}
        # Any two tokens whose bytes together form a token may merge, lowest rank first.
        merges = [(token[:i], token[i:]) for token in sorted(ranks, key=ranks.get)
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self.model = models.BPE(vocab=ranks, merges=merges, ignore_merges=True)
        self.tokenizer = Tokenizer(self.model)
        self.pieces = regex.compile(pattern)
        self.token_bytes = {rank: as_bytes(token) for token, rank in ranks.items()}
        self.cache = Memo(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        tokens = self.model.tokenize(as_characters(piece.encode()))
        return array("I", [t.id for t in tokens]).tobytes()

    def encode(self, text: str | None) -> array:
        """Token ids as unsigned 32-bit integers."""
        ids = array("I")
        ids.frombytes(b"".join(map(self.cache.__getitem__, self.pieces.findall(text or ""))))
        return ids

    def offsets(self, text: str | None) -> list[tuple[int, int]]:
        """For each token the characters (from, to) it touches; tokens that share a character overlap there."""
        spans, at = [], 0
        for piece in self.pieces.finditer(text or ""):
            piece_bytes = piece.group().encode()
            starts = [i for i, b in enumerate(piece_bytes) if b & 0xC0 != 0x80] + [len(piece_bytes)]
            character = [k for k in range(len(starts) - 1) for _ in range(starts[k + 1] - starts[k])]
            at = 0
            for token in self.model.tokenize(as_characters(piece_bytes)):
                end = at + len(token.value)
                spans.append((piece.start() + character[at], piece.start() + character[end - 1] + 1))
                at = end
        return spans

    def decode_bytes(self, ids) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def decode(self, ids) -> str:
        """The text of ``ids``; bytes that form no character, as when a slice cuts one, become U+FFFD."""
        return self.decode_bytes(ids).decode(errors="replace")


@lru_cache(maxsize=2)
def codec(path: str) -> ByteLevelCodec:
    return ByteLevelCodec(path)


def encode_column(text: Column, ranks_path: str) -> Column:
    """Token ids of a text column, as ``array<bigint>``."""
    @F.pandas_udf("array<bigint>")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: codec(ranks_path).encode(t).tolist(), na_action=None)

    return encode(text)


def decode_column(ids: Column, ranks_path: str) -> Column:
    """Text of a column of token ids; null ids give empty text."""
    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(lambda r: codec(ranks_path).decode([] if r is None else r), na_action=None)

    return decode(ids)


def round_trip_column(text: Column, ranks_path: str) -> Column:
    """Number of tokens, the ids as little-endian unsigned 32-bit integers, and the bytes they decode to."""
    @F.pandas_udf("n_tokens bigint, ids binary, decoded binary")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        def one(text):
            ids = codec(ranks_path).encode(text)
            return len(ids), ids.tobytes(), codec(ranks_path).decode_bytes(ids)
        return pd.DataFrame(list(map(one, texts)), columns=["n_tokens", "ids", "decoded"])

    return round_trip(text)


def default_path(name: str) -> str:
    """A file of the tokenizer folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
