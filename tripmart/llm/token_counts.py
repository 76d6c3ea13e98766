"""Token counts and ids of texts, worked out once per distinct pre-token.

Words repeat, so a task tokenises each distinct pre-token once, joins that to
how often every document holds it, and sums. No list of ids is made to count.

Null text counts like empty text: no tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.batches import Memo
from tripmart.llm.byte_level import as_characters


# A run of these after a word is one pre-token. Apostrophes are not: they may begin an English ending.
MARKS = ",.!?;:#$%&*()/=+-"


class WordTokenizer:
    """A ``tokenizers`` file whose pre-tokeniser drops white space.

    Such a file never joins text across a space or line feed, so the stretches
    between them are tokenised apart and remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split, *rest = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        steps = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        self.drops_space = split.get("type") == "Split" and split.get("behavior") == "Removed" and split.get("invert")
        # A stretch of letters is then one pre-token, which the model takes as it is.
        self.plain_words = (self.drops_space and steps == ["NFC", "Replace", "Lowercase"]
                            and [r["type"] for r in rest] == ["ByteLevel"])
        self.model = self.tokenizer.model
        self.ids = Memo(self._ids)
        self.counts = Memo(lambda pre_token: len(self._ids(pre_token)) // 4)

    def _ids(self, stretch: str) -> bytes:
        if not stretch:
            return b""
        if self.plain_words:
            word = stretch.rstrip(MARKS)
            if word != stretch and (not word or word.lower().isalpha()):
                marks = stretch[len(word):]
                return self.ids[word] + array("I", [t.id for t in self.model.tokenize(marks)]).tobytes()
            lower = stretch.lower()
            if lower.isalpha() and (lower.isascii() or "Σ" not in stretch
                                    and unicodedata.is_normalized("NFC", stretch)):
                return array("I", [t.id for t in self.model.tokenize(as_characters(lower.encode()))]).tobytes()
        return array("I", self.tokenizer.encode(stretch, add_special_tokens=False).ids).tobytes()

    def stretches(self, text: str | None) -> list[str]:
        text = text or ""
        return text.replace("\n", " ").split(" ") if self.drops_space else [text]

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.ids.__getitem__, self.stretches(text)))

    def count(self, text: str | None) -> int:
        frequencies = Counter(self.stretches(text))
        return sum(map(int.__mul__, map(self.counts.__getitem__, frequencies), frequencies.values()))


class SentencePieces:
    """A ``sentencepiece`` model; its pieces may hold spaces, so whole texts are encoded."""

    def __init__(self, path: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(self, text: str | None) -> bytes:
        return array("I", self.model.encode(text or "")).tobytes()

    def count(self, text: str | None) -> int:
        return len(self.model.encode(text or ""))


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer | SentencePieces:
    return SentencePieces(path) if path.endswith(".model") else WordTokenizer(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of a text column, without begin, end or added special tokens."""
    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(tokenizer(tokenizer_path).count, texts)), dtype="int64")

    return count(text)
