"""Quality rules for documents, in DataFrame operations alone.

A document must pass two base rules: enough words, and no more than half of them
in word triples that repeat. Then its histograms of character classes and of
common words are compared with those of each language in the table by
Jensen-Shannon distance. The common words are the most frequent ones of each language in the table. It is kept if it is near one language in both. Short
documents have rough histograms of words, so how near is near there follows from
the spread of the language's own documents of that length. A document without a
single common word is never near a language whose documents usually have some.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.batches import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_CHARACTER_DISTANCE = 0.3
WORD_SPREAD = 2  # Word distances may exceed the upper quartile by so many times the distance between the quartiles.
MIN_SPREAD_DOCUMENTS = 30  # Fewer documents of one language and length do not show their spread.

BLANK = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
# Lower case, upper case, letters with accents and of other scripts, digits, punctuation, symbols. The rest is a class too.
CHARACTER_CLASSES = ["[a-z]", "[A-Z]", r"[^\x00-\x7F]", "[0-9]", r"[.,;:!?'\"()-]", r"[#*$%&|<>]"]
COMMON_PER_LANGUAGE = 10
MAX_COMMON_LENGTH = 20  # Longer words are never common; in scripts without spaces they would be whole sentences.


# Sorted hashes of all triples carry their places in their low bits, so equal triples are neighbours. What look
# equal there are compared word by word. The places found are put in order and the words they cover counted once.
MASK = "shiftleft(1L, cast(ceil(log2(size(words) + 1)) as int)) - 1"
TRIPLES = """if(size(words) < 4, cast(array() as array<bigint>), transform(sequence(0, size(words) - 3), i ->
    xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]) & ~mask | i))"""
REPEATED_PLACES = """filter(transform(triples, (t, k) ->
    if(coalesce((t ^ get(triples, k + 1)) & ~mask = 0 and slice(words, cast(t & mask as int) + 1, 3)
                    = slice(words, cast(get(triples, k + 1) & mask as int) + 1, 3), false)
       or coalesce((t ^ get(triples, k - 1)) & ~mask = 0 and slice(words, cast(t & mask as int) + 1, 3)
                    = slice(words, cast(get(triples, k - 1) & mask as int) + 1, 3), false),
       t & mask, null)), p -> p is not null)"""
COVERED_WORDS = """aggregate(places, struct(0L as n, -3L as last),
    (a, p) -> struct(a.n + least(3, p - a.last) as n, p as last), a -> a.n)"""


def _words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{BLANK}]+"), lambda w: w != "")


def frequent_words(docs: DataFrame) -> list[str]:
    """The ``COMMON_PER_LANGUAGE`` most frequent words of letters of each language, over all of its documents."""
    if "lang" not in docs.columns:
        return []
    words = F.explode(F.split("text", f"[{BLANK}]+")).alias("word")
    counts = (docs.filter("lang is not null").select(F.col("lang").cast("string").alias("lang"), words)
              .filter(F.length("word") <= MAX_COMMON_LENGTH)
              .groupBy("lang", "word").count().filter(F.col("word").rlike(r"^\p{L}+$")))
    # Each task passes on its own first few words alone.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("place", place).filter(F.col("place") <= COMMON_PER_LANGUAGE)
    return sorted(r["word"] for r in top.select("word").distinct().collect())


def text_facts(docs: DataFrame, common_words: list[str]) -> DataFrame:
    """``doc_id``, ``lang`` where ``docs`` has it, the counts of the base rules, and both histograms."""
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    text = docs.select(F.col("doc_id").cast("bigint"), lang.alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    lower, *others = CHARACTER_CLASSES
    split = text.select("*", _words(F.col("text")).alias("words"),
                        F.expr(rf"filter(split(text, '\n'), l -> l rlike r'[^{BLANK}]')").alias("lines"),
                        F.regexp_replace("text", lower + "+", "").alias("others"))
    hashed = split.select("*", F.expr("transform(words, w -> xxhash64(w))").alias("hashes"), F.expr(MASK).alias("mask"),
                          F.concat(F.lit(" "), F.array_join(F.filter("words", lambda w: w.isin(common_words)), "  "),
                                   F.lit(" ")).alias("common"))
    placed = (hashed.withColumn("triples", F.sort_array(F.expr(TRIPLES)))
              .withColumn("places", F.sort_array(F.expr(REPEATED_PLACES))))
    of_class = [F.length("others") - F.length(F.regexp_replace("others", c + "+", "")) for c in others]
    of_word = [(F.length("common") - F.length(F.replace("common", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)
               for w in common_words]
    counted = placed.select(
        "doc_id", "lang", F.length("text").alias("n_chars"), F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("others") - F.length(F.translate("others", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(COVERED_WORDS).alias("n_repeat_words"),
        F.array(F.length("text") - F.length("others"), *of_class).alias("characters"),
        F.array(*of_word).cast("array<double>").alias("common"))
    shared = counted.withColumns({"characters": _shares(F.col("characters"), F.col("n_chars")),
                                  "common": _shares(F.col("common"), F.col("n_words"))})
    return shared.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         _with_rest(F.col("characters")).alias("characters"),
                         _with_rest(F.col("common")).alias("common_words"))


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: (n / F.greatest(total, F.lit(1))).cast("float"))


def _with_rest(shares: Column) -> Column:
    """Add the share of all that is not counted."""
    return F.concat(shares, F.array((1 - F.aggregate(shares, F.lit(0.0), lambda a, s: a + s)).cast("float")))


def jensen_shannon(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two array columns that each sum to 1."""
    def term(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    terms = F.zip_with(shares, reference,
                       lambda p, q: term(p, (p + q) / 2) + term(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t) / 2, F.lit(0.0)))


def _numbers(values: list[float]) -> Column:
    return F.array(*map(F.lit, values))


def language_references(facts: DataFrame, n_common: int) -> dict[str, tuple[list[float], list[float]]]:
    """Mean histograms of each language over documents that pass the base rules: one short row per language."""
    passed = facts.filter(~base_failed() & F.col("lang").isNotNull())
    means = [F.avg(F.col(name)[i]).alias(f"{name}_{i}") for name, n in
             (("characters", len(CHARACTER_CLASSES) + 1), ("common_words", n_common + 1)) for i in range(n)]
    n = len(CHARACTER_CLASSES) + 1
    return {lang: (means[:n], means[n:]) for lang, *means in passed.groupBy("lang").agg(*means).collect()}


def length_class() -> Column:
    """Binary digits of the number of words: documents of one class differ in length by less than a factor of two."""
    return F.length(F.bin("n_words"))


def word_limits(facts: DataFrame, references: dict[str, tuple[list[float], list[float]]]) -> dict[str, list[float]]:
    """Largest word distance of each language by length class, from the spread of its own documents.

    It stays below the distance of a text without common words, unless that is
    usual for the language at that length: then there is no limit. Classes with
    few documents take the limit of the next shorter one. Copies count once, so
    that they do not make the spread look small.
    """
    if not references:
        return {}
    words = F.create_map(*[c for lang, (_, shares) in references.items() for c in (F.lit(lang), _numbers(shares))])
    n_common = len(next(iter(references.values()))[1]) - 1
    without = F.array(*[F.lit(0.0)] * n_common, F.lit(1.0))
    own = words[F.col("lang")]
    rows = (facts.filter(~base_failed() & F.col("lang").isNotNull())
            .select("lang", length_class().alias("length"), jensen_shannon(F.col("common_words"), own).alias("distance"),
                    jensen_shannon(without, own).alias("without"))
            .distinct()
            .rollup("lang", "length").agg(F.count("*").alias("n"), F.max("without").alias("without"),
                                          F.percentile_approx("distance", [0.25, 0.5, 0.75]).alias("quartiles"))
            .filter("lang is not null").collect())
    found = {(r["lang"], r["length"]): r for r in rows}
    classes, limits = range(max(r["length"] or 0 for r in rows) + 1), {}
    for lang in references:
        limit, limits[lang] = float("inf"), []
        for length in [None, *classes]:
            row = found.get((lang, length))
            if row and (length is None or row["n"] >= MIN_SPREAD_DOCUMENTS):
                low, middle, high = row["quartiles"]
                below = 0.999 * row["without"]
                spread = high + WORD_SPREAD * (high - low) if length is not None else below
                limit = min(spread, below) if middle < below else float("inf")
            if length is not None:
                limits[lang].append(max(limit, 1e-6))
    return limits


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Apply the quality rules to ``docs`` (``doc_id``, ``text`` and, if there, ``lang``).

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``character_distance`` and ``word_distance`` to the nearest language, and
    ``kept``. Null texts have no words and fail. Where no language is known, the
    base rules decide alone and the distances are null.
    """
    common_words = frequent_words(docs)
    facts = stored(text_facts(docs, common_words))
    references = language_references(facts, len(common_words))
    limits = word_limits(facts, references)
    near = []
    for lang, (characters, words) in references.items():
        c, w = (jensen_shannon(F.col(name), _numbers(shares))
                for name, shares in (("characters", characters), ("common_words", words)))
        limit = _numbers(limits[lang])[F.least(length_class(), F.lit(len(limits[lang]) - 1))]
        near.append(F.struct(F.greatest(c / MAX_CHARACTER_DISTANCE, w / limit).alias("excess"), c.alias("characters"),
                             w.alias("words")))
    nearest = F.array_min(F.array(*near)) if near else F.lit(None).cast(
        "struct<excess: double, characters: double, words: double>")
    return (facts.withColumn("nearest", nearest).withColumn("base_failed", base_failed())
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    F.col("nearest.characters").alias("character_distance"), F.col("nearest.words").alias("word_distance"),
                    (~F.col("base_failed") & F.coalesce(F.col("nearest.excess") <= 1, F.lit(True))).alias("kept")))
