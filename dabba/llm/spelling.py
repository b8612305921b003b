"""Group the spelling variants of a corpus's words: near words that differ by one code point.

Near words are found by pivotal grams.  A word's bigrams are sorted by how rare
they are, and its prefix is the three rarest.  Two disjoint bigrams of the
prefix, chosen by dynamic programming to be as rare as possible together, are
its pivots.  One edit touches at most one of the pivots.  So of two near words,
the one whose prefix ends with the rarer bigram has an untouched pivot, and
that bigram is in the other word's prefix.

The position limits are exact: everything on the far side of the untouched
pivot is equal in both words.  So the left pivot is looked up together with
the word's beginning, and the right pivot with the word's end.  Pairs that
meet this way are then verified.

A word's form is its near word with the largest count, if that is at least
twice its own.  Counts double along a chain of forms, so every chain ends, at
the word's root.

Defined cases: a null or empty text has no words; repeated rows count again;
an empty table gives no words; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.llm.stored import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
PREFIX = 3  # bigrams of which one edit leaves at least one
MOST_WORDS = 400_000  # distinct words that a task gathers before it hands on their counts


def word_counts(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs, A to Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                if text:
                    counts.update(RUN.findall(text.lower() if text.isascii() else text.translate(LOWER)))
                if len(counts) > MOST_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gram_order(words: DataFrame) -> dict[str, int]:
    """The bigrams of all words, numbered from the rarest.

    Words are made of 90 letters, so there are at most 8,100 bigrams.
    """
    grams = words.select(F.explode(F.expr("transform(sequence(1, char_length(word) - 1), i -> substr(word, i, 2))")).alias("gram"))
    counts = grams.groupBy("gram").count().collect()
    return {r["gram"]: i for i, r in enumerate(sorted(counts, key=lambda r: (r["count"], r["gram"])))}


def pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """The positions of two disjoint bigrams of ``prefix`` (position, cost) with the least cost together."""
    grams = sorted(prefix)
    best: tuple[float, int, int] = (float("inf"), 0, 0)
    left: tuple[float, int] = (float("inf"), 0)  # the cheapest that ends before the current one
    waiting = 0
    for at, cost in grams:
        while grams[waiting][0] + 2 <= at:
            left = min(left, (grams[waiting][1], grams[waiting][0]))
            waiting += 1
        best = min(best, (left[0] + cost, left[1], at))
    return best[1], best[2]


def gram_keys(words: DataFrame, order: dict[str, int]) -> DataFrame:
    """``word``, ``n``, ``last`` (the end of its prefix), ``pivot`` and ``key`` for each way to meet a near word.

    A key is a hash of the word up to and with a bigram, or from it on, with the
    word's length.  A pivot has a key for each length that a near word can have.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, bool, str, int]] = []
            for i, word in enumerate(batch.column("word").to_pylist()):
                size = len(word)
                ranks = [order[word[p:p + 2]] for p in range(size - 1)]
                last = sorted(ranks)[PREFIX - 1]
                # With every place of a bigram as rare as the last one, ties need no further rule.
                prefix = [(p, rank) for p, rank in enumerate(ranks) if rank <= last]
                left, right = pivots(prefix)
                rows += [(i, last, True, side, near) for side in (f"<{word[:left + 2]}", f">{word[right:]}")
                         for near in (size - 1, size, size + 1)]
                rows += [(i, last, False, side, size) for p, _ in prefix for side in (f"<{word[:p + 2]}", f">{word[p:]}")]
            at, last, pivot, side, size = zip(*rows) if rows else ((), (), (), (), ())
            of = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(of), batch.column("n").take(of), pa.array(last, pa.int32()), pa.array(pivot, pa.bool_()),
                 pa.array(side, pa.string()), pa.array(size, pa.int32())], ["word", "n", "last", "pivot", "side", "size"])

    rows = words.select("word", "n").mapInArrow(keys, "word string, n long, last int, pivot boolean, side string, size int")
    return rows.select("word", "n", "last", "pivot", F.xxhash64("side", "size").alias("key"))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of ``words`` (word, n; at least four code points each) that are one edit apart, once: ``a``, ``n_a``, ``b``, ``n_b``."""
    keys = stored(gram_keys(words, gram_order(words)), "grams")
    probes = keys.where("pivot").select("key", F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("last").alias("last_a"))
    index = keys.where("not pivot").select("key", F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("last").alias("last_b"))
    met = probes.join(index, "key").where((F.col("last_a") <= F.col("last_b")) & (F.levenshtein("a", "b", 1) == 1))
    swap = F.col("a") > F.col("b")
    one, other = F.struct(F.col("a").alias("w"), F.col("n_a").alias("n")), F.struct(F.col("b").alias("w"), F.col("n_b").alias("n"))
    pairs = met.select(F.when(swap, other).otherwise(one).alias("x"), F.when(swap, one).otherwise(other).alias("y")).distinct()
    return pairs.select(F.col("x.w").alias("a"), F.col("x.n").alias("n_a"), F.col("y.w").alias("b"), F.col("y.n").alias("n_b"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the last of the chain of forms, to rows of (word, form).

    Each step doubles the length of the way that a word has gone, so a chain of
    any length the counts allow takes a few steps.
    """
    ways = stored(forms.where("form is not null").select("word", F.col("form").alias("at")), "forms")
    while True:
        ahead = ways.select(F.col("word").alias("at"), F.col("at").alias("next"))
        moved = stored(ways.join(ahead, "at", "left"), "forms")
        ways = moved.select("word", F.coalesce("next", "at").alias("at"))
        if moved.where("next is not null").isEmpty():
            break
    return forms.join(ways, "word", "left").withColumn("root", F.coalesce("at", "word")).drop("at")


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every row of ``words`` (word, n)."""
    pairs = stored(near_words(words), "near")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("m")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("m")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("less"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("m"))
    takes = F.col("m") >= 2 * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", F.when(takes, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(takes, F.col("m")).alias("form_n")), "forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def common_word_variants(docs: DataFrame, shortest: int = 5, at_least: int = 3, *, text_col: str = "text") -> DataFrame:
    """:func:`spelling_variants` among the words of ``shortest`` code points or more that occur ``at_least`` times.

    ``shortest`` is 4 or more, as a shorter word has too few bigrams.
    """
    counts = word_counts(docs, text_col=text_col).where((F.char_length("word") >= shortest) & (F.col("n") >= at_least))
    return spelling_variants(stored(counts, "vocabulary"))
