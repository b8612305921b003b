"""A document quality score from a factorisation machine.

Features of a text: its hashed words (shares of the text), structure
statistics from its byte histogram and its lines, and optional numeric
metadata columns.  The model adds a bias, a weight per feature and a
low-rank interaction between every pair of features:

    y = b + sum_i w_i x_i + 1/2 sum_f [ (sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2 ]

The bracket is the sum-of-squares identity: all pairs at the cost of one pass
over the features.  A logistic function turns y into a score from 0 to 1.

Training is numpy on a bounded sample (``SAMPLE_ROWS``) of labelled rows;
scoring reads every document.  Defined cases: a null or empty text has no words
and is scored by its structure; a null metadata value counts as 0 and sets its
own indicator; repeated rows are scored alike; other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.sampling import crc_remainder, labelled_sample
from dabba.llm.word_caches import only

WORD_BUCKETS = 1 << 14
FACTORS = 8
SAMPLE_ROWS = 8_000
THRESHOLD = 0.3
# Rejecting a good document costs more than keeping a bad one.
GOOD_WEIGHT = 4
CACHED_WORDS = 300_000
# The numeric columns of the documents table.
METADATA = ("n_chars",)

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_STRUCTURE = 12


class _Buckets(dict):
    """Word -> hashed bucket, remembered per worker."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = n = zlib.crc32(word.encode("utf-8", "surrogatepass")) % WORD_BUCKETS
        return n


@lru_cache(maxsize=1)
def _buckets() -> _Buckets:
    return _Buckets()


def features(text: str, metadata: tuple[float | None, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: word shares first, then structure, then metadata."""
    words = text.lower().split()
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.bincount(raw, minlength=256) / max(len(raw), 1)
    hashed = np.fromiter(map(only(_buckets()).__getitem__, words), np.int64, len(words))
    index, times = np.unique(hashed, return_counts=True)
    n = max(len(words), 1)
    lines = text.split("\n")
    structure = [
        counts[_LETTERS].sum(), counts[65:91].sum(), counts[48:58].sum(), counts[[32, 10, 9, 13]].sum(),
        counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum(),
        counts[[44, 46]].sum() * 5, min(len(raw) / n, 40) / 20, len(index) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n, len(set(lines)) / len(lines),
        np.log1p(len(raw)) / 12, float(not words),
    ]
    extra = [x for m in metadata for x in ((0.0, 1.0) if m is None or m != m else (float(np.log1p(abs(m))) / 12, 0.0))]
    dense = np.array(structure + extra)
    return (np.concatenate([index, WORD_BUCKETS + np.arange(len(dense))]),
            np.concatenate([times / np.sqrt((times.astype(float) ** 2).sum() or 1.0), dense]).astype(np.float32))


@dataclass
class FactorisationMachine:
    """Bias, weights and factors; ``size`` features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, index: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray]:
        """y, and the per-factor sums that training reuses."""
        scaled = self.factors[index] * values[:, None]
        sums = scaled.sum(0)
        pairs = 0.5 * float((sums * sums).sum() - (scaled * scaled).sum())
        return self.bias + float(self.weights[index] @ values) + pairs, sums

    def score(self, index: np.ndarray, values: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.raw(index, values)[0], -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], size: int, *, passes: int = 6, rate: float = 0.05,
        shrink: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss; a good document weighs ``GOOD_WEIGHT`` times a bad one."""
    random = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(size, np.float32),
                                 random.normal(0, 0.05, (size, FACTORS)).astype(np.float32))
    positive = sum(y for *_, y in rows)
    if not rows or positive in (0, len(rows)):  # one label only: always predict it
        model.factors[:] = 0
        model.bias = 5.0 if positive else (-5.0 if rows else 0.0)
        return model
    share = {1: float(GOOD_WEIGHT), 0: 1.0}
    seen_w, seen_v, seen_b = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6), 1e-6
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            index, values, label = rows[i]
            y, sums = model.raw(index, values)
            slope = share[label] * (1 / (1 + np.exp(-np.clip(y, -30, 30))) - label)
            down_w = slope * values + shrink * model.weights[index]
            own = model.factors[index]
            down_v = slope * values[:, None] * (sums - own * values[:, None]) + shrink * own
            seen_b += slope * slope
            seen_w[index] += down_w ** 2
            seen_v[index] += down_v ** 2
            model.bias -= rate * slope / np.sqrt(seen_b)
            model.weights[index] -= rate * down_w / np.sqrt(seen_w[index])
            model.factors[index] -= rate * down_v / np.sqrt(seen_v[index])
    return model


def _numbers(metadata: tuple[str, ...]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in metadata]).cast("array<double>")


def _inputs(docs: DataFrame, id_col: str, text_col: str, metadata: tuple[str, ...]) -> DataFrame:
    """The id, the text (empty if null) and the metadata columns as one array."""
    return docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"), _numbers(metadata).alias("numbers"))


def train(docs: DataFrame, labels: DataFrame, *, metadata: tuple[str, ...] = (), sample_rows: int = SAMPLE_ROWS,
          id_col: str = "doc_id", text_col: str = "text") -> FactorisationMachine:
    """A model of ``label`` (1 good, 0 bad), fitted on up to half of ``sample_rows`` rows of each label."""
    sample = labelled_sample(_inputs(docs, id_col, text_col, metadata), labels, sample_rows // 2, id_col=id_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py(), tuple(m.as_py())) for t, m in zip(batch.column("text"), batch.column("numbers"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.astype(np.int32).tobytes() for i, _ in found], pa.binary()),
                 pa.array([v.tobytes() for _, v in found], pa.binary()), batch.column("label").cast(pa.int32())],
                ["index", "weights", "label"])

    rows = sample.mapInArrow(extract, "index binary, weights binary, label int").collect()
    ordered = sorted((bytes(r["index"]), bytes(r["weights"]), r["label"]) for r in rows)
    return fit([(np.frombuffer(i, np.int32), np.frombuffer(v, np.float32), y) for i, v, y in ordered],
               WORD_BUCKETS + _STRUCTURE + 2 * len(metadata))


def with_quality(docs: DataFrame, model: FactorisationMachine, score_col: str = "score", *,
                 metadata: tuple[str, ...] = (), text_col: str = "text") -> DataFrame:
    """``docs`` with the score (0 to 1, higher is better) of every row; no row is moved."""

    @F.pandas_udf("double")
    def score(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([model.score(*features(t or "", tuple(n))) for t, n in zip(texts, numbers)], dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col), _numbers(metadata)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of ``folder``; a fifth of them is held out of the training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = crc_remainder("doc_id", 5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = train(docs, labels.select("doc_id", F.col("quality").cast("int").alias("label")), metadata=METADATA)
    return with_quality(docs, model, metadata=METADATA).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
