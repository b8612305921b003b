"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

A document is its set of word shingles.  One permutation scatters the shingles
over a circle of positions; a second one, shifted by one place per coordinate,
ranks the positions.  Coordinate k is the least rank among the document's
shingles under shift k, so two permutations give the whole signature, and the
ranks of one shingle under all shifts lie next to each other in memory.

The signature is cut into bands.  Documents that share a band are candidates:

1. documents with equal sets collapse into one representative;
2. within a shared band representatives are compared with the smallest one,
   first in one band each and then wherever that left two components, and the
   links that hold are joined into components;
3. where a band still holds more than one component, its representatives are
   compared with each other, a block of sets at a time.

Every pair that shares a band ends up compared or already connected, so large
groups of copies cost a row per member and band and not a row per pair.  Links
are confirmed on the full sets.  With ``BANDS`` bands of ``ROWS`` coordinates,
a pair at similarity 0.8 shares no band with a probability of about 8 in a
million.

Defined cases: null, empty and blank texts have an empty set and link with
nothing; texts with fewer words than a shingle are one shingle; repeated rows
are copies of each other; an empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.components import connected_components
from dabba.llm.stored import stored
from dabba.llm.word_caches import only

BANDS = 64
ROWS = 8
CIRCLE = 1 << 20
CACHED_WORDS = 400_000
BLOCK = 128
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = n = xxhash.xxh3_64_intdigest(word)
        return n


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def _stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``words`` words.

    A to Z are lower-cased, and words are runs without blanks, tabs and line breaks.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(only(_word_hashes()).__getitem__, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    shingles = np.full(len(tokens) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = _stir(shingles * _MIX + hashes[i:len(tokens) - size + 1 + i])
    return np.unique(shingles)


@lru_cache(maxsize=1)
def _ranks() -> np.ndarray:
    """Row p has the ranks of position p under all shifts: a sliding window over one permutation of the circle."""
    ranks = np.random.default_rng(20).permutation(CIRCLE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:BANDS * ROWS - 1]]), BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least rank among the shingles for each of the ``BANDS * ROWS`` shifts."""
    ranks = _ranks()
    positions = (_stir(shingles) >> np.uint64(64 - 20)).astype(np.int64)
    least = np.full(BANDS * ROWS, CIRCLE, np.uint32)
    for at in range(0, len(positions), 128):
        np.minimum(least, ranks[positions[at:at + 128]].min(0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """A 64-bit key per band of a signature; bands have separate keys."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = _stir(keys * _MIX + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame, words: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``bands`` of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column("text")]
            bands = [band_keys(signature(s)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "bands"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"id {kind}, n_shingles long, set_key binary, bands array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a Jaccard similarity of ``threshold`` or more."""
    least = Fraction(str(threshold))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=64)(lambda text: shingle_set(text, words))
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                one, two = known(a), known(b)
                common = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(common * least.denominator >= (len(one) + len(two) - common) * least.numerator)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    kind = pairs.schema["a"].dataType.simpleString()
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def common_counts(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of ``one`` with every set of ``two`` (sorted arrays)."""
    shared = np.intersect1d(np.concatenate(one), np.concatenate(two))
    total = np.zeros((len(one), len(two)), np.int64)
    for at in range(0, len(shared), 4096):
        part = shared[at:at + 4096]
        held = []
        for sets in (one, two):
            rows = np.zeros((len(sets), len(part)), np.float32)
            for row, items in zip(rows, sets):
                items = items[np.searchsorted(items, part[0]):np.searchsorted(items, part[-1], "right")]
                place = np.searchsorted(part, items)
                row[place[part[place] == items]] = 1
            held.append(rows)
        total += (held[0] @ held[1].T).astype(np.int64)
    return total


def _links_in_blocks(mixed: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """A spanning forest (a, b) of all links among representatives that share a band of ``mixed``.

    Representatives connected by shared bands form a group.  Groups are dealt
    into blocks of about ``BLOCK`` sets, and each pair of a group's blocks is
    compared at once, so the pairs themselves never become rows.
    """
    least = Fraction(str(threshold))
    kind = mixed.schema["rep"].dataType.simpleString()
    bands = mixed.where(F.col("rep") != F.col("hub")).select(F.col("rep").alias("a"), F.col("hub").alias("b")).distinct()
    groups = connected_components(bands).withColumnRenamed("component", "family")
    members = mixed.select(F.col("rep").alias("id")).distinct().join(groups, "id", "left").withColumn("family", F.coalesce("family", "id"))
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("_blocks"))
    dealt = members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("id"), "_blocks")).join(texts, "id")

    def gather(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        held = pickle.dumps((rows["id"].tolist(), [shingle_set(t, words) for t in rows["text"]]))
        return pd.DataFrame({"family": [key[0]], "block": [key[1]], "sets": [held]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for one, two in zip(frame["sets_a"], frame["sets_b"]):
                (ids, first), (others, second) = pickle.loads(one), pickle.loads(two)
                common = common_counts(first, second)
                union = np.add.outer([len(s) for s in first], [len(s) for s in second]) - common
                parent = {i: i for i in ids + others}
                links = []
                for i, j in np.argwhere(common * least.denominator >= union * least.numerator):
                    a, b = (_root(parent, x) for x in (ids[i], others[j]))
                    if a != b:
                        parent[max(a, b)] = min(a, b)
                        links.append((ids[i], others[j]))
                yield pd.DataFrame(links, columns=["a", "b"])

    blocks = stored(dealt.select("family", "block", "id", "text").groupBy("family", "block").applyInPandas(
        gather, f"family {kind}, block long, sets binary"), "set-blocks")
    one, two = (blocks.select("family", *[F.col(c).alias(f"{c}_{side}") for c in ("block", "sets")]) for side in "ab")
    keys = one.select("family", "block_a").join(two.select("family", "block_b"), "family").where(F.col("block_a") <= F.col("block_b"))
    pairs = keys.join(one, ["family", "block_a"]).join(two, ["family", "block_b"]).select("sets_a", "sets_b")
    return stored(pairs.mapInPandas(compare, f"a {kind}, b {kind}"), "links")


def _root(parent: dict, i):
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _alike_sizes(a: str, b: str, threshold: float):
    """Sets whose sizes differ by more than the threshold cannot be similar enough (with room for rounding)."""
    return F.least(a, b) >= F.greatest(a, b) * F.lit(threshold - 1e-9)


def near_duplicates(docs: DataFrame, *, words: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` (smallest id reachable by links) and ``kept`` of every row."""
    signed = stored(signatures(docs, words, id_col=id_col, text_col=text_col), "signatures")
    sets = signed.where(F.col("n_shingles") > 0).groupBy("set_key").agg(
        F.min("id").alias("rep"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    bands = sets.select("rep", "n", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("_members")).where(F.col("_members") > 1)
    shared = stored(bands.join(hubs.drop("_members"), "band"), "shared-bands")

    wanted = shared.select(F.col("rep").alias("id")).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = stored(texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")

    sizes = stored(shared.select("rep", "n").distinct(), "set-sizes")

    def linked(pairs: DataFrame) -> DataFrame:
        """The confirmed links among pairs (a, b), after leaving out those of too different sizes."""
        for side in "ab":
            pairs = pairs.join(sizes.select(F.col("rep").alias(side), F.col("n").alias(f"n_{side}")), side)
        return stored(confirmed(pairs.where(_alike_sizes("n_a", "n_b", threshold)).select("a", "b"), texts, words, threshold), "links")

    def placed(found: DataFrame) -> DataFrame:
        """The rows of bands whose representatives are in more than one component so far."""
        rows = shared.join(found, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
        mixed = rows.groupBy("band").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
        return stored(rows.join(mixed.where(F.col("_low") != F.col("_high")).select("band"), "band"), "mixed-bands")

    # One spoke per representative joins most of a large group; the other bands' spokes are only needed between components.
    spokes = shared.groupBy(F.col("rep").alias("a")).agg(F.min("hub").alias("b")).where(F.col("a") != F.col("b"))
    links = linked(spokes)
    found = connected_components(links).withColumnRenamed("id", "rep")
    mixed = placed(found)
    hubs = found.select(F.col("rep").alias("hub"), F.col("component").alias("_hub_component"))
    spokes = mixed.join(hubs, "hub", "left").where(F.col("component") != F.coalesce("_hub_component", "hub"))
    links = links.unionByName(linked(spokes.select(F.col("rep").alias("a"), F.col("hub").alias("b")).distinct()))
    found = connected_components(links).withColumnRenamed("id", "rep")
    mixed = placed(found)
    more = _links_in_blocks(mixed, texts, words, threshold)
    if not more.isEmpty():
        found = connected_components(links.unionByName(more)).withColumnRenamed("id", "rep")

    reps = sets.select("set_key", "rep").join(found, "rep", "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"))
    out = signed.drop("bands").join(reps, "set_key", "left").withColumn("component_id", F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("component_id") == F.col("id")).alias("kept"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of ``folder`` on pairs of words, at similarity 0.8."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=2, threshold=0.8)
