"""Deal a corpus into shards of near equal size that never split a group of equal texts.

Best-fit-decreasing bin packing: groups enter the shards from the largest to
the smallest, each the shard with the tightest remaining room that still holds
it, and a new shard is opened only when none does.  A balanced tree keeps the
shards ordered by room.  For a given number of shards, the smallest capacity
with which that many suffice is searched for.

Groups larger than a thousandth of a shard are placed one by one.  Smaller ones
are gathered into parcels by a hash of their text, and a parcel is placed like
a group.  So the plan has about two thousand entries a shard at most, whatever
the number of documents, and every document finds its shard by two lookups in
that plan, without a shuffle of texts.

Defined cases: a null text counts as empty, and a document's size is its UTF-8
bytes plus one; repeated rows stay together, each with a place of its own; a
group larger than a shard's capacity gets a shard to itself; an empty table
gives no rows.  Other columns pass through, except that one named as the new
column is replaced.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.llm.stored import stored

PARCELS_PER_SHARD = 1000


class _Node(NamedTuple):
    """A node of a treap: ordered by ``key``, and balanced because the random ``weight`` orders it as a heap."""

    weight: float
    key: tuple[int, int]
    left: _Node | None
    right: _Node | None


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """The nodes below ``key`` and the others."""
    if node is None:
        return None, None
    if node.key < key:
        low, high = _split(node.right, key)
        return node._replace(right=low), high
    low, high = _split(node.left, key)
    return low, node._replace(left=high)


def _merge(low: _Node | None, high: _Node | None) -> _Node | None:
    """One tree of two, all keys of ``low`` being below those of ``high``."""
    if low is None or high is None:
        return low or high
    if low.weight > high.weight:
        return low._replace(right=_merge(low.right, high))
    return high._replace(left=_merge(low, high.left))


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard of each size, in the order given; shards are numbered from 0 as they are opened."""
    weights = random.Random(0)
    rooms: _Node | None = None
    shards, opened = [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tight, fitting = _split(rooms, (sizes[i], -1))
        if fitting is None:
            room, shard = capacity, opened
            opened += 1
        else:
            least = fitting
            while least.left:
                least = least.left
            room, shard = least.key
            fitting = _split(fitting, (room, shard + 1))[1]
        left = _Node(weights.random(), (room - sizes[i], shard), None, None)
        below, above = _split(_merge(tight, fitting), left.key)
        rooms = _merge(_merge(below, left), above)
        shards[i] = shard
    return shards


def even_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each size for a fixed number of shards, filled as evenly as best fit can.

    A size above the fair share of what is left gets a shard to itself.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    rest, first = sum(sizes), 0
    while first < min(len(order), shards - 1) and sizes[order[first]] * (shards - first) >= rest:
        rest -= sizes[order[first]]
        first += 1
    out = [0] * len(sizes)
    for shard, i in enumerate(order[:first]):
        out[i] = shard
    items = order[first:]
    if not items:
        return out
    others = [sizes[i] for i in items]
    fair = -(-rest // (shards - first))
    low, high = max(fair, others[0]), fair + others[0]  # the higher capacity always suffices
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(others, middle)) < shards - first:
            high = middle
        else:
            low = middle + 1
    for i, shard in zip(items, best_fit_decreasing(others, high)):
        out[i] = first + shard
    return out


def text_size(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text plus one."""
    return F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long") + 1


def with_shard(docs: DataFrame, *, shards: int | None = None, capacity: int | None = None, text_col: str = "text",
               shard_col: str = "shard") -> DataFrame:
    """Add each document's shard: of ``shards`` even ones, or of as few as hold at most ``capacity`` each."""
    if (shards is None) == (capacity is None):
        raise ValueError("give either the number of shards or their capacity")
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    groups = stored(docs.select(digest.alias("digest"), text_size(text_col).alias("size"))
                    .groupBy("digest").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    parcels = PARCELS_PER_SHARD * (shards or -(-total // capacity) or 1)

    def parcel(of: str) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(parcels))

    large = F.col("size") * parcels > total
    items = (groups.groupBy(F.when(large, F.col("digest")).alias("digest"), F.when(~large, parcel("digest")).alias("parcel"))
             .agg(F.sum("size").alias("size")).collect())  # fewer than ``parcels`` groups are large
    sizes = [r["size"] for r in items]
    places = even_shards(sizes, shards) if shards else best_fit_decreasing(sizes, capacity)
    by_text = spark.createDataFrame([(r["digest"], s) for r, s in zip(items, places) if r["digest"]], "digest binary, alone int")
    by_parcel = spark.createDataFrame([(r["parcel"], s) for r, s in zip(items, places) if not r["digest"]], "parcel long, shared int")
    # The documents' columns travel as one struct, so that none can clash with the names used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), digest.alias("digest"))
    rows = rows.withColumn("parcel", parcel("digest"))
    placed = rows.join(F.broadcast(by_text), "digest", "left").join(F.broadcast(by_parcel), "parcel", "left")
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() != shard_col.lower()]
    return placed.select(*kept, F.coalesce("alone", "shared").alias(shard_col))


def with_slot(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``shard`` from 0 in a new column ``slot``.

    A shard's rows are numbered in many lists side by side, and each list
    starts where the lists before it end.
    """
    spark = rows.sparkSession
    lists = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = stored(rows.withColumn("_list", F.pmod(F.xxhash64(*order), F.lit(lists)).cast("int")), "slots")
    sizes = dealt.groupBy("shard", "_list").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_list").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_list", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_list").orderBy(*order)) - 1
    return (dealt.withColumn("_within", within).join(F.broadcast(starts), ["shard", "_list"])  # one row per shard and list
            .withColumn("slot", F.col("_start") + F.col("_within")).drop("_list", "_within", "_start"))


def write_shards(docs: DataFrame, path: str, files: int = 1, *, id_col: str = "doc_id", shard_col: str = "shard") -> None:
    """Write documents with a shard as Parquet, one folder per shard with about ``files`` files each."""
    part = F.pmod(F.xxhash64(id_col), F.lit(files))
    docs.repartition(F.col(shard_col), part).write.partitionBy(shard_col).parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents of ``folder`` into eight shards of near equal bytes, equal texts together."""
    placed = with_shard(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), shards=8)
    facts = placed.select("doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard")
    numbered = with_slot(facts, ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))
