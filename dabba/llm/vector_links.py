"""Near-duplicate embeddings: all pairs of one label at or above a cosine, by cover trees.

Equal vectors collapse into one row with a weight.  The rows of a large label
go to the cell of their nearest centre, out of up to ``CELLS`` vectors of the
label.  Two cells whose centres lie farther apart than their radii and the
searched distance hold no link, so they never meet.  Cells are cut into blocks
of about ``BLOCK`` rows, every block gets a cover tree, and the block pairs that
are left are traversed at once.  Covering-radius bounds exclude far node pairs
and include near ones as a whole, so a large group of copies costs no
comparison per pair.  A traversal returns a count per vector and a spanning
forest of its links, never the pairs.

Where vectors have no structure, no cells can be excluded, and the number of
block pairs grows with the square of a label's blocks, as an exact search must.

Defined cases: a row with a null label, or a vector that is null, empty, zero or
holds null or non-finite numbers, links with nothing and is its own component;
vectors of other lengths never link; repeated rows link with each other; other
columns are ignored.  Ids are numbers.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.llm.components import connected_components
from dabba.llm.cover_tree import Node, PairFinder, build, distances, searched_distance
from dabba.llm.stored import stored

BLOCK = 2048
CELLS = 256
# So many blocks' rows look for their centres at once.
BLOCKS_AT_ONCE = 4
# A label's or cell's rows meet its facts in so many lists, so one that most rows share is not one task.
LISTS = 64


def _units(vectors: pd.Series) -> np.ndarray:
    """The vectors at length 1; scaling first keeps very large and very small components exact."""
    points = np.stack(vectors.to_numpy()).astype(np.float64)
    points /= np.abs(points).max(1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _with_facts(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined to ``facts``, which has one row per key."""
    copied = facts.withColumn("_list", F.explode(F.sequence(F.lit(0), F.lit(LISTS - 1))))
    return rows.withColumn("_list", F.pmod(F.xxhash64("rep"), F.lit(LISTS)).cast("int")).join(copied, [*keys, "_list"]).drop("_list")


def in_cells(rows: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their ``cell`` and ``part`` of it, and the cells (``cell_a`` <= ``cell_b``) of a space that may hold links.

    ``rows`` has ``space``, ``rep``, ``copies`` and ``vector``.
    """
    sizes = rows.groupBy("space").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    sized = _with_facts(rows, sizes, ["space"])
    small, large = sized.where("blocks = 1"), sized.where("blocks > 1")
    order = Window.partitionBy("space").orderBy(F.xxhash64("rep"), "rep")
    centres = stored(large.withColumn("cell", F.row_number().over(order)).where((F.col("cell") <= CELLS) & (F.col("cell") <= F.col("blocks")))
                     .select("space", "blocks", "cell", "vector"), "centres")

    def nearest(some: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        apart = distances(_units(some["vector"]), _units(cells["vector"])) if len(some) else np.zeros((0, 1))
        return some[["space", "rep", "copies", "vector"]].assign(cell=cells["cell"].to_numpy()[apart.argmin(1)], far=apart.min(1))

    lists = F.ceil(F.col("blocks") / BLOCKS_AT_ONCE)
    dealt = large.withColumn("list", F.pmod(F.xxhash64("rep", F.lit(1)), lists)).groupBy("space", "list")
    copied = centres.withColumn("list", F.explode(F.sequence(F.lit(0).cast("long"), lists - 1))).groupBy("space", "list")
    placed = stored(dealt.cogroup(copied).applyInPandas(
        nearest, "space string, rep long, copies long, vector array<double>, cell int, far double"), "cells")

    def close(cells: pd.DataFrame) -> pd.DataFrame:
        points, radius = _units(cells["vector"]), cells["radius"].to_numpy()
        near = distances(points, points) - np.add.outer(radius, radius) <= searched_distance(cosine)
        one, two = np.nonzero(near | np.eye(len(cells), dtype=bool))
        number = cells["cell"].to_numpy()
        pairs = pd.DataFrame({"space": cells["space"].iloc[0], "cell_a": number[one], "cell_b": number[two]})
        return pairs[pairs["cell_a"] <= pairs["cell_b"]]

    radii = placed.groupBy("space", "cell").agg(F.max("far").alias("radius"), F.ceil(F.count("*") / BLOCK).alias("parts"))
    met = centres.join(radii, ["space", "cell"]).groupBy("space").applyInPandas(close, "space string, cell_a int, cell_b int")
    columns = ["space", "rep", "copies", "vector", "cell", "part"]
    parted = _with_facts(placed, radii, ["space", "cell"]).withColumn("part", F.pmod(F.xxhash64("rep"), "parts")).select(columns)
    whole = small.withColumns({"cell": F.lit(0), "part": F.lit(0).cast("long")}).select(columns)
    alone = sizes.where("blocks = 1").select("space", F.lit(0).alias("cell_a"), F.lit(0).alias("cell_b"))
    return parted.unionByName(whole), met.unionByName(alone)


def _shifted(node: Node, by: int) -> Node:
    return Node(node.centre + by, node.members + by, node.radius, [_shifted(c, by) for c in node.children])


def _trees(rows: DataFrame) -> DataFrame:
    """One row per space, cell and part with its ids, weights, unit vectors and cover tree."""

    def plant(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("rep")
        points = _units(block["vector"])
        tree = pickle.dumps((block["rep"].to_numpy(), block["copies"].to_numpy(np.int64), points, build(points)))
        return pd.DataFrame({"space": [key[0]], "cell": [key[1]], "part": [key[2]], "tree": [tree]})

    return rows.groupBy("space", "cell", "part").applyInPandas(plant, "space string, cell int, part long, tree binary")


def _links(pairs: DataFrame, cosine: float, kind: str) -> DataFrame:
    """Partner counts (``b`` null) and forest links (``a``, ``b``) of each pair of trees."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for one, two in zip(frame["tree_a"], frame["tree_b"]):
                ids, weights, points, tree = pickle.loads(one)
                other = tree
                if two is not None:
                    more = pickle.loads(two)
                    other = _shifted(more[3], len(ids))
                    ids, weights, points = (np.concatenate(x) for x in zip((ids, weights, points), more[:3]))
                finder = PairFinder(points, weights, cosine)
                # The roots are compared like any two children.
                finder.visit(Node(tree.centre, tree.members, tree.radius, [tree]),
                             Node(other.centre, other.members, other.radius, [other])) if two is not None else finder.visit(tree, tree)
                counted = np.flatnonzero(finder.partners)
                roots = np.array([finder.root(int(i)) for i in counted], int)
                moved = roots != counted
                yield pd.DataFrame({"a": ids[counted], "b": pd.array([None] * len(counted), "Int64"), "n": finder.partners[counted]})
                yield pd.DataFrame({"a": ids[counted[moved]], "b": pd.array(ids[roots[moved]], "Int64"), "n": 0})

    return pairs.select("tree_a", "tree_b").mapInPandas(search, f"a {kind}, b {kind}, n long")


def linked_vectors(vectors: DataFrame, cosine: float, *, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` (smallest id reachable) and ``kept`` of every row."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("string").alias("label"))
    usable = (F.col("label").isNotNull() & F.coalesce(F.size("vector") > 0, F.lit(False))
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("space", F.when(usable, F.concat_ws("/", F.size("vector"), "label")))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.when(x == 0, F.lit(0.0)).otherwise(x)).cast("array<double>"))
    distinct = rows.where(F.col("space").isNotNull()).groupBy("space", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")

    dealt, met = in_cells(distinct, cosine)
    trees = stored(_trees(dealt), "cover-trees")
    one, two = (trees.select("space", *[F.col(c).alias(f"{c}_{side}") for c in ("cell", "part", "tree")]) for side in "ab")
    keys = met.join(one.drop("tree_a"), ["space", "cell_a"]).join(two.drop("tree_b"), ["space", "cell_b"])
    keys = keys.where((F.col("cell_a") < F.col("cell_b")) | (F.col("part_a") <= F.col("part_b")))
    spread = keys.repartition("space", "cell_a", "part_a", "cell_b", "part_b")
    pairs = spread.join(one, ["space", "cell_a", "part_a"]).join(two, ["space", "cell_b", "part_b"])
    itself = (F.col("cell_a") == F.col("cell_b")) & (F.col("part_a") == F.col("part_b"))
    pairs = pairs.withColumn("tree_b", F.when(~itself, F.col("tree_b")))
    links = stored(_links(pairs, cosine, "long"), "vector-links")

    partners = links.where(F.col("b").isNull()).groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("partners"))
    components = connected_components(links.where(F.col("b").isNotNull()).select("a", "b")).withColumnRenamed("id", "rep")
    found = distinct.join(partners, "rep", "left").join(components, "rep", "left").select(
        "space", "vector", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component"))
    out = rows.join(found, ["space", "vector"], "left").withColumn("component_id", F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      "component_id", (F.col("component_id") == F.col("id")).alias("kept"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings of ``folder`` at cosine 0.93 within their label."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.93)
