"""Fixity audit of web archives: Merkle trees over records and offset ranges, compared between replicas.

A record's hash covers its bytes.  The records that start in one range of an
archive's offsets are hashed into a node, neighbouring ranges into the node
above, and so on up to one root per archive.  Two replicas agree where their
roots do.  Below a differing root only the differing branches are followed.

A record that changed its length moves all later ones, so the records of the
differing branches are paired by their hashes, wherever they lie.  What stays
without a partner was changed, lost or added: a record changed if the other
replica has an unpaired record at the same place after the same neighbour.

Trees are small tables (a row per record and far fewer above), so a replica's
tree can be stored once and audited against many others.  Only hashes and
lengths are shuffled, never records.

Defined cases: null pages have empty bodies; pages with equal ids are separate
records; of equal records in one archive, the last ones count as lost or added;
where neighbouring records were lost and changed, the first ones count as changed;
an archive missing from one replica is reported record by record; an empty
table gives an empty tree; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.llm.stored import stored

# Offsets covered by a node of each level above the records; the last level is the whole archive.
RANGES = (1 << 16, 1 << 20, 1 << 24, 1 << 28)
PAGES_PER_ARCHIVE = 2000


def warc_records(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """Pages as WARC response records: ``archive``, ``number`` (their order, the page's id) and ``record`` (the bytes)."""
    body = F.coalesce(F.col(body_col), F.lit(""))
    lines = ["WARC/1.0", "WARC-Type: response", F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col(id_col).cast("string"), F.lit(">")),
             F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.col(url_col), F.lit(""))), "Content-Type: text/html",
             F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))]
    parts = [p for line in lines for p in (F.lit(line) if isinstance(line, str) else line, F.lit("\r\n"))]
    number = F.coalesce(F.floor(F.col(id_col) / PAGES_PER_ARCHIVE), F.lit(-1))
    return pages.select(
        F.format_string("pages-%08d.warc", number).alias("archive"), F.col(id_col).alias("number"),
        F.concat(*[F.coalesce(p, F.lit("")) for p in parts], F.lit("\r\n"), body, F.lit("\r\n\r\n")).cast("binary").alias("record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``offset`` and ``digest`` of the records of a replica, which follow each other in order of ``number``."""
    hashes = records.select("archive", "number", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy("number", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashes.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "digest")


def merkle_tree(hashes: DataFrame) -> DataFrame:
    """``level``, ``archive``, ``start`` (offset), ``parent`` (start of the node above) and ``digest`` of every node over :func:`record_hashes`."""
    spans = (*RANGES, None)
    above = lambda span: F.lit(0).cast("long") if span is None else F.col("start") - F.pmod("start", F.lit(span))
    nodes = hashes.select(F.lit(0).alias("level"), "archive", F.col("offset").alias("start"), "digest")
    nodes = stored(nodes.withColumn("parent", above(spans[0])), "record-hashes")
    tree = nodes
    for level, span in enumerate((*spans[1:], None), start=1):
        children = F.sort_array(F.collect_list(F.concat_ws(":", F.lpad(F.col("start").cast("string"), 20, "0"), "digest")))
        nodes = nodes.groupBy("archive", "parent").agg(F.sha2(F.concat_ws(",", children), 256).alias("digest"))
        nodes = nodes.select(F.lit(level).alias("level"), "archive", F.col("parent").alias("start"), "digest").withColumn("parent", above(span))
        tree = tree.unionByName(nodes)
    return stored(tree, "merkle-tree")


def _differing_branches(tree: DataFrame, replica: DataFrame) -> DataFrame:
    """``archive`` and ``parent`` of the lowest ranges that differ, found from the roots down."""
    suspects = None
    for level in range(len(RANGES) + 1, 0, -1):
        one, two = (t.where(F.col("level") == level) for t in (tree, replica))
        if suspects is not None:
            one, two = (t.join(suspects, ["archive", "parent"], "left_semi") for t in (one, two))
        one, two = one.select("archive", "start", "digest"), two.select("archive", "start", F.col("digest").alias("replica_digest"))
        differing = one.join(two, ["archive", "start"], "full").where(~F.col("digest").eqNullSafe(F.col("replica_digest")))
        suspects = differing.select("archive", F.col("start").alias("parent"))
    return suspects


def compared_records(tree: DataFrame, replica: DataFrame) -> DataFrame:
    """The records of the branches in which ``replica``'s tree differs, paired with those of ``tree``.

    ``archive``, ``state``, ``offset``, ``replica_offset``, ``digest`` and
    ``replica_digest``.  ``state`` is ``same``, ``moved`` (to another offset),
    ``changed``, ``missing`` (from the replica) or ``added``.
    """
    branches = stored(_differing_branches(tree, replica), "differing-branches")
    copy = F.row_number().over(Window.partitionBy("archive", "digest").orderBy("start"))
    one, two = (t.where("level = 0").join(branches, ["archive", "parent"], "left_semi")
                .select("archive", "digest", copy.alias("copy"), F.col("start").alias(name))
                for t, name in ((tree, "offset"), (replica, "replica_offset")))
    met = stored(one.join(two, ["archive", "digest", "copy"], "full"), "met-records")
    paired = F.col("offset").isNotNull() & F.col("replica_offset").isNotNull()

    def alone(side: str, other: str) -> DataFrame:
        """Records without a partner, placed by the paired record before them and their number after it."""
        order = Window.partitionBy("archive").orderBy(side)
        anchor = F.last(F.when(paired, F.concat_ws(":", "digest", "copy")), ignorenulls=True).over(order)
        rows = met.where(F.col(side).isNotNull()).withColumn("after", F.coalesce(anchor, F.lit("")))
        place = F.row_number().over(Window.partitionBy("archive", "after").orderBy(side))
        return rows.withColumn("place", place).where(F.col(other).isNull()).select("archive", "after", "place", "digest", side)

    lost = alone("offset", "replica_offset")
    new = alone("replica_offset", "offset").withColumnRenamed("digest", "replica_digest")
    state = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed")
    columns = ["archive", "state", "offset", "replica_offset", "digest", "replica_digest"]
    damaged = lost.join(new, ["archive", "after", "place"], "full").withColumn("state", state)
    moved = F.when(F.col("offset") == F.col("replica_offset"), "same").otherwise("moved")
    kept = met.where(paired).withColumns({"state": moved, "replica_digest": F.col("digest")})
    return damaged.select(*columns).unionByName(kept.select(*columns))


def damaged_records(tree: DataFrame, replica: DataFrame) -> DataFrame:
    """The records that ``replica`` changed, lost or added, as :func:`compared_records` gives them."""
    return compared_records(tree, replica).where(F.col("state").isin("changed", "missing", "added"))
