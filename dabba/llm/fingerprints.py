"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its words, each weighing as often as it
occurs.  Scripts without blanks between words give overlapping pairs of
characters instead, so in every script an edit changes only the terms it
touches.  For each of ``SAMPLES`` coordinates, a term
of weight w draws r and c from Gamma(2, 1) and b from (0, 1), all from its hash:

    t = floor(ln w / r + b)          ln a = ln c - r (t - b + 1)

The term with the least a, together with its t, is the text's sample.  Two texts have
the same sample with a probability equal to their generalised Jaccard
similarity, sum of min(w) over sum of max(w), so the share of equal
coordinates estimates it.

Everything is Spark SQL.  Texts move once, into ranges of ids; terms are
counted and sampled where they are.

Defined cases: a text without words, or a null one, has one empty term, so such
texts equal each other; equal texts have equal fingerprints; rows with one id
are separate documents, in order of their texts; a null id comes last; a single
document is its own next document; other columns are ignored.  Ids are numbers.

The likeness is an estimate from ``SAMPLES`` coordinates: at a true similarity
of 0.8 its standard error is 0.07.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.functions.ranges import range_cuts, range_number
from dabba.llm.stored import stored
from dabba.sources import storage

SAMPLES = 32
BLANKS = r"[\s\p{Z}]+"
# Thai, Lao, Tibetan, Burmese, Khmer, kana and Han are written without blanks between words.
UNSPACED = r"[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
BLOCK = 4
RANGE_BYTES = 4 << 20
_ID_BITS = 24


def with_next_text(docs: DataFrame, ranges: int) -> DataFrame:
    """``range``, ``row``, ``id`` and ``text`` with the text and place of the next lower id; the highest follows the lowest.

    Rows are dealt into ranges of ids and numbered there, so repeated ids stay
    separate rows.  The last row of a range is followed by the first of the
    next lower range that has rows.
    """
    placed = docs.withColumn("range", range_number("id", range_cuts(docs, "id", ranges)))
    order = Window.partitionBy("range").orderBy(F.desc_nulls_last("id"), "text")
    rows = placed.select("range", F.row_number().over(order).alias("row"), "id", "text", F.lead("text").over(order).alias("next_text"))
    down = Window.orderBy(F.desc("range"))  # over one number per range
    follows = placed.select("range").distinct().select(
        "range", F.coalesce(F.lead("range").over(down), F.first("range").over(down)).alias("next_range"))
    firsts = rows.where("row = 1").select(F.col("range").alias("next_range"), F.col("text").alias("first_text"))
    last = F.col("next_text").isNull()
    return rows.join(follows.join(firsts, "next_range"), "range").select(
        "range", "row", "id", "text", F.coalesce("next_text", "first_text").alias("next_text"),
        F.when(last, F.col("next_range")).otherwise(F.col("range")).alias("next_range"),
        F.when(last, F.lit(1)).otherwise(F.col("row") + 1).alias("next_row"))


def words(text: str) -> Column:
    """The words of a text, with repeats; in scripts without blanks, the overlapping pairs of characters."""
    pairs = F.regexp_replace(text, f"({UNSPACED})(?=({UNSPACED}?))", " $1$2 ")
    # The search for a single range is much faster, and most texts end there.
    spaced = F.when(F.col(text).rlike(r"[\u0E00-\x{10FFFF}]"), pairs).otherwise(F.col(text))
    return F.array_remove(F.split(spaced, BLANKS), "")


def _uniform(bits: Column, shift: int) -> Column:
    """A number in (0, 1) from 31 bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << 31) - 1)) + F.lit(0.5)) * F.lit(2.0 ** -31)


def _draws(k: int) -> dict[str, Column]:
    """r, ln c, b and a name of the term for the block's coordinate ``k``."""
    one = F.xxhash64("term", F.col("block") * BLOCK + k)
    two = F.xxhash64(one)
    return {
        f"r{k}": -F.log(_uniform(one, 0) * _uniform(one, 31)),
        f"c{k}": F.log(-F.log(_uniform(two, 0) * _uniform(two, 31))),
        f"b{k}": _uniform(one.bitwiseXOR(two), 16),
        f"name{k}": two,
    }


def _least(side: str, k: int) -> Column:
    """The least sample of coordinate ``k``: ln a in the high bits, the term and its t hashed in the low ones."""
    t = F.floor(F.col(side) / F.col(f"r{k}") + F.col(f"b{k}"))
    log_a = F.col(f"c{k}") - F.col(f"r{k}") * (t - F.col(f"b{k}") + 1)
    rank = ((log_a + 128) * F.lit(2.0 ** 30)).cast("long")
    name = F.col(f"name{k}").bitwiseXOR(t * 40503).bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    return F.min(F.when(F.col(side).isNotNull(), F.shiftleft(rank, _ID_BITS).bitwiseOR(name))).alias(f"{side}_{k}")


def _fingerprint(side: str) -> Column:
    """The samples' hashes in hexadecimal, ``_ID_BITS`` bits each, from the blocks in order."""
    hashes = [F.lpad(F.hex(F.col(f"{side}_{k}").bitwiseAND(F.lit((1 << _ID_BITS) - 1))), _ID_BITS // 4, "0") for k in range(BLOCK)]
    blocks = F.sort_array(F.collect_list(F.struct("block", F.concat(*hashes).alias("part"))))
    return F.concat_ws("", blocks["part"])


def likeness(one: str, two: str) -> Column:
    """The share of equal coordinates of two fingerprints."""
    width = _ID_BITS // 4
    equal = [(F.substring(one, 1 + k * width, width) == F.substring(two, 1 + k * width, width)).cast("int") for k in range(SAMPLES)]
    return sum(equal[1:], equal[0]) / F.lit(float(SAMPLES))


def fingerprint_pairs(pairs: DataFrame) -> DataFrame:
    """``range``, ``row``, ``fingerprint`` of ``text`` and ``other_fingerprint`` of ``other``; ``row`` is unique in its range."""
    sides = pairs.select("range", "row", F.posexplode(F.array("text", "other")).alias("side", "text"))
    terms = sides.select("range", "row", "side", F.explode_outer(words("text")).alias("word")).select(
        "range", "row", F.xxhash64("word").alias("term"), "side")
    weight = [F.sum((F.col("side") == i).cast("int")).alias(f"w{i}") for i in (0, 1)]
    weighted = terms.groupBy("range", "row", "term").agg(*weight).select(
        "range", "row", "term", *[F.when(F.col(f"w{i}") > 0, F.log(f"w{i}")).alias(f"s{i}") for i in (0, 1)])
    # A block of coordinates per row keeps the generated code small enough for the JVM to compile.
    blocks = weighted.withColumn("block", F.explode(F.lit(list(range(SAMPLES // BLOCK)))))
    drawn = blocks.withColumns({name: c for k in range(BLOCK) for name, c in _draws(k).items()})
    least = drawn.groupBy("range", "row", "block").agg(*[_least(side, k) for k in range(BLOCK) for side in ("s0", "s1")])
    return least.groupBy("range", "row").agg(
        _fingerprint("s0").alias("fingerprint"), _fingerprint("s1").alias("other_fingerprint"))


def edited_likeness(docs: DataFrame, ranges: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited copies, whose second half is the start of the next document.

    Shows how the likeness falls with an edit of known size, next to the
    likeness of unrelated neighbours.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    near = with_next_text(rows, ranges).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    pairs = near.withColumn("other", edited)
    facts = pairs.select("range", "row", "next_range", "next_row", "id", "n_chars", F.sha2("other", 256).alias("edited_sha256"))
    # In one job, both sides read the same shuffled texts.
    prints = stored(facts.join(fingerprint_pairs(pairs), ["range", "row"]), "fingerprints")
    after = prints.select(F.col("range").alias("next_range"), F.col("row").alias("next_row"), F.col("fingerprint").alias("next_fingerprint"))
    out = prints.join(after, ["next_range", "next_row"])
    return out.select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", "fingerprint", F.col("other_fingerprint").alias("edited_fingerprint"),
        likeness("fingerprint", "other_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of ``folder`` and their likeness to edited copies and neighbours."""
    path = f"{folder}/documents.parquet"
    ranges = max(8, math.ceil(storage.total_bytes(spark, path) / RANGE_BYTES))
    return edited_likeness(spark.read.parquet(path), ranges)
