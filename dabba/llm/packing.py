"""Pack tokenised documents into few training sequences of a fixed length.

Documents are cut into pieces of at most ``capacity`` tokens, and only longer
documents are cut.  The packing follows the linear grouping scheme for bin
packing:

1. the large piece lengths are sorted, split into groups of equal size, and
   rounded up to the longest of their group, which leaves few distinct sizes;
2. configurations of those sizes are chosen, each the fullest that holds the
   largest size left, and each is used as often as the groups allow;
3. the actual pieces of a group take the places of its rounded size;
4. the small pieces go, longest first, to the fullest sequence they fit.

Pieces of equal length are interchangeable, so the plan needs only the number
of pieces per length: at most ``capacity`` counts reach the driver, whatever
the number of documents.  The plan says which ranks of each length go where,
and Spark numbers the pieces within their length and joins them to it.

Defined cases: a null or empty text is one piece that holds the end token; a
repeated row is packed again; an empty table gives no pieces; other columns
are ignored.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.llm.stored import stored
from dabba.llm.tokenizing import encoder, tokenizer_json, tokenizer_path

PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"
PLAN_COLUMNS = ["length", "first_rank", "n", "first_sequence", "offset"]

# Sub-lists per length when pieces are numbered, so a length that a third of all pieces share is not one task.
NUMBERING_LISTS = 64


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The pieces of every document: its ids, then ``end_id``, cut every ``capacity`` tokens."""
    config = tokenizer_json(tokenizer_file)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(config)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for i, text in enumerate(batch.column("text")):
                ids = encode.id_bytes(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32())]
                + [pa.array(c, pa.int64()) for c in columns[2:]],
                [id_col, "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    id_type = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{id_col}` {id_type}, {PIECE_SCHEMA}")


@dataclass
class _Bins:
    """``n`` sequences with consecutive numbers from ``first`` that are filled alike up to ``used``."""

    first: int
    n: int
    used: int


class _Plan:
    """Places runs of equally long pieces into runs of equally filled sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.taken: dict[int, int] = defaultdict(int)
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.by_room: dict[int, list[_Bins]] = defaultdict(list)
        self.rooms: list[int] = []

    def put(self, length: int, bins: _Bins) -> None:
        """One piece of ``length`` into each of ``bins``."""
        self.rows.append((length, self.taken[length], bins.n, bins.first, bins.used))
        self.taken[length] += bins.n
        self.left[length] -= bins.n
        bins.used += length

    def opened(self, n: int) -> _Bins:
        self.sequences += n
        return _Bins(self.sequences - n, n, 0)

    def shelve(self, bins: _Bins) -> None:
        """Keep ``bins`` for later pieces, by the room they have left."""
        room = self.capacity - bins.used
        if room > 0 and bins.n > 0:
            if not self.by_room[room]:
                bisect.insort(self.rooms, room)
            self.by_room[room].append(bins)

    def fill(self, length: int) -> None:
        """Every remaining piece of ``length`` into the fullest sequences that it fits, or into new ones."""
        while self.left[length]:
            at = bisect.bisect_left(self.rooms, length)
            if at == len(self.rooms):
                break
            room = self.rooms[at]
            bins = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms.pop(at)
            n = min(bins.n, self.left[length])
            self.shelve(_Bins(bins.first + n, bins.n - n, bins.used))
            part = _Bins(bins.first, n, bins.used)
            self.put(length, part)
            self.shelve(part)
        if self.left[length]:
            each = self.capacity // length
            full, rest = divmod(self.left[length], each)
            for n, times in ((full, each), (1, rest)):
                if n and times:
                    bins = self.opened(n)
                    for _ in range(times):
                        self.put(length, bins)
                    self.shelve(bins)


def _rounded_groups(counts: dict[int, int], groups: int) -> list[tuple[int, list[list[int]]]]:
    """The lengths, longest first, in groups of equal piece counts: (rounded size, [[length, pieces], ...])."""
    total = sum(counts.values())
    out: list[tuple[int, list[list[int]]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            if not room:
                out.append((length, []))
                room = -(-total // groups)
            part = min(n, room)
            out[-1][1].append([length, part])
            n, room = n - part, room - part
    return out


def _fullest(sizes: list[int], free: list[int], capacity: int) -> list[int]:
    """How many of each size make the fullest configuration that holds the largest size with pieces left."""
    first = next(i for i, n in enumerate(free) if n)
    reach: dict[int, tuple[int, int]] = {sizes[first]: (0, first)}  # total -> (total before, size added last)
    for i in range(first, len(sizes)):
        spare = free[i] - (i == first)
        frontier = list(reach)
        for _ in range(min(spare, capacity // sizes[i])):
            frontier = [t + sizes[i] for t in frontier if t + sizes[i] <= capacity and t + sizes[i] not in reach]
            for t in frontier:
                reach[t] = (t - sizes[i], i)
            if not frontier:
                break
    use = [0] * len(sizes)
    at = max(reach)
    while at:
        at, i = reach[at]
        use[i] += 1
    return use


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """The plan with the fewest sequences over several group counts and bounds between small and large pieces.

    One plan takes a fraction of a second at any number of pieces.  The search
    ends early at a plan that no packing can beat.
    """
    least = -(-sum(k * n for k, n in counts.items()) // capacity)
    best: list[tuple[int, int, int, int, int]] = []
    fewest = None
    for small in (0.2, 0.3, 0.125):
        for groups in (24, 48, 96):
            rows = grouped_plan(counts, capacity, groups=groups, small=small)
            sequences = max((first + n for _, _, n, first, _ in rows), default=0)
            if fewest is None or sequences < fewest:
                best, fewest = rows, sequences
            if fewest <= least:
                return best
    return best


def grouped_plan(counts: dict[int, int], capacity: int, *, groups: int,
                 small: float) -> list[tuple[int, int, int, int, int]]:
    """Rows of (length, first rank, pieces, first sequence, offset) that place every piece.

    ``counts`` has the number of pieces per length.  Ranks ``first rank`` to
    ``first rank + pieces - 1`` of a length go to as many consecutive
    sequences, all at ``offset``.  Pieces longer than ``small`` times the
    capacity are large.
    """
    plan = _Plan(counts, capacity)
    if counts.get(capacity):
        plan.fill(capacity)
    large = {k: n for k, n in counts.items() if small * capacity < k < capacity}
    grouped = _rounded_groups(large, groups)
    sizes = [size for size, _ in grouped]
    free = [sum(n for _, n in members) for _, members in grouped]
    while any(free):
        use = _fullest(sizes, free, capacity)
        times = min(f // u for f, u in zip(free, use) if u)
        places = [i for i, u in enumerate(use) for _ in range(u)]
        # The pieces of a place come from its group in order, so each place is a few runs of equal lengths.
        runs: list[list[list[int]]] = []
        for i in places:
            members, need, run = grouped[i][1], times, []
            while need:
                n = min(need, members[0][1])
                run.append([members[0][0], n])
                members[0][1] -= n
                need -= n
                if not members[0][1]:
                    members.pop(0)
            runs.append(run)
            free[i] -= times
        done = 0
        bins_at = plan.opened(times).first
        while done < times:
            n = min(run[0][1] for run in runs)
            bins = _Bins(bins_at + done, n, 0)
            for run in runs:
                plan.put(run[0][0], bins)
                run[0][1] -= n
                if not run[0][1]:
                    run.pop(0)
            plan.shelve(bins)
            done += n
    for length in sorted((k for k in counts if k <= small * capacity), reverse=True):
        plan.fill(length)
    return plan.rows


def numbered(pieces: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``: pieces of equal ``length`` numbered from 0, in lists that are joined by their sizes."""
    lists = pieces.withColumn("_list", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_LISTS)))
    within = Window.partitionBy("length", "_list").orderBy(*order)
    before = Window.partitionBy("length").orderBy("_list").rowsBetween(Window.unboundedPreceding, -1)
    sizes = lists.groupBy("length", "_list").agg(F.count("*").alias("_n"))
    starts = sizes.select("length", "_list", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = lists.withColumn("_within", F.row_number().over(within) - 1)
    return (ranked.join(starts, ["length", "_list"])
            .withColumn("rank", F.col("_before") + F.col("_within")).drop("_list", "_before", "_within"))


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, *, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece: its place in the document, its ids' CRC-32, and its sequence and offset there."""
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id, id_col=id_col, text_col=text_col), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    rows = plan_packing(counts, capacity)
    # As an Arrow table, the plan reaches the executors without passing through Python processes there.
    columns = zip(*rows) if rows else [()] * len(PLAN_COLUMNS)
    plan = spark.createDataFrame(pa.table([pa.array(c, pa.int64()) for c in columns], PLAN_COLUMNS))
    ranked = numbered(pieces, [id_col, "piece", "ids_crc32"]).alias("p")
    # The plan's size follows the number of distinct lengths (at most the capacity), not the documents.
    placed = ranked.join(F.broadcast(plan).alias("q"), (F.col("p.length") == F.col("q.length"))
                         & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("n")))
    return placed.select(
        F.col(f"p.{id_col}"), "piece", "start", "p.length", "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of ``folder`` into sequences of 4096 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
