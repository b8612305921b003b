"""Mine collocations: phrases whose words occur together far more often than their parts suggest.

Phrases are counted by direct addressing.  Words are ranked by frequency, so a
pair of words is a cell of a table of ranks, and the frequent cells lie close
together.  The table is cut into square tiles.  A task counts the tiles that
its text fills well as dense arrays with ``bincount``, and all other cells as
sorted coordinates.  Spark adds up the tasks' counts.  Frequent pairs are then
ranked in their turn and combined with the next word, and so on, up to the
longest phrase asked for.

Only a bounded number of ranks is sent to the tasks.  Frequent words and
phrases beyond it are marked in a bitmap of fixed size, and phrases with such
a part are counted by their text.  A wrong hit in the bitmap costs time only,
since every phrase is counted exactly before the rare ones are dropped.

A phrase's score compares its count ``a`` with those of its two parts, ``l``
and ``r``: a * a / (l * r) in millionths, for the cut that gives the lowest score.

Defined cases: a null or empty text has no words; a null language counts as
``und``; repeated rows count again; an empty table gives no phrases; other
columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.llm.stored import stored

BREAKS = b".,;:!?\n\x0b\x0c\r"  # a phrase doesn't go beyond these
_FOLD = bytes.maketrans(ascii_uppercase.encode() + BREAKS + b"\t", ascii_lowercase.encode() + b"." * len(BREAKS) + b" ")

RANKED_WORDS = 1 << 19
RANKED_PHRASES = 1 << 20
TILE = 256
BITMAP_BITS = 1 << 25

MOST_BYTES = 1 << 20  # of text that a task splits into words at a time
# How much a task gathers before it hands on its counts.
MOST_PAIRS = 1_000_000
MOST_TEXTS = 200_000

COUNT_SCHEMA = "code long, lang string, phrase string, n long"


@dataclass
class Ranks:
    """The ranks of the frequent phrases of one length, and a bitmap of those that have none.

    ``codes`` has the ranked phrases in order of rank: each is the rank of the
    phrase without its last word, times ``RANKED_WORDS``, plus that word's rank.
    """

    codes: np.ndarray
    others: dict[int, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.order = np.argsort(self.codes).astype(np.int32)
        self.sorted = self.codes[self.order]

    def of(self, codes: np.ndarray) -> np.ndarray:
        """The rank of each code, -1 without one."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.sorted, codes), len(self.codes) - 1)
        return np.where(self.sorted[at] == codes, self.order[at], -1)

    def may_hold(self, phrase: bytes) -> bool:
        """Whether the phrase may be a frequent one without a rank."""
        bit = zlib.crc32(phrase) % BITMAP_BITS
        bits = self.others.get(bit // 32768)
        return bool(bits and bits[bit % 32768 // 8] >> (bit % 8) & 1)


@dataclass
class Lexicon:
    """The ranked words (``lang``, ``phrase``) in order, and the ranks of the phrases of one word, two words, and so on."""

    words: pa.Table
    levels: list[Ranks]

    def listed(self) -> Iterator[tuple[str, bytes]]:
        for part in self.words.to_batches(max_chunksize=10_000):
            yield from zip(part.column("lang").to_pylist(), part.column("phrase").cast(pa.binary()).to_pylist())

    def by_language(self) -> dict[str, dict[bytes, int]]:
        out: dict[str, dict[bytes, int]] = {}
        for rank, (lang, word) in enumerate(self.listed()):
            out.setdefault(lang, {})[word] = rank
        return out


def _tokens(texts: Iterable[bytes]) -> list[bytes]:
    """The words of all texts in order, with ``.`` wherever a phrase must end."""
    return b".".join(t.translate(_FOLD) for t in texts).replace(b".", b" . ").split()


def _texts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Each language with some of its texts, about ``MOST_BYTES`` at a time."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter = Counter()
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
        if size := len(text.as_py() or b""):
            held.setdefault(lang, []).append(text.as_py())
            sizes[lang] += size
            if sizes[lang] >= MOST_BYTES:
                yield lang, held.pop(lang)
                sizes[lang] = 0
    yield from held.items()


_NAMES = ["code", "lang", "phrase", "n"]


def _coded(codes: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of codes as batches of ``COUNT_SCHEMA``."""
    for at in range(0, len(codes), 100_000):
        part = pa.array(codes[at:at + 100_000], pa.int64())
        none = pa.nulls(len(part), pa.string())
        yield pa.RecordBatch.from_arrays([part, none, none, pa.array(n[at:at + 100_000], pa.int64())], _NAMES)


def _spelt(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's phrases as batches of ``COUNT_SCHEMA``."""
    for lang, own in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(own), pa.int64()), pa.array([lang], pa.string()).take(pa.array(np.zeros(len(own), np.int64))),
             pa.array(own.keys(), pa.binary()).cast(pa.string()), pa.array(own.values(), pa.int64())], _NAMES)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every word, and under the phrase NULL those of all words of the language."""
    counts: defaultdict[str, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for own in counts.values():
            own.pop(b".", None)
            own[None] = own.total()
        yield from _spelt(counts)
        counts.clear()

    for batch in batches:
        for lang, texts in _texts_by_language(batch):
            counts[lang].update(_tokens(texts))
            if sum(map(len, counts.values())) > MOST_TEXTS:
                yield from counted()
    yield from counted()


def tile_counts(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes of (rank of the beginning, rank of the last word), with their counts."""
    across = RANKED_WORDS // TILE
    tile = first // TILE * across + last // TILE
    full = np.flatnonzero(np.bincount(tile) >= TILE * TILE // 2)
    number = np.full(tile.max() + 1, -1) if len(tile) else tile
    number[full] = np.arange(len(full))
    at = number[tile]
    dense = at >= 0
    cells = np.bincount((at[dense] * TILE + first[dense] % TILE) * TILE + last[dense] % TILE)
    used = np.flatnonzero(cells)
    tiles = full[used // (TILE * TILE)]
    codes = (tiles // across * TILE + used // TILE % TILE) * RANKED_WORDS + tiles % across * TILE + used % TILE
    others, n = np.unique(first[~dense] * RANKED_WORDS + last[~dense], return_counts=True)
    return np.concatenate([codes, others]), np.concatenate([cells[used], n])


def phrase_ranks(tokens: list[bytes], words: dict[bytes, int], levels: list[Ranks]) -> tuple[np.ndarray, np.ndarray]:
    """Per position, the ranks of its word and of the phrase of ``len(levels)`` words that begins there.

    -1: not frequent; -2: perhaps frequent, without a rank.
    """
    ranks = word_ranks = np.fromiter(map(words.get, tokens, repeat(-1)), np.int64, len(tokens))
    for more, level in enumerate(levels):
        possible = np.ones(len(tokens), bool)
        if more:
            before, last = ranks[:-more], word_ranks[more:]
            found = np.full(len(tokens), -1)
            found[:-more] = np.where((before >= 0) & (last >= 0), level.of(before * RANKED_WORDS + last), -1)
            possible[:] = False
            possible[:-more] = (before != -1) & (last != -1)
            ranks = found
        if level.others:
            for i in np.flatnonzero(possible & (ranks == -1)).tolist():
                phrase = b" ".join(tokens[i:i + more + 1])
                if phrase != b"." and level.may_hold(phrase):
                    ranks[i] = -2
    return word_ranks, ranks


def phrase_counter(lexicon: Lexicon):
    """A task that counts the phrases with one word more than the longest ranked ones.

    A phrase is left out when the phrase without its first or its last word is rare.
    """
    more = len(lexicon.levels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = lexicon.by_language()
        pairs: list[tuple[np.ndarray, np.ndarray]] = []
        texts: defaultdict[str, Counter] = defaultdict(Counter)
        held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            if pairs:
                codes, n = tile_counts(*(np.concatenate(p).astype(np.int64) for p in zip(*pairs)))
                yield from _coded(codes, n)
            yield from _spelt(texts)
            pairs.clear()
            texts.clear()

        for batch in batches:
            for lang, own in _texts_by_language(batch):
                tokens = _tokens(own)
                if len(tokens) <= more:
                    continue
                word_ranks, ranks = phrase_ranks(tokens, words.get(lang, {}), lexicon.levels)
                before, last = ranks[:-more], word_ranks[more:]
                possible = (before != -1) & (ranks[1:len(ranks) - more + 1] != -1) & (last != -1)
                ranked = possible & (before >= 0) & (last >= 0)
                pairs.append((before[ranked].astype(np.int32), last[ranked].astype(np.int32)))
                held += len(pairs[-1][0])
                if len(others := np.flatnonzero(possible & ~ranked)):
                    texts[lang].update(b" ".join(tokens[i:i + more + 1]) for i in others.tolist())
                if held > MOST_PAIRS or sum(map(len, texts.values())) > MOST_TEXTS:
                    yield from counted()
                    held = 0
        yield from counted()

    return count


def phrase_writer(lexicon: Lexicon):
    """A task that fills in the language and the phrase of coded counts."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = list(lexicon.listed())
        for batch in batches:
            langs, phrases = [], []
            for code, lang, phrase in zip(*(batch.column(c).to_pylist() for c in ("code", "lang", "phrase"))):
                if code is not None:
                    parts = []
                    for level in reversed(lexicon.levels):
                        code, last = divmod(code, RANKED_WORDS)
                        parts.append(last)
                        code = int(level.codes[code])
                    parts.append(code)
                    lang = words[code][0]
                    phrase = b" ".join(words[i][1] for i in reversed(parts)).decode()
                langs.append(lang)
                phrases.append(phrase)
            yield pa.RecordBatch.from_arrays(
                [batch.column("code"), pa.array(langs, pa.string()), pa.array(phrases, pa.string()), batch.column("n")],
                ["code", "lang", "phrase", "n"])

    return write


def _added_up(counts: DataFrame, at_least: int) -> DataFrame:
    summed = counts.groupBy("code", "lang", "phrase").agg(F.sum("n").alias("n"))
    return summed.where((F.col("n") >= at_least) | (F.col("code").isNull() & F.col("phrase").isNull()))


def _most_frequent(counts: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The rows with the largest ``n``, at most ``most``, and all others; rows of equal ``n`` stay together."""
    band = F.floor(F.log2("n") * 16)  # under a thousand bands, whatever the counts
    lowest, total = None, 0
    for r in sorted(counts.groupBy(band.alias("band")).count().collect(), key=lambda r: -r["band"]):
        total += r["count"]
        if total > most:
            break
        lowest = r["band"]
    top = F.lit(False) if lowest is None else band >= lowest
    return counts.where(top), counts.where(~top)


def _bitmap(phrases: DataFrame) -> dict[int, bytes]:
    """A bit for each phrase by the CRC-32 of its text, as blocks of 32,768 bits."""
    bit = F.crc32("phrase") % BITMAP_BITS
    blocks = phrases.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 32768).alias("block"))
    return {r["block"]: bytes(r["bits"]) for r in blocks.agg(F.expr("bitmap_construct_agg(bit % 32768)").alias("bits")).collect()}


def frequent_phrases(docs: DataFrame, longest: int = 3, at_least: int = 10, *, text_col: str = "text", lang_col: str = "lang",
                     ranked_words: int = RANKED_WORDS, ranked_phrases: int = RANKED_PHRASES) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases of up to ``longest`` words that occur often enough.

    The row of a language without a phrase has the number of all its words.
    ``ranked_words`` (at most ``RANKED_WORDS``) and ``ranked_phrases`` bound what is ranked; results don't depend on them.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = stored(_added_up(texts.mapInArrow(count_words, COUNT_SCHEMA), at_least), "words")
    tables = [words.withColumn("words", F.when(F.col("phrase").isNotNull(), F.lit(1)))]
    top, others = _most_frequent(words.where(F.col("phrase").isNotNull()), ranked_words)
    ranked = top.select("lang", "phrase", "n").toArrow().sort_by([("n", "descending"), ("lang", "ascending"), ("phrase", "ascending")])
    lexicon = Lexicon(ranked.drop(["n"]), [Ranks(np.arange(len(ranked)), _bitmap(others))])
    for length in range(2, longest + 1):
        summed = _added_up(texts.mapInArrow(phrase_counter(lexicon), COUNT_SCHEMA), at_least)
        found = stored(summed.mapInArrow(phrase_writer(lexicon), COUNT_SCHEMA), "phrases")
        tables.append(found.withColumn("words", F.lit(length)))
        if length < longest:
            top, others = _most_frequent(found.where(F.col("code").isNotNull()), ranked_phrases)
            codes = top.select("code", "n").toArrow().sort_by([("n", "descending"), ("code", "ascending")])["code"]
            rest = others.unionByName(found.where(F.col("code").isNull()))
            lexicon = Lexicon(lexicon.words, [*lexicon.levels, Ranks(codes.to_numpy(), _bitmap(rest))])
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out.select("lang", "phrase", "words", "n")


def scored(phrases: DataFrame) -> DataFrame:
    """The candidates among :func:`frequent_phrases` with ``a``, ``l``, ``r`` and ``score`` of their lowest cut."""
    known = phrases.where(F.col("phrase").isNotNull())
    parts = F.split("phrase", " ")
    cuts = (known.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), parts.alias("parts"))
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("first", F.array_join(F.slice("parts", F.lit(1), F.col("k")), " "))
            .withColumn("rest", F.array_join(F.slice("parts", F.col("k") + 1, F.col("words") - F.col("k")), " ")))
    firsts = known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rests = known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cut = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).withColumn("score", cut_score())
    lowest = cut.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def cut_score() -> F.Column:
    """floor(1000000 * a * a / (l * r)) of counts below 10^15, in whole numbers of up to 38 digits."""
    a, l, r = (f"cast({c} as decimal(15,0))" for c in "alr")
    return F.expr(f"({a} * {a} * cast(1000000 as decimal(7,0))) div ({l} * {r})")


def without_parts(candidates: DataFrame, share_pct: int = 50) -> DataFrame:
    """Drop the candidates that lie within a longer one with at least ``share_pct`` percent of their count."""
    parts = F.split("phrase", " ")
    within = (candidates.where("words > 2").select("lang", "words", F.col("a").alias("longer"), parts.alias("parts"))
              .withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
              .withColumn("at", F.explode(F.expr("sequence(1, words - size + 1)")))
              .select("lang", F.array_join(F.slice("parts", F.col("at"), F.col("size")), " ").alias("phrase"), "longer")
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    covered = F.coalesce(F.col("longer") * 100 >= F.col("a") * share_pct, F.lit(False))
    return candidates.join(within, ["lang", "phrase"], "left").where(~covered).drop("longer")


def best_of_each_language(candidates: DataFrame, most: int) -> DataFrame:
    """The first ``most`` candidates of each language by score, with their ``rank``.

    Parts of a language are cut to ``most`` rows first, so that no task sorts a whole language.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    lists = F.pmod(F.xxhash64("phrase"), F.lit(int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    first = (candidates.withColumn("_list", lists)
             .withColumn("_n", F.row_number().over(Window.partitionBy("lang", "_list").orderBy(*order)))
             .where(F.col("_n") <= most).drop("_list", "_n"))
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def collocations(docs: DataFrame, longest: int = 3, at_least: int = 10, most: int = 2000, *, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The best ``most`` collocations of each language, with the number ``n`` of all its words."""
    phrases = frequent_phrases(docs, longest, at_least, text_col=text_col, lang_col=lang_col)
    best = best_of_each_language(without_parts(stored(scored(phrases), "candidates")), most)
    totals = phrases.where(F.col("phrase").isNull()).select("lang", "n")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of two and three words in each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
