"""SentencePiece encoding and decoding with a byte-pair vocabulary, over a lattice of pieces.

A text is cut into words, each with the blanks before it.  A task encodes the
new words of a few texts together, as columns:

1. the spans of their characters, from each start one character longer at a
   time, are joined to the prefixes of the piece table.  The spans that are
   pieces are the edges of a lattice over the characters;
2. a fold over the lattice merges neighbouring symbols, as the byte-pair
   vocabulary defines: each step takes, in every stretch that edges hold
   together, the best edge that joins exactly two symbols side by side.

The piece table's size is the vocabulary's, so it is broadcast.  Texts are
encoded where they are read, without a shuffle or a stored table, and a worker
remembers the ids of up to ``KNOWN_WORDS`` words.

Defined cases: null and empty texts have no ids; characters outside the
vocabulary become one id per UTF-8 byte; repeated rows are encoded alike; other
columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from dabba.llm.tokenizing import tokenizer_path
from dabba.llm.word_caches import only

BLANK = "▁"
CUT = "\x1f"
# Texts of about this many bytes are encoded together, which bounds the memory of their lattice.
BYTES_TOGETHER = 1 << 20
KNOWN_WORDS = 400_000
# Longer words are encoded again each time, which bounds the size of the remembered ones.
COMMON_LENGTH = 64
NO_RANK = 1 << 30

_CUTS = re.compile(f"(?<=[^{BLANK}])(?={BLANK})|(?<=\n)|(?=\n)")


def _ordinary_pieces(model_file: str) -> list[tuple[str, int, float]]:
    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), i, -model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """``piece``, ``id`` and ``rank`` (0 for the best score) of the ordinary pieces of a vocabulary with byte fallback."""
    return spark.createDataFrame(_ordinary_pieces(model_file), "piece string, id int, rank double")


def first_byte_id(model_file: str) -> int:
    return SentencePieceProcessor(model_file=model_file).piece_to_id("<0x00>")


def _words(text: str | None) -> list[str]:
    """The words of a text, with some empty strings between them.

    No piece goes on from another character into a blank, or across a line break.
    """
    if not text:
        return []
    if CUT in text or BLANK in text:
        return _CUTS.split(BLANK + text.replace(" ", BLANK))
    # The same cuts by plain replacements, several times faster, for texts without the characters these use.
    cut = (" " + text).replace(" ", CUT + BLANK).replace(BLANK + CUT, BLANK)
    return cut.replace("\n", f"{CUT}\n{CUT}").split(CUT)


class Lattice:
    """Encodes words over the lattice of their pieces.

    The piece table is kept by prefix: prefix ``i`` has ``id[i]`` and ``rank[i]`` (``NO_RANK`` if it is no piece itself),
    and ``keys`` and ``longer`` say which prefix follows from a prefix and one more character.
    """

    def __init__(self, pieces: list[tuple[str, int, float]], byte_id: int):
        prefixes = {"": 0}
        for piece, _, _ in pieces:
            for n in range(1, len(piece) + 1):
                prefixes.setdefault(piece[:n], len(prefixes))
        keys = np.array([prefixes[p[:-1]] << 21 | ord(p[-1]) for p in prefixes if p])
        self.longer = np.argsort(keys) + 1
        self.keys = np.sort(keys)
        self.goes_on = np.isin(np.arange(len(prefixes)), keys >> 21)
        at = [prefixes[piece] for piece, _, _ in pieces]
        self.id = np.full(len(prefixes), -1, np.int32)
        self.id[at] = [i for _, i, _ in pieces]
        self.rank = np.full(len(prefixes), NO_RANK)
        self.rank[at] = np.unique([rank for _, _, rank in pieces], return_inverse=True)[1]
        self.longest = max(len(piece) for piece, _, _ in pieces)
        self.byte_id = byte_id
        self.known: dict[str, bytes] = {}

    def _edges(self, chars: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The prefix that each span is, by size and start (0 if none); ``left`` counts the characters to the word's end."""
        edges = np.zeros((self.longest + 1, len(chars) + 1), np.int32)
        start, prefix = np.arange(len(chars)), np.zeros(len(chars), np.int64)
        for size in range(1, self.longest + 1):
            wanted = prefix << 21 | chars[start + size - 1]
            row = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[row] == wanted
            start, prefix = start[found], self.longer[row[found]]
            edges[size, start] = prefix
            more = self.goes_on[prefix] & (left[start] > size)
            start, prefix = start[more], prefix[more]
        return edges

    def _merge(self, edges: np.ndarray) -> np.ndarray:
        """The end of the symbol that starts at each character, or 0 where none starts, after all merges."""
        n = edges.shape[1] - 1
        held = np.zeros(n + self.longest + 1, np.int32)  # by how many edges a character is held to the one before it
        for size in range(2, self.longest + 1):
            start = np.flatnonzero(self.rank[edges[size]] < NO_RANK)
            held[start + 1] += 1
            held[start + size] -= 1
        first = np.flatnonzero(np.cumsum(held[:n]) == 0)
        sizes = np.diff(first, append=n)
        # The last place stands for the end of all words: nothing joins it.
        end, before = np.arange(1, n + 2), np.arange(-1, n)
        end[n] = n

        def best_first(start: np.ndarray) -> np.ndarray:
            """Orders merges of the symbol at ``start`` and the next one by rank, then by place."""
            size = end[end[start]] - start
            prefix = np.where((end[start] < n) & (size <= self.longest), edges[np.minimum(size, self.longest), start], 0)
            return self.rank[prefix] << 32 | start

        order = best_first(np.arange(n + 1))
        chars = np.flatnonzero(np.repeat(sizes > 1, sizes))
        sizes = sizes[sizes > 1]
        while len(sizes):
            best = np.minimum.reduceat(order[chars], np.cumsum(sizes) - sizes)
            open_ = best < NO_RANK << 32
            if not open_.all():
                chars, sizes, best = chars[np.repeat(open_, sizes)], sizes[open_], best[open_]
            start = best & 0xFFFFFFFF
            gone = end[start]
            end[start] = end[gone]
            before[end[gone]] = start
            end[gone], order[gone] = 0, NO_RANK << 32
            order[start] = best_first(start)
            order[before[start]] = best_first(before[start] % (n + 1))
        return end[:n]

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        if not len(chars):
            return [b""] * len(words)
        edges = self._edges(chars, np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars)))
        end = self._merge(edges)
        start = np.flatnonzero(end)
        ids = self.id[edges[end[start] - start, start]]
        # Characters outside the vocabulary become their bytes.
        other = chars[start[ids < 0]]
        count = np.ones(len(start), np.int64)
        count[ids < 0] += (other >= 0x80).astype(np.int64) + (other >= 0x800) + (other >= 0x10000)
        ids = np.repeat(ids, count)
        ids[ids < 0] = np.frombuffer(other.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8) + np.int32(self.byte_id)
        before = np.zeros(len(chars) + 1, np.int64)
        before[start + 1] = count
        cuts = (np.cumsum(before)[np.concatenate([[0], np.cumsum(lengths)])] * 4).tolist()
        raw = ids.astype("<i4").tobytes()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts; each word that is not remembered is encoded once."""
        known = only(self.known)
        cut = [_words(text) for text in texts]
        words = set().union(*cut)
        if len(known) + len(words) > KNOWN_WORDS:
            known.clear()
        new = list(words.difference(known))
        known.update(zip(new, self.encode(new)))
        out = [b"".join(map(known.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > COMMON_LENGTH:
                del known[word]
        return out


def encode(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``ids`` of every row's whole text."""
    lattice = docs.sparkSession.sparkContext.broadcast(Lattice(_ordinary_pieces(model_file), first_byte_id(model_file)))

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
            groups = np.cumsum(sizes) // BYTES_TOGETHER
            first = np.flatnonzero(np.diff(groups, prepend=-1))
            for start, rows in zip(first.tolist(), np.diff(first, append=len(groups)).tolist()):
                part = batch.slice(start, rows)
                ids = lattice.value.encode_texts(part.column(1).to_pylist())
                ends = np.cumsum([0] + [len(i) // 4 for i in ids])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], [id_col, "ids"])

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("ids", ArrayType(IntegerType()))])
    return docs.select(id_col, text_col).mapInArrow(encode_rows, schema)


def decode(encoded: DataFrame, model_file: str, *, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and the ``text`` of rows with ``ids``: pieces and raw bytes in order, without the first blank."""
    first = first_byte_id(model_file)
    pieces = piece_table(encoded.sparkSession, model_file).select("id", F.encode("piece", "UTF-8").alias("raw"))
    raw_bytes = encoded.sparkSession.range(256).select(
        (F.col("id") + first).cast("int").alias("id"), F.unhex(F.lpad(F.hex("id"), 2, "0")).alias("raw"))
    rows = encoded.select(F.struct(F.col(id_col), F.monotonically_increasing_id().alias("n")).alias("row"), "ids")
    places = rows.select("row", F.posexplode_outer("ids").alias("at", "id"))
    named = places.join(F.broadcast(pieces.unionByName(raw_bytes)), "id", "left")
    parts = F.sort_array(F.collect_list(F.struct("at", F.hex("raw").alias("raw"))))["raw"]
    text = F.decode(F.unhex(F.concat_ws("", parts)), "UTF-8")
    return named.groupBy("row").agg(F.replace(text, F.lit(BLANK), F.lit(" ")).alias("text")).select(
        F.col("row")[id_col].alias(id_col), F.substring("text", F.lit(2), F.length("text")).alias("text"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of all documents of ``folder``."""
    return encode(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("piece_bpe_32k.model"))
