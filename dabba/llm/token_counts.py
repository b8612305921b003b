"""Token counts of documents, with a stored cache keyed by content and tokenizer.

A document's content digest is joined with the counts already stored for the
same tokenizer.  Each distinct text without a stored count is encoded once,
and its count is appended to the cache.  Copies of a text cost nothing, and a
later run over grown data encodes only what is new.

Defined cases: a null text counts as empty (0 tokens); repeated rows each get
their result; columns besides the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.tokenizing import encoder, tokenizer_json, tokenizer_path, version_digest
from dabba.session import state_dir
from dabba.sources import storage

CACHE_SCHEMA = "digest binary, n_tokens long"


def encode_misses(texts: DataFrame, config: str) -> DataFrame:
    """``digest`` and ``n_tokens`` of rows with ``digest`` and ``text``."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(config)
        for batch in batches:
            n = pa.array([encode.count(t.as_py()) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), n], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(counts, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``cache`` is the folder of stored counts; each tokenizer has its own
    subfolder, named by the digest of its file.
    """
    spark = docs.sparkSession
    config = tokenizer_json(tokenizer_file)
    known_path = f"{cache.rstrip('/')}/tokenizer-{version_digest(config)}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))

    # Copies collapse before the shuffle, so a text shared by many rows travels once per task.
    misses = rows.groupBy("digest").agg(F.first("text").alias("text"))
    if storage.exists(spark, known_path):
        known = spark.read.schema(CACHE_SCHEMA).parquet(known_path)
        misses = misses.join(known, "digest", "left_anti")
    encode_misses(misses, config).write.mode("append").parquet(known_path)

    # Two runs that append at the same time may store a digest twice, with equal counts.
    known = spark.read.schema(CACHE_SCHEMA).parquet(known_path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = rows.select(id_col, "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(known, "digest").select(id_col, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str, context: int = 1024) -> DataFrame:
    """Per document of ``folder``: bytes, tokens, and whether the text is longer than ``context`` tokens.

    The corpus keeps its cache across changes of this library.  To share one between corpora, give
    :func:`count_tokens` the same folder.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), state_dir(spark, "token_counts", folder))
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
