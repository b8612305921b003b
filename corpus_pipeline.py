"""Clean, de-duplicate, pseudonymise and pack a document corpus for training.

Each stage takes (spark, docs, folder of the tables) and returns what it keeps.
``run`` stores every stage's result as Parquet and gives it to the next one.

Defined cases: a null text counts as an empty one for its quality and goes at
the latest for want of a language; rows with one id stay or go together as near
duplicates, and a row without an id stays; other columns are carried along until
the packing, whatever their names; empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm import language, minhash, packing, pseudonyms, quality
from dabba.llm.stored import stored
from dabba.llm.tokenizing import tokenizer_path

# A text goes when no language holds this share of its positions.  Of held-out
# texts, 99% in learned languages reach it, and 6 to 16% in a language left out.
LEAST_LANGUAGE_SHARE = 0.9


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.train(docs, labels.select("doc_id", F.col("quality").cast("int").alias("label")), metadata=quality.METADATA)
    score = _unused(docs, "_score")
    scored = quality.with_quality(docs, model, score, metadata=quality.METADATA)
    return scored.where(F.col(score) >= quality.THRESHOLD).drop(score)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents without a determined language."""
    model, languages = language.fit_languages(docs)
    lang, share = _unused(docs, "_language"), _unused(docs, "_share")
    found = language.with_language(docs, model, languages, lang_col=lang, score_col=share)
    return found.where((F.col(lang) != language.UNDETERMINED) & (F.col(share) >= LEAST_LANGUAGE_SHARE)).drop(lang, share)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, by five-word shingles."""
    copies = minhash.near_duplicates(docs, words=5, threshold=0.8).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data with pseudonyms."""
    return pseudonyms.replace_personal_data(docs, pseudonyms.session_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' pieces in training sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
