"""Language identification with a bidirectional recurrent network over bytes.

The network (``dabba.llm.bigru``) labels every byte position of a text, and a
document's probabilities are the means over its positions.  Texts are
lower-cased and read whole, in windows that the workers process side by side.

Training takes the whole texts of a bounded sample of up to ``SAMPLE_ROWS``
documents per language, and draws each document equally often.

Defined cases: a null text, or one without a letter, is ``und`` with score 0;
repeated rows get equal results; without any labelled row every document is
``und``; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.bigru import BiGru, train
from dabba.llm.sampling import crc_remainder, labelled_sample

UNDETERMINED = "und"
SAMPLE_ROWS = 320
TRAIN_WINDOW = 64
WINDOW = 128
AT_ONCE = 2048


def _bytes(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def _windows(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, with 0 after each text's end, and the number of windows of each text."""
    counts = np.array([-(-len(b) // width) for b in texts], int)
    padded = b"".join(b.ljust(n * width, b"\0") for b, n in zip(texts, counts))
    return np.frombuffer(padded, np.uint8).reshape(-1, width), counts


def fit_languages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> tuple[BiGru, list[str]]:
    """The network and its languages, learned from the texts and non-null languages of ``docs``."""
    labels = docs.select(id_col, F.col(lang_col).alias("label"))
    texts = docs.where(F.length(text_col) > 0).select(id_col, F.col(text_col).alias("text"))
    sample = labelled_sample(texts, labels, SAMPLE_ROWS, id_col=id_col).select("label", "text")
    rows = sorted((r["label"], _bytes(r["text"])) for r in sample.collect())
    languages = sorted({label for label, _ in rows})
    windows, counts = _windows([text for _, text in rows], TRAIN_WINDOW)
    return train(windows, counts, np.array([languages.index(label) for label, _ in rows], int), len(languages)), languages


def document_probabilities(model: BiGru, texts: list[str]) -> np.ndarray:
    """Mean label probabilities over the positions of each text (texts, labels)."""
    totals = np.zeros((len(texts), len(model.bias)))
    windows, counts = _windows([_bytes(t) for t in texts], WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    for at in range(0, len(windows), AT_ONCE):
        data = np.ascontiguousarray(windows[at:at + AT_ONCE].T)
        found = model.probabilities(data)
        found[data == 0] = 0
        np.add.at(totals, owner[at:at + AT_ONCE], found.sum(0))
    return totals / np.maximum(totals.sum(1, keepdims=True), 1e-9)


def with_language(docs: DataFrame, model: BiGru, languages: list[str], *, text_col: str = "text",
                  lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its share of the positions for every row; no row is moved."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series, has_letter: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
        rows = np.flatnonzero(has_letter.to_numpy(bool)) if languages else []
        if len(rows):
            shares = document_probabilities(model, texts.iloc[rows].tolist())
            out.loc[rows, "lang"] = [languages[k] for k in shares.argmax(1)]
            out.loc[rows, "score"] = shares.max(1)
        return out

    text = F.col(text_col)
    found = predict(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))
    return docs.withColumns({lang_col: found["lang"], score_col: found["score"]})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents of ``folder``; a third of them is held out of the training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = crc_remainder("doc_id", 3) == 1
    model, languages = fit_languages(docs.where(~held_out))
    return with_language(docs, model, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
