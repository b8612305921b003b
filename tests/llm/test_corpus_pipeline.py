"""The whole corpus pipeline on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from dabba.llm.stored import stored

WORDS = {"aa": "ka mo ti lu".split(), "bb": "zzr xqu wyr vvx".split()}  # two invented languages
# The extra columns clash with names that the stages use inside.
SCHEMA = "doc_id long, text string, lang string, n_chars long, _score string, _language int, _Share int, label string, id long, length int"


@pytest.fixture
def stages(monkeypatch):
    """What each stage of a run left, in order."""
    left = []
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, label: left.append(stored(df, label)) or left[-1])
    return left


def _write(spark, folder, texts, labels):
    rows = [(i, t, lang, len(t or ""), "x", 1, 2, "y", 3, 4) for i, t, lang in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_every_stage_takes_out_what_it_should(spark, tmp_path, stages):
    random = np.random.default_rng(8)
    text = lambda lang, n, end="": " ".join("".join(random.choice(WORDS[lang], 3)) + end for _ in range(n))
    good = [(i, text(("aa", "bb")[i % 2], 40), ("aa", "bb")[i % 2]) for i in range(200)]
    bad = [(200 + i, text(("aa", "bb")[i % 2], 40, "#$%"), ("aa", "bb")[i % 2]) for i in range(200)]
    very_long = text("aa", 60_000)
    # Made-up personal data in an otherwise good text.
    personal = text("aa", 60) + " jo.doe@mail.example " + text("aa", 60)
    odd = [(400, None, None), (401, "", "aa"), (402, " \n ", None), (403, very_long, None), (404, very_long + " ka", None),
           (405, good[0][1], "aa"), (406, personal, None), (407, good[3][1] + " zzr", None), (408, good[5][1], None), (None, text("aa", 50), None)]
    again = [good[7]]  # a repeated row
    _write(spark, tmp_path, good + bad + odd + again, [(i, int(i < 200)) for i in range(400)] + [(401, None), (None, 1)])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()

    ids = [[r.doc_id for r in left.select("doc_id").collect()] for left in stages]
    assert all(left.columns == stages[0].columns == [c.split()[0] for c in SCHEMA.split(", ")] for left in stages[:-1])
    assert stages[3].select("_score", "_language", "_Share", "label").distinct().collect() == [("x", 1, 2, "y")]
    judged, spoken, single, hidden, _ = ids
    assert sum(i in judged for i in range(200)) >= 198 and not set(judged) & set(range(200, 400))
    assert set(spoken) <= set(judged) and not {400, 401, 402} & set(spoken) and len(set(judged) & set(range(200)) - set(spoken)) <= 4
    assert {403, 404, 405, 406, 407, 408, None} <= set(spoken)
    assert set(spoken) - set(single) == {404, 405, 407, 408} and single.count(7) == 2
    assert sorted(hidden, key=str) == sorted(single, key=str)
    texts = {r.doc_id: r.text for r in stages[3].collect()}
    assert "jo.doe@" not in texts[406] and len(texts[406]) == len(personal) and texts[403] == very_long
    assert {r.doc_id for r in packed} == set(hidden) and sum(r.doc_id == 403 for r in packed) > 10


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    _write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
