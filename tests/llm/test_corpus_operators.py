"""The corpus operators against brute force, exact round trips and the tokenizer libraries, on small made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from dabba.llm import (cover_tree, feistel, fingerprints, language, minhash, packing, pseudonyms, quality, sentence_pieces,
                       token_counts, vector_links, warc_fixity)
from dabba.llm.components import connected_components
from dabba.llm.sampling import labelled_sample
from dabba.llm.tokenizing import TextEncoder, tokenizer_json, tokenizer_path
from dabba.session import work_root

# Made-up texts; the extra columns clash with names that the operators use inside.
LONG = " ".join(f"word{i % 700} tail{i % 13}," for i in range(6000))
TEXTS = [None, "", "  \n", "one", "The cat sat.", "The cat sat.", "It's 3 <|endoftext|> naïve café ½ 日本\n\nend ", LONG, LONG + " more", "a  b", "a   \n\n  b \x1f▁ c"]
SCHEMA = "doc_id long, text string, id long, n long, row string, rank int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, 2, "x", 3) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    ours, theirs = TextEncoder(tokenizer_json(tokenizer_path(name))), Tokenizer.from_file(tokenizer_path(name))
    for text in [t or "" for t in TEXTS] + ["'S 'll ΣΑΣ", "a \x1c b .,. \t c", " <|ENDOFTEXT|>x"]:
        want = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.id_bytes(text), "<u4").tolist() == want
        assert ours.count(text) == len(want)


def test_packing_places_every_token_once(docs):
    rows = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), 64).toPandas()
    used = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (used.length.cumsum() - rows.sort_values(["sequence_id", "offset"]).length == rows.sort_values(["sequence_id", "offset"]).offset).all()
    assert used.length.sum().max() <= 64
    assert set(rows.doc_id) == set(range(len(TEXTS)))
    assert rows.sequence_id.nunique() <= 1.05 * rows.length.sum() / 64 + 1
    assert packing.pack(docs.limit(0), tokenizer_path("word_bpe_49k.json")).count() == 0


def test_the_packing_plan_passes_through_no_python_worker(docs, capsys):
    packing.pack(docs, tokenizer_path("word_bpe_49k.json"), 64).explain()
    plan = capsys.readouterr().out
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_a_worker_remembers_the_words_of_one_step_only():
    encoder = TextEncoder(tokenizer_json(tokenizer_path("word_bpe_49k.json")))
    caches = [quality._buckets(), minhash._word_hashes(), encoder.ids, encoder.counts]
    steps = [quality.features, lambda t: minhash.shingle_set(t, 2), encoder.id_bytes, encoder.count]
    for i, step in enumerate(steps * 2):
        step("ka mo")
        step("ti")
        assert [len(c) for c in caches] == [3 * (i % 4 == k) for k in range(4)]


def test_token_counts_come_from_the_cache_on_a_second_run(docs, tmp_path):
    run = lambda: sorted(map(tuple, token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), str(tmp_path)).collect()))
    first = run()
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    assert first == [(i, len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in enumerate(TEXTS)]
    assert run() == first
    # Another corpus with the same cache only adds its new text.
    other = docs.select("doc_id", F.when(F.col("doc_id") == 3, "new").otherwise(F.col("text")).alias("text"))
    rows = lambda: docs.sparkSession.read.parquet(f"{tmp_path}/*").count()
    before = rows()
    assert token_counts.count_tokens(other, tokenizer_path("byte_bpe_50k.json"), str(tmp_path)).count() == len(first) and rows() == before + 1


@pytest.mark.parametrize("longest_common", [64, 3])
def test_sentence_pieces_equal_the_library_and_decode_back(docs, monkeypatch, longest_common):
    monkeypatch.setattr(sentence_pieces, "COMMON_LENGTH", longest_common)  # at 3, most words are joined
    model = tokenizer_path("piece_bpe_32k.model")
    short = docs.where(F.length("text") < 1000)
    encoded = sentence_pieces.encode(short, model)
    library = SentencePieceProcessor(model_file=model)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t) for i, t in enumerate(TEXTS) if t is not None and len(t) < 1000}
    # The vocabulary writes a blank as "▁", so the library cannot tell the two apart either.
    assert all(r.text == TEXTS[r.doc_id].replace("▁", " ") for r in sentence_pieces.decode(encoded, model).collect() if TEXTS[r.doc_id])


def test_sentence_pieces_of_long_blanks_equal_the_library(spark):
    model = tokenizer_path("piece_bpe_32k.model")
    texts = [f"{' ' * n}if x:\n{' ' * (n // 2)}y" for n in (1, 2, 9, 15, 16, 17, 18, 20, 24, 31, 40)]
    encoded = sentence_pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    library = SentencePieceProcessor(model_file=model)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t) for i, t in enumerate(texts)}


def test_sentence_pieces_are_encoded_where_the_texts_are_read(spark, capsys, monkeypatch):
    model = tokenizer_path("piece_bpe_32k.model")
    random = np.random.default_rng(5)
    letters = list("aabeett  \n.,1290éüΣЖ½😀\t()=_-/日")  # made-up words, some of characters outside the vocabulary
    texts = ["".join(random.choice(letters, random.integers(300))) for _ in range(300)] + ["=" * 500, "ha" * 900, ""]
    monkeypatch.setattr(sentence_pieces, "BYTES_TOGETHER", 5_000)
    monkeypatch.setattr(sentence_pieces, "KNOWN_WORDS", 2_000)
    before = set(Path(work_root(spark)).rglob("*"))
    encoded = sentence_pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    library = SentencePieceProcessor(model_file=model)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t) for i, t in enumerate(texts)}
    encoded.explain()
    assert "Exchange" not in capsys.readouterr().out and set(Path(work_root(spark)).rglob("*")) == before


def test_near_duplicates_equal_brute_force(spark, docs):
    random = np.random.default_rng(1)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, t, 1, 2, "x", 3) for i, t in enumerate(TEXTS)]
    for i in range(60):  # copies with a few words changed, around the threshold
        words = [f"x{random.integers(9**9)}" if random.random() < 0.04 else w for w in base]
        rows.append((100 + i, " ".join(words), 1, 2, "x", 3))
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), words=2).collect()}
    sets = {r[0]: set(minhash.shingle_set(r[1], 2).tolist()) for r in rows}
    want = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    want[i] = min(want[i], want[j])
    assert found == want
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (90, 80)], "a long, b long")
    assert dict(map(tuple, connected_components(links).collect())) == {**{i: 0 for i in range(1, 41)}, 90: 80}


def test_cover_trees_find_all_pairs(spark):
    random = np.random.default_rng(2)
    points = np.repeat(random.normal(size=(60, 8)), 6, 0) + random.normal(0, 0.12, (360, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    finder = cover_tree.PairFinder(points, np.ones(360, int), 0.93)
    tree = cover_tree.build(points)
    finder.visit(tree, tree)
    assert (finder.partners == (points @ points.T >= 0.93).sum(1) - 1).all()
    odd = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, None, 1), (4, [0.0, 0.0], 1), (5, [1.0, None], 1), (6, [float("nan"), 1.0], 1), (7, [1.0, 0.0], None)]
    got = vector_links.linked_vectors(spark.createDataFrame(odd, "vec_id long, embedding array<float>, label int"), 0.93)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1, True), (2, 1, 1, False)] + [(i, 0, i, True) for i in range(3, 8)]


def test_far_cells_never_meet_and_no_link_is_lost(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 50)
    random = np.random.default_rng(6)
    points = np.repeat(random.normal(size=(8, 8)), 150, 0) + random.normal(0, 0.2, (1200, 8))  # eight bundles
    points[1100:] = points[:100]  # repeated vectors
    labels = np.where(np.arange(1200) % 10 == 0, 2, 1)  # one large label and a small one
    rows = spark.createDataFrame([(i, p.tolist(), int(k)) for i, (p, k) in enumerate(zip(points, labels))], "vec_id long, embedding array<double>, label int")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = np.arange(1200)
    while ((least := np.where(linked, component, 1200).min(1)) < component).any():
        component = np.minimum(component, least)
    found = sorted(map(tuple, vector_links.linked_vectors(rows, 0.93).collect()))
    assert found == [(i, int(linked[i].sum()), int(component[i]), component[i] == i) for i in range(1200)]
    distinct = rows.where("label = 1").select(F.lit("s").alias("space"), F.col("vec_id").alias("rep"), F.lit(1).cast("long").alias("copies"), F.col("embedding").alias("vector"))
    placed, met = vector_links.in_cells(distinct, 0.93)
    cells = placed.select("cell").distinct().count()
    assert placed.count() == distinct.count() and cells > 10 and met.count() < 0.7 * cells * (cells + 1) / 2


def test_fingerprints_follow_the_text(docs):
    rows = {r.doc_id: r for r in fingerprints.edited_likeness(docs, 3).collect()}
    assert len(rows) == len(TEXTS)
    assert rows[4].fingerprint == rows[5].fingerprint and rows[0].fingerprint == rows[1].fingerprint
    assert rows[5].near_next == 1.0 and rows[8].near_next > 0.9 and rows[7].near_next < 0.2


def test_one_changed_word_costs_only_that_word(spark):
    plain = [f"word{i}" for i in range(200)]  # no punctuation anywhere
    han = [chr(0x4E00 + i) for i in range(200)]  # no blanks either
    changed = lambda parts: parts[:100] + ["龍"] + parts[101:]
    rows = [(0, 1, " ".join(plain), " ".join(changed(plain))), (0, 2, "".join(han), "".join(changed(han)))]
    found = fingerprints.fingerprint_pairs(spark.createDataFrame(rows, "range int, row long, text string, other string"))
    assert all(r.near > 0.85 for r in found.select(fingerprints.likeness("fingerprint", "other_fingerprint").alias("near")).collect())


def test_likeness_estimates_the_weighted_jaccard(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(150):
        one = [f"w{x}" for x in rng.zipf(1.4, 120) % 400]
        rows.append((i % 3, i, " ".join(one), " ".join(one[:int(rng.integers(0, 120))] + [f"v{x}" for x in rng.integers(0, 90, 30)])))
    near = fingerprints.likeness("fingerprint", "other_fingerprint").alias("near")
    found = fingerprints.fingerprint_pairs(spark.createDataFrame(rows, "range int, row long, text string, other string")).select("row", near).collect()
    errors = []
    for r in found:
        one, two = (Counter(text.split()) for text in rows[r.row][2:])
        errors.append(r.near - (one & two).total() / (one | two).total())
    assert len(errors) == 150 and abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.11


def test_repeated_ids_stay_separate_documents(spark):
    texts = [(7, "b c d"), (7, "b c d"), (7, "a"), (3, "x y"), (None, "z"), (9, None)]
    rows = fingerprints.edited_likeness(spark.createDataFrame(texts, "doc_id long, text string"), 4).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in rows) == [(0, 1), (3, 3), (7, 1), (7, 5), (7, 5), (9, 0)]
    assert len({r.fingerprint for r in rows if r.n_chars == 5}) == 1
    follows = {"": "a", "a": "b c d", "x y": "z", "z": ""}  # in descending order of ids, then by text
    edits = {hashlib.sha256((t[:len(t) - len(t) // 2] + n[:len(t) // 2]).encode()).hexdigest() for t, n in follows.items()}
    assert edits <= {r.edited_sha256 for r in rows}


def test_pseudonyms_keep_format_and_links(docs):
    key = b"a key made up for this test"
    assert sorted(feistel.permuted(i, 1000, key) for i in range(1000)) == list(range(1000))
    assert all(feistel.permuted(feistel.permuted(i, 1000, key), 1000, key, undo=True) == i for i in range(0, 1000, 37))
    # Made-up personal data.
    text, n = pseudonyms.pseudonymised("4111 1111 1111 1111 4111111111111111 2021-02-28 28.2.2021 2021-02-30 a.b@mail.com", key)
    parts = text.split(" ")
    assert n == 5 and "".join(parts[:4]) == parts[4] and pseudonyms.luhn_digit(parts[4][:-1]) == int(parts[4][-1])
    assert [int(p) for p in parts[5].split("-")] == [int(p) for p in parts[6].split(".")][::-1] and parts[7] == "2021-02-30"
    kept = pseudonyms.replace_personal_data(docs, key)
    assert kept.columns == docs.columns and [r.text for r in kept.orderBy("doc_id").collect()] == TEXTS


@pytest.mark.parametrize("text, hidden, n", [  # made-up payment texts with well-known test numbers
    ("4111 1111 1111 1111 12/25", ["4111 1111 1111 1111"], 1),
    ("4111111111111111 123", ["4111111111111111"], 1),
    ("4111111111111111 28.2.2021", ["4111111111111111", "28.2.2021"], 2),
    ("order 1234 4111 1111 1111 1111", ["4111 1111 1111 1111"], 1),
    ("DE89370400440532013000 EUR", ["DE89370400440532013000"], 1),
    ("call 2125550123, not 1700000000", ["2125550123"], 1),
    ("at 2021-02-28T10:00:00Z", ["2021-02-28"], 1),
])
def test_numbers_are_found_next_to_others(text, hidden, n):
    key = b"a key made up for this test"
    want = text
    for value in hidden:
        alone, _ = pseudonyms.pseudonymised(value, key)
        assert alone != value
        want = want.replace(value, alone)
    assert pseudonyms.pseudonymised(text, key) == (want, n)


def test_secrets_are_replaced_as_a_whole():
    key = b"a key made up for this test"
    for secret in ("Tr0ub4dor&3xyz!", "correcthorse", "x" * 300 + "&last"):  # made up
        text, n = pseudonyms.pseudonymised(f'password="{secret}" and more', key)
        parts = text.removeprefix('password="').split('"')
        assert n == 1 and parts[1] == " and more" and len(parts[0]) == len(secret)
        assert not any(a == b and len(a) > 3 for a, b in zip(parts[0].split("&"), secret.split("&")))


@pytest.fixture(scope="module")
def records(spark):
    body = F.repeat(F.lit("x"), F.col("id").cast("int") % 90)
    return warc_fixity.warc_records(spark.range(5000).select(F.col("id").alias("page_id"), F.lit("http://a.example").alias("url"), body.alias("html")))


def _tree(records):
    return warc_fixity.merkle_tree(warc_fixity.record_hashes(records))


def test_audit_finds_exactly_the_damage(records):
    # Deliberately damaged: some records lost, some cut short, so all later ones of their archive move.
    draw = F.col("number") % 400
    replica = records.where(draw != 7).withColumn("record", F.when(draw == 200, F.lit(b"?")).otherwise(F.col("record")))
    digests = {r.digest: r.number for r in records.select("number", F.sha2("record", 256).alias("digest")).collect()}
    tree = _tree(records)
    found = warc_fixity.damaged_records(tree, _tree(replica)).collect()
    want = {(n, "missing" if n % 400 == 7 else "changed") for n in range(5000) if n % 400 in (7, 200)}
    assert {(digests[r.digest], r.state) for r in found} == want and len(found) == len(want)
    assert warc_fixity.compared_records(tree, tree).count() == 0
    assert {r.state for r in warc_fixity.damaged_records(_tree(records.limit(0)), tree).select("state").distinct().collect()} == {"added"}


def test_one_shortened_record_is_one_change(records):
    short = F.when(F.col("number") == 100, F.substring("record", F.lit(1), F.octet_length("record") - 1)).otherwise(F.col("record"))
    states = warc_fixity.compared_records(_tree(records), _tree(records.withColumn("record", short))).groupBy("state").count().collect()
    counts = {r.state: r["count"] for r in states}
    assert counts["changed"] == 1 and counts["moved"] == 1899 and set(counts) <= {"changed", "moved", "same"}


def test_samples_are_bounded_for_each_label(spark):
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 500 > 0, "most").otherwise("few").alias("label"))
    counts = {r.label: r["count"] for r in labelled_sample(labels.select("doc_id"), labels, 640).groupBy("label").count().collect()}
    assert counts == {"most": 640, "few": 40}


def test_quality_and_language_on_held_out_texts(spark):
    # Invented words: good texts against texts with symbols after every word, in two invented languages.
    random = np.random.default_rng(3)
    rows = []
    for i in range(400):
        lang, good = ("aa", "ka mo ti lu".split()) if i % 2 else ("bb", "zzr xqu wyr vvx".split()), i % 4 < 2
        words = ["".join(random.choice(lang[1], 2)) + ("" if good else "#$%") for _ in range(30)]
        rows.append((i, " ".join(words), lang[0], int(good)))
    rows += [(900, None, None, None), (901, "", None, None), (902, "12 34", "aa", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    train, test = docs.where("doc_id % 3 > 0"), docs.where("doc_id % 3 = 0 or doc_id > 899")
    model = quality.train(train, train.select("doc_id", "label"))
    scored = quality.with_quality(test, model).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored if r.doc_id < 900]) > 0.98 and all(0 <= r.score <= 1 for r in scored)
    network, languages = language.fit_languages(train.limit(200))
    found = {r.doc_id: r for r in language.with_language(test, network, languages).collect()}
    assert np.mean([r.lang_pred == r.lang for i, r in found.items() if i < 900]) > 0.98
    assert all(found[i].lang_pred == "und" for i in (900, 901, 902))


def test_texts_without_a_clear_language_are_dropped(spark):
    # Two invented languages, and unlabelled texts that fit neither.
    random = np.random.default_rng(4)
    words = {"aa": "ka mo ti lu".split(), "bb": "zzr xqu wyr vvx".split()}
    text = lambda *langs: " ".join("".join(random.choice(words[lang], 2)) for lang in langs * (30 // len(langs)))
    rows = [(i, text(lang), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    rows += [(900 + i, text("aa", "bb"), None) for i in range(20)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    ids = [r.doc_id for r in kept.collect()]
    assert sum(i < 900 for i in ids) >= 196 and sum(i >= 900 for i in ids) <= 1


def test_document_quality_uses_the_metadata(spark, tmp_path):
    # Made-up rows with one text, so that only the metadata tells them apart.
    rows = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("one text").alias("text"), (F.col("id") % 2 * 9000).alias("n_chars"))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    rows.select("doc_id", (F.col("doc_id") % 2).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    scores = {r.doc_id: r.score for r in quality.document_quality(spark, str(tmp_path)).collect()}
    assert min(s for i, s in scores.items() if i % 2) > max(s for i, s in scores.items() if i % 2 == 0)
