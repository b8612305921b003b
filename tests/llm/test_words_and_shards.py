"""Spelling variants, collocations and shards against brute force, on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dabba.llm import phrases, sharding, spelling

# Made up; the extra columns clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, n long, word string, shard string, size int, phrase string"


def frame(spark, texts, langs=("en",)):
    return spark.createDataFrame([(i, t, langs[i % len(langs)], 1, "x", "y", 2, "z") for i, t in enumerate(texts)], SCHEMA)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    random = np.random.default_rng(3)
    counts: dict[str, int] = {"aaaaa": 9, "aaaaaa": 4, "aaaaaaa": 2, "ababab": 7, "bababa": 3, "babab": 3, "ababa": 8, "Éabcd": 5, "éabcd": 20, "xxabcd": 1}
    for _ in range(400):  # few letters, so that many words are near each other and bigrams repeat within words
        counts["".join(random.choice(list("abcé"), random.integers(5, 9)))] = int(random.integers(1, 60))
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert set(found) == set(counts)
    form = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), form[word])
        assert found[word].form_n == (counts[best] if form[word] else None)
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        assert found[word].root == root


def test_words_are_runs_of_letters(spark):
    docs = frame(spark, [None, "", "don't STOP-stop Éa éa×b 12", "stop ÷ " * 3])
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == {"don": 1, "t": 1, "stop": 5, "Éa": 1, "éa×b": 1, "÷": 3}
    assert spelling.common_word_variants(docs.limit(0)).count() == 0


def brute_collocations(texts, langs, at_least, most):
    """The definition, with Python's whole numbers."""
    f: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for i, text in enumerate(texts):
        lang = langs[i % len(langs)] or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        rows = []
        for p, a in counts.items():
            if len(p) == 1 or a < at_least:
                continue
            cut = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            longer = [n for q, n in counts.items() if len(q) > len(p) and n >= at_least and p in (q[:2], q[1:])]
            if not any(100 * n >= 50 * a for n in longer):
                rows.append((-cut[0], -a, " ".join(p).encode(), counts[p[:cut[1]]], counts[p[cut[1]:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most])]
    return sorted(out)


@pytest.mark.parametrize("ranked_words,ranked_phrases", [(phrases.RANKED_WORDS, phrases.RANKED_PHRASES), (6, 5), (0, 0)])
def test_collocations_equal_brute_force(spark, ranked_words, ranked_phrases):
    random = np.random.default_rng(5)
    words = ["The", "cat", "sat", "on", "a", "mat", "été", "\x1c", "x-y", "日本", "rare"]
    weights = np.array([9, 5, 5, 4, 4, 3, 2, 2, 1, 1, 0.2])
    texts: list[str | None] = [None, "", " . ,\n", "a " * 300]
    texts += ["".join(random.choice(words, p=weights / weights.sum()) + random.choice([" ", "  ", "\t", ". ", ", "], p=[.7, .1, .1, .05, .05])
                      for _ in range(80)) + "New York City " * int(random.integers(3)) for _ in range(60)]
    langs = ["en", None, "de"]
    rows = phrases.frequent_phrases(frame(spark, texts, langs), ranked_words=ranked_words, ranked_phrases=ranked_phrases)
    counted = {(r.lang, r.phrase): r.n for r in rows.collect()}
    assert len(counted) == rows.count()
    if ranked_words == phrases.RANKED_WORDS:
        for most in (2000, 7):
            assert sorted(map(tuple, phrases.collocations(frame(spark, texts, langs), most=most).collect())) == brute_collocations(texts, langs, 10, most)
    else:
        assert counted == {(r.lang, r.phrase): r.n for r in phrases.frequent_phrases(frame(spark, texts, langs)).collect()}


def test_full_tiles_are_counted_like_sparse_ones():
    random = np.random.default_rng(7)
    first = np.concatenate([random.integers(0, 256, 80_000), random.integers(0, 2**20, 5_000)])
    last = np.concatenate([random.integers(256, 512, 80_000), random.integers(0, phrases.RANKED_WORDS, 5_000)])
    codes, n = phrases.tile_counts(first, last)
    assert dict(zip(codes.tolist(), n.tolist(), strict=True)) == Counter((first * phrases.RANKED_WORDS + last).tolist())


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [(10**14 + 7, 10**14 + 9, 10**14 + 31), (3 * 10**13, 10**14, 9 * 10**13), (10, 10, 10)]
    found = spark.createDataFrame(counts, "a long, l long, r long").withColumn("score", phrases.cut_score()).collect()
    assert [r.score for r in found] == [10**6 * a * a // (l * r) for a, l, r in counts]


def test_best_fit_takes_the_tightest_shard():
    assert sharding.best_fit_decreasing([4, 6, 5, 3, 2, 7], 10) == [1, 1, 2, 0, 2, 0]
    random = np.random.default_rng(9)
    sizes = random.integers(1, 90, 500).tolist()
    rooms: list[int] = []
    want = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [(room, s) for s, room in enumerate(rooms) if room >= sizes[i]]
        s = min(fits)[1] if fits else len(rooms)
        rooms += [] if fits else [100]
        rooms[s] -= sizes[i]
        want[i] = s
    assert sharding.best_fit_decreasing(sizes, 100) == want


def test_shards_are_even_and_keep_equal_texts_together(spark, tmp_path):
    random = np.random.default_rng(11)
    texts = [None, "", "é"] + ["copy " * 40] * 30 + ["x" * int(n) + str(i) for i, n in enumerate(random.integers(0, 300, 700))]
    placed = sharding.with_shard(frame(spark, texts), shards=5)
    assert placed.columns == ["doc_id", "text", "lang", "n", "word", "size", "phrase", "shard"]
    rows = sharding.with_slot(placed.select("doc_id", "text", "shard", sharding.text_size().alias("size")), ["doc_id"]).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    assert rows.groupby(rows.text.fillna("")).shard.nunique().max() == 1
    loads = rows.groupby("shard")["size"].sum()
    assert len(loads) == 5 and loads.max() - loads.min() <= 10
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    sharding.write_shards(placed, f"{tmp_path}/shards", 2)
    assert spark.read.parquet(f"{tmp_path}/shards/shard=3").count() == (rows.shard == 3).sum()
    assert sharding.with_shard(frame(spark, texts).limit(0), shards=5).count() == 0


def test_fixed_capacity_and_groups_above_the_fair_share(spark):
    texts = ["a" * 99] * 6 + [str(i) * 9 for i in range(10)] * 3
    one = {r.doc_id: r.shard for r in sharding.with_shard(frame(spark, texts), shards=3).collect()}
    assert {one[i] for i in range(6)} == {0} and {s for i, s in one.items() if i > 5} == {1, 2}
    filled = sharding.with_shard(frame(spark, texts), capacity=100).groupBy("shard").agg(F.sum(sharding.text_size())).collect()
    assert sorted(r[1] for r in filled) == [30, 90, 90, 90, 600]
    assert sharding.even_shards([], 4) == [] and sharding.even_shards([5], 4) == [0]
