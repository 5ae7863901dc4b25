"""Importance sampling, overlap links and hard negatives against brute force."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from seqlens.llm import hard_negatives, importance, overlap_join

DOC = "doc_id long, text string"


# -- importance sampling ------------------------------------------------------

def runs_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def brute_resample(docs, target, share=5):
    bucket = lambda run: zlib.crc32(run.encode()) % 10_000
    s = Counter(bucket(r) for _, text in docs for r in runs_of(text)[1])
    t = Counter(bucket(r) for text in target for r in runs_of(text)[1])
    all_s, all_t = s.total(), t.total()
    rows = {}
    for i, text in docs:
        n_words, runs = runs_of(text)
        gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
        weight = sum(gain(bucket(r)) for r in runs)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words]
    able = sorted((i for i in rows if rows[i][4] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: share * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


def test_resampling_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(importance, "PIECE", 300)
    rng = random.Random(1)
    vocabulary = ["Ab", "b2", "Été", "x", "yy", "ÀB", "z9z", "漢字", "I", "K"]
    docs = [(i, rng.choice([" ", ", ", "-\n"]).join(rng.choices(vocabulary, k=rng.choice([1, 2, 19, 20, 60, 400])))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "...!"), (203, "a" * 5_000), (204, " a" * 900)]
    target = ["ab b2 été x", None, "", "yy X, ab b2"]
    items = spark.createDataFrame([(t, 1) for t in target], "text string, rank int")
    df = spark.createDataFrame([(*d, 7, "x") for d in docs], DOC + ", rank int, weight string").repartition(5)
    got = importance.resample(df, items).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == brute_resample(docs, target)


def test_resampling_of_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(i % 20, "word " * 30) for i in range(40)], DOC)
    assert importance.resample(docs.limit(0), docs).count() == 0
    drawn = importance.resample(docs, docs.select("text").limit(0)).where("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2] and drawn[0].doc_id == drawn[1].doc_id


# -- overlap links ------------------------------------------------------------

def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def brute_groups(docs, percent=85):
    sets, parent = {i: shingles(t) for i, t in docs}, {i: i for i, _ in docs}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_texts(rng, passage_words=60):
    """Copies with few edits, texts around one common passage, chains and short texts."""
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(passage_words)]
    texts = [None, "", "  \n", "one", "One", "one two", "w1 w2 w3 w4", "w1 w2 w3 w4 w5"]
    for _ in range(40):
        texts.append(" ".join(passage + [word() for _ in range(rng.randint(0, 14))]))
        own = [word() for _ in range(rng.choice([8, 40, 150, 600]))]
        for _ in range(rng.randint(1, 5)):
            texts.append(" ".join(own))
            own = [word() if rng.random() < 0.015 else w for w in own]
    return [(k * 7 % 1009, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("block_shingles", [2_000_000, 400])
def test_links_match_brute_force(spark, block_shingles):
    docs = made_texts(random.Random(5))
    settings = overlap_join.OverlapSettings(block_shingles=block_shingles)
    df = spark.createDataFrame([(*d, 1) for d in docs], DOC + ", node int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_join.link_overlapping(df, settings).collect()}
    expected = brute_groups(docs)
    assert got == expected
    assert len({c for _, c in expected.values()}) < 0.8 * len(docs)


def test_a_long_chain_is_searched_among_neighbours(spark, monkeypatch):
    """Each text shares a few words with the next, so all are one zone; the texts that are compared grow with its length."""
    sent = []
    search = overlap_join.search_groups
    monkeypatch.setattr(overlap_join, "search_groups", lambda rows, *rest, **kind: sent.append(rows.count()) or search(rows, *rest, **kind))

    def texts_sent(length):
        sent.clear()
        texts = [" ".join(f"w{k}" for k in range(30 * i, 30 * i + 60)) for i in range(length)]
        texts.append(texts[-1] + " more")  # the one link
        df = spark.createDataFrame(list(enumerate(texts)), DOC)
        groups = {r.doc_id: r.component_id for r in overlap_join.link_overlapping(df, overlap_join.OverlapSettings(block_shingles=600)).collect()}
        assert groups == {i: min(i, length - 1) for i in range(length + 1)}
        return sum(sent)

    short = texts_sent(40)
    assert short > 41  # the chain needed several blocks
    assert texts_sent(160) < 5 * short


def test_links_of_odd_rows(spark):
    text = " ".join(f"word{k}" for k in range(50))
    rows = [(3, text), (3, text), (2, text + " more"), (2, "another text here"), (9, "another text here"), (None, text)]
    df = spark.createDataFrame(rows, DOC)
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in overlap_join.link_overlapping(df).collect() if r.doc_id)
    assert got == [(2, 1, 2), (2, 48, 2), (3, 47, 2), (3, 47, 2), (9, 1, 2)]
    assert overlap_join.link_overlapping(df.limit(0)).count() == 0


# -- hard negatives -----------------------------------------------------------

VECTOR = "vec_id long, embedding array<float>, label int"


def brute_negatives(rows, every=5):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][0], whole[b][0]))
    out = []
    for a in whole:
        if a % every:
            continue
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        same = [(-s, b) for s, b in ranked if whole[b][1] == whole[a][1]][:5]
        for top, p in same:
            fits = [(-s, b) for s, b in ranked if whole[b][1] != whole[a][1] and 50 * top <= -100 * s <= 95 * top][:3]
            out += [(a, p, k, b, top, s) for k, (s, b) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("settings", [hard_negatives.MiningSettings(), hard_negatives.MiningSettings(bucket_rows=7, block_rows=60)])
def test_negatives_match_brute_force(spark, settings):
    rng = random.Random(8)
    rows = [(i, [rng.choice([0.1, 1, 1, 3]) * rng.gauss(0, 0.4) for _ in range(6)], rng.randrange(3)) for i in range(200)]
    rows += [(200 + i, [0.25, 0.5, 0.0, 0.0, 0.125, 0.0], i % 3) for i in range(12)]  # ties
    rows += [(300, None, 1), (305, [0.1, None], 1), (310, [float("nan")] * 6, 1), (315, [0.5] * 6, None), (320, [0.0] * 6, 2)]
    rows += [(325, [0.5, 0.5], 1), (330, [0.4] * 6, 77)]
    rows = [(i, None if v is None else [None if x is None else float.fromhex(float(x).hex()) for x in v], label) for i, v, label in rows]
    df = spark.createDataFrame(rows, VECTOR)
    exact = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    extra = df.unionByName(df.limit(30)).selectExpr("*", "1 as id", "'x' as rank").repartition(3)
    got = hard_negatives.mine(extra, hard_negatives.F.col("id") % 5 == 0, settings)
    assert sorted(tuple(r) for r in got.collect()) == [
        (a, p, k, b, top, s) for a, p, k, b, top, s in brute_negatives(exact)
    ]
    assert hard_negatives.mine(extra.limit(0), hard_negatives.F.col("id") % 5 == 0, settings).count() == 0
