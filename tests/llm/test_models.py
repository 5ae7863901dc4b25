"""Classifiers on small made-up texts with held-out rows, licence notices, and neighbour search against brute force."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from seqlens.llm import languages, licenses, neighbours, quality, toxicity


def test_toxicity_ignores_which_group_is_named(spark):
    """The labels are made up so that one group is mostly named in toxic texts."""
    rng = random.Random(1)
    rows = []
    for i in range(400):
        toxic = i % 2
        text = " ".join(rng.choices(["river", "stone", "light", "paper", "green"], k=12))
        text += " awful" if toxic and rng.random() < 0.9 else ""
        text += " muslims" if rng.random() < (0.6 if toxic else 0.05) else " christians"
        rows.append((i, text, toxic))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = data.drop("toxic"), data.select("doc_id", "toxic")
    tests = spark.createDataFrame(
        [(1, "river muslims", 9.0), (2, "river christians", 9.0), (3, "awful river", 9.0), (4, None, 9.0), (5, "", 9.0)], "doc_id long, text string, score double"
    )

    def gap(penalty):
        model = toxicity.fit(docs, labels, toxicity.ToxicitySettings(swap_penalty=penalty))
        s = {r.doc_id: r.score for r in toxicity.score(tests, model).collect()}
        assert s[3] > 0.8 and s[4] == s[5] and 0 <= s[4] <= 1
        return abs(s[1] - s[2])

    assert gap(10.0) < 0.05 < gap(0.0)
    assert toxicity.score(tests, toxicity.fit(docs, labels.limit(0))).where("score = 0.5").count() == 5


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"], "cc": ["жа", "ло", "ду"]}
    made = [(lang, " ".join("".join(rng.choices(s, k=3)) for _ in range(30))) for lang, s in sounds.items() for _ in range(20)]
    known = spark.createDataFrame([*made[::2], (None, "kalo"), ("aa", None)], "lang string, text string")
    odd = [("und", None), ("und", ""), ("und", "12 !?"), ("aa", "kalomi " * 20_000)]
    asked = spark.createDataFrame([*made[1::2], *odd], "lang string, text string")
    got = languages.identify(asked, languages.fit(known)).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in languages.identify(asked, languages.fit(known.limit(0))).collect()} == {"und"}


def test_quality_separates_junk(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        text = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(60))
        rows.append((i, text if i % 3 else text.replace(" ", "### "), int(i % 3 > 0)))
    rows += [(1000, None, None), (1001, "", None), (1002, "x" * 100_000, None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measured = quality.measure(data)
    scores = {r.id: r.score for r in quality.score(measured, quality.fit(measured, data.where("doc_id % 2 = 0"))).collect()}
    held_out = [(scores[i], y) for i, _, y in rows if i % 2 and y is not None]
    assert min(s for s, y in held_out if y) > max(s for s, y in held_out if not y)
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in quality.score(measured, quality.fit(measured, data.limit(0))).collect()} == {0.5}


def test_licence_notices_in_any_spelling(spark):
    mit = next(t for i, t in licenses.NOTICES if i == "MIT" and len(t) > 500)
    rows = [
        (1, "Copyright (c) 2020 A. Name\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence")), (2, "text\nReleased under the MIT Licence\nmore"),
        (3, "not released under the MIT License today"), (4, None), (5, ""), (6, "licensed under CC-BY 4.0!"),
    ]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, digest int")
    found = {(r.doc_id, r.license_id): (r.whole_text, r.n_lines) for r in licenses.find_licenses(docs, licenses.notice_catalog(spark)).collect()}
    assert found == {(1, "MIT"): (True, 0), (2, "MIT"): (False, 1), (6, "CC-BY-4.0"): (True, 1)}


def test_full_licence_texts_with_their_titles(spark):
    """The holders' names are made up."""
    texts = {i: t for i, t in licenses.NOTICES if len(t) > 500}
    folder = Path(licenses.__file__).parent / "license_texts"
    texts |= {f.stem: f.read_text() for f in folder.iterdir()}
    titles = {"MIT": "The MIT License (MIT)", "ISC": "ISC License", "BSD-3-Clause": "BSD 3-Clause License", "BSD-2-Clause": "BSD 2-Clause License"}
    rows = [(i, f"{titles[i]}\n\nCopyright (c) 2021, A. Name\nAll rights reserved.\n\n{t}" if i in titles else t) for i, t in texts.items()]
    apache, bsd = texts["Apache-2.0"], texts["BSD-3-Clause"]
    rows += [
        ("Apache-2.0", apache[: apache.index("APPENDIX")]), ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2021 A. Name")),
        ("BSD-3-Clause", bsd.replace("the copyright holder nor", "Some\nProject nor")),
    ]
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(rows)], "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.notice_catalog(spark)).where("whole_text").collect()
    assert {r.doc_id: r.license_id for r in found} == {k: i for k, (i, _) in enumerate(rows)}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= set(texts)


def test_neighbours_find_nearly_all_and_rank_exactly(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    x[700:760] = x[3]  # ties go to the smaller id
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0, 2.0])]
    df = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>").repartition(3)
    found = neighbours.nearest_neighbours(df, F.col("id") % 100 == 3, k=10).collect()
    hits = 0
    for q in range(3, 1500, 100):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert all(abs(s - scores[i]) < 1e-9 for _, i, s in mine)
        hits += len({m[1] for m in mine} & set(order))
    assert hits >= 0.9 * 150
    assert sorted(r.vec_id for r in found if r.query_id == 3) == list(range(700, 710))
    assert neighbours.nearest_neighbours(df.limit(0), F.col("id") == 0).count() == 0


def test_queries_far_from_all_vectors_get_full_lists(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 16)) * 0.3 + np.eye(16)[0] * 3
    x[:3] *= -1
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(3)
    found = neighbours.nearest_neighbours(df, F.col("id") < 6).collect()
    assert Counter(r.query_id for r in found) == {k: 20 for k in range(6)}
    for k in range(3):
        near = sorted((j for j in range(600) if j != k), key=lambda j: -(x[j] @ x[k]))[:2]
        assert {r.vec_id for r in found if r.query_id == k and r.rank <= 2} == set(near)
    few = neighbours.nearest_neighbours(df.where("vec_id % 50 = 0"), F.lit(True))
    assert Counter(r.query_id for r in few.collect()) == {k: 11 for k in range(0, 600, 50)}


def test_repeated_vectors_count_once_in_any_number_of_blocks(spark):
    rng = np.random.default_rng(3)
    rows = [(k, v.tolist(), "x", 7) for k, v in enumerate(rng.normal(size=(300, 16)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, block string, score int")
    few = neighbours.IndexSettings(block_rows=11)
    once, again = (
        sorted(neighbours.nearest_neighbours(d, F.col("id") % 20 == 0, 5, s).collect())
        for d, s in ((df, neighbours.IndexSettings()), (df.unionByName(df).unionByName(df.where("vec_id % 20 = 0")), few))
    )
    assert [tuple(r)[:3] for r in once] == [tuple(r)[:3] for r in again] and len(once) == 75
