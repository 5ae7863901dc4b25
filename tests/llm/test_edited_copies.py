"""Edited and partial copies of test items against aligning every item with every text."""

import random

import numpy as np
import pytest

from seqlens.llm import contamination as con
from seqlens.llm.words import split_words


def brute(docs, items, least=0.6, run=50):
    """Documents and items whose whole texts align well enough."""
    numbers = {}
    read = lambda text: np.array([numbers.setdefault(w, len(numbers)) for w in split_words(text)], np.int64)
    found = set()
    for i, text in docs:
        for k, item in items:
            a, b = read(item), read(text)
            if len(a) and len(b):
                score = int(con.align(a, b[None])[0])
                if score >= con.MATCH * min(least * len(a), run):
                    found.add((i, k))
    return found


@pytest.mark.parametrize("copies", [1, 30])
def test_every_edited_copy_is_found(spark, copies):
    rng = random.Random(copies)
    word = lambda: f"w{rng.randrange(5000)}"
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate([60, 60, 60, 20, 15, 200, 2])] + [(90, None), (91, "")]
    docs = [(900, None), (901, ""), (902, " ".join(word() for _ in range(30_000)))]
    around = lambda inner: " ".join([*(word() for _ in range(rng.randint(0, 90))), *inner, *(word() for _ in range(40))])
    for k, text in items[:6]:
        words = text.split()
        docs += [(1000 * k + 10 + c, around(words)) for c in range(copies)]
        for every in range(4, 9):
            for first in range(3):
                edited = [word() if at % every == first else w for at, w in enumerate(words)]
                docs.append((1000 * k + 100 * every + first + 1_000_000, around(edited)))
    docs.append((950, around(items[5][1].split()[:100])))  # half of a long item, word for word
    docs.append((951, around(items[0][1].split()[:25])))  # too little of a short one
    df = spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, score double").repartition(4)
    got = con.contaminated(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = brute(docs, items)
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)
    assert (950, 5) in expected and (951, 0) not in expected and len(expected) > 60


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g"), (1, "a b c d e f g")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert con.contaminated(docs.limit(0), items).count() == con.contaminated(docs, items.limit(0)).count() == 0
    assert con.contaminated(docs, items).count() == 2
