"""Near duplicates, repeated passages, repeated chunks and benchmark copies against brute force."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from seqlens.llm import chunks, components, contamination, near_duplicates, repeats

DOC = "doc_id long, text string"


def brute_repeats(rows):
    """Text left and bytes cut, window by window."""
    seen, left = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                cut[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        left[i] = bytes(b for b, c in zip(data, cut, strict=True) if not c)
    return left


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(3)
    shared = "".join(rng.choices("abcd efgh", k=900))
    rows = [(1, None), (2, ""), (3, "a" * 700), (4, "a" * 99), (5, "xyz " * 150), (6, "é" * 130), (7, "é" * 130)]
    for i in range(8, 120):
        text = "".join(rng.choices("abcd efghü", k=rng.randint(0, 200)))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, 700)
            text += shared[at : at + rng.randint(60, 260)] + rng.choice("xyzw")
        rows.append((i, text))
    df = spark.createDataFrame(rows, DOC).repartition(4)
    got = {r.doc_id: bytes(r.text) for r in repeats.remove_repeats(df, keep_characters=False).collect()}
    assert got == brute_repeats(rows)
    text = {r.doc_id: r.text for r in repeats.remove_repeats(df).collect()}
    assert text[6] == "é" and text[7] == text[1] == ""  # a text of one letter repeats itself


def test_repeats_keep_other_columns_and_rows_without_id(spark):
    passage = " ".join(f"word{k}" for k in range(60)) + ", "
    df = spark.createDataFrame(
        [(1, passage, "s", None), (None, passage, "t", "x"), (2, "head " + passage + "tail", None, "y")],
        DOC + ", source string, spans string",
    )
    rows = {r.source: r for r in repeats.remove_repeats(df).collect()}
    assert rows["s"].text == rows["t"].text == passage
    assert rows[None].text == "head tail" and len(rows[None].spans) == 1
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_windows_of_crowded_anchors_are_compared_singly(spark):
    rng = random.Random(8)
    shared = "".join(rng.choices("abcd efgh", k=300))
    rows = []
    for i in range(60):  # the passage stands in different texts, so stretches at its edges differ
        before, after = ("".join(rng.choices("abcd efgh", k=120)) for _ in range(2))
        rows.append((i, before + shared[rng.randint(0, 40) : 300 - rng.randint(0, 40)] + after))
    seen, again = set(), set()
    for i, text in rows:
        for at in range(len(text) - 99):
            if text[at : at + 100] in seen:
                again.add((i, at))
            seen.add(text[at : at + 100])
    texts = spark.createDataFrame([(i, 0, t) for i, t in rows], "id long, version long, text string").repartition(5)
    for crowd in (2, 1000):
        runs = repeats.repeated_windows(texts, crowd).collect()
        assert {(r.id, r.first + k) for r in runs for k in range(r.windows)} == again


@pytest.mark.parametrize("size", [1, 2, 5, 400])
def test_sorted_runs_may_span_batches(size):
    rng = random.Random(size)
    rows = sorted((rng.randint(0, 20), rng.randint(0, 3), rng.randint(0, 9), rng.randint(0, 2)) for _ in range(300))
    rows += [(100 + k, None, k, 0) for k in range(9)]  # repeats that were met before
    key, content, doc, first = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
    leads, contents = {}, {}
    for k, c, d, f in rows:
        if c is not None:
            leads.setdefault((k, c), (d, f))
            contents.setdefault(k, set()).add(c)
    later = sorted((d, f) for k, c, d, f in rows if c is None or leads[k, c] != (d, f))

    def batches(names, *columns):
        return iter(pa.Table.from_arrays(columns, names=names).to_batches(max_chunksize=size))

    found = chunks.later_copies(batches(["high", "low", "id", "version", "first", "last"], key, content, doc, doc, first, first))
    assert sorted((r["id"], r["first"]) for b in found for r in b.to_pylist()) == later
    names = ["key", "content", "id", "version", "first", "windows", "anchor"]
    found = [r for b in repeats.sift(batches(names, key, content, doc, doc, first, first, first)) for r in b.to_pylist()]
    assert sorted((r["id"], r["first"]) for r in found if r["key"] is None) == later
    mixed = sorted((k, *leads[k, c]) for k, some in contents.items() if len(some) > 1 for c in some)
    assert sorted((r["key"], r["id"], r["first"]) for r in found if r["key"] is not None) == mixed


def brute_components(rows):
    sets = {i: shingles(t) for i, t in rows}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return part


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "ONE  two"), (6, "one two three"), (7, "w " * 30_000)]
    for i in range(40):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(rng.randint(1, 6)):
            copy = [w if rng.random() > 0.02 else "new" + str(rng.random()) for w in words]
            rows.append((10 + len(rows), " ".join(copy)))
    df = spark.createDataFrame([(*r, "x") for r in rows], DOC + ", component_id string").repartition(4)
    found = near_duplicates.near_duplicates(df).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(rows)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_linked_texts_meet_among_many_with_a_common_passage(spark):
    rng = random.Random(11)

    def draw(n):
        return [rng.randint(-(2**63), 2**63 - 1) for _ in range(n)]

    passage, body = draw(60), draw(38)
    sets = [(i, passage + draw(40)) for i in range(40)] + [(50, passage + body + draw(2)), (51, passage + body + draw(2))]
    members = spark.createDataFrame([(7, i, i) for i, _ in sets], "bucket long, id long, part long")
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in sets], "id long, shingles array<long>")
    found = near_duplicates.remaining_candidates(members, rows, 75)
    assert [(r.a, r.b) for r in found.collect()] == [(50, 51)]
    assert near_duplicates.remaining_candidates(members.limit(0), rows, 75).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(5, 5), (90, 80), (80, 90)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{k: 1 for k in range(2, 61)}, 90: 80}


def test_chunks_resist_insertions(spark):
    rng = random.Random(9)
    body = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(300))
    rows = [(1, body), (2, "inserted " + body), (3, None), (4, ""), (5, "a" * 5000), (6, "something else " + str(rng.random()))]
    left = {r.doc_id: r for r in chunks.remove_repeated_chunks(spark.createDataFrame(rows, DOC)).collect()}
    assert left[1].text == body and left[6].text == rows[-1][1]
    assert len(left[2].text) < 0.1 * len(body)
    assert left[3].text == left[4].text == "" and left[5].n_bytes == 5000


def test_copied_texts_leave_no_chunk(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcd efgh", k=size)) for size in (1, 20, 47, 79, 80, 81, 150, 4000)]
    df = spark.createDataFrame(list(enumerate(texts + texts)), DOC).repartition(3)
    left = {r.doc_id: r.text for r in chunks.remove_repeated_chunks(df).collect()}
    assert [left[k] for k in range(16)] == texts + [""] * 8


def test_rows_delivered_twice_keep_their_text(spark):
    rng = random.Random(6)
    one, two = ("".join(rng.choices("abcd efgh", k=size)) for size in (900, 700))
    rows = [(1, one), (1, one), (2, two), (2, two), (3, one), (3, one)]
    for parts in (1, 5):
        df = spark.createDataFrame(rows, DOC).repartition(parts)
        for remove in (repeats.remove_repeats, chunks.remove_repeated_chunks):
            assert sorted((r.doc_id, r.text) for r in remove(df).collect()) == [*sorted(rows[:4]), (3, ""), (3, "")]
    docs = df.withColumn("n_chars", df.doc_id)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == sorted(rows[:4])


def test_two_texts_under_one_id_are_cut_each_by_its_own_repeats(spark):
    rng = random.Random(7)
    body, head, tail = ("".join(rng.choices("abcd efgh", k=size)) for size in (600, 250, 250))
    df = spark.createDataFrame([(1, body), (1, body + tail), (1, head + body)], DOC).repartition(2)
    assert {r.text for r in repeats.remove_repeats(df).collect()} == {body, body + tail, head}
    left = sorted(len(r.text) for r in chunks.remove_repeated_chunks(df).collect())
    assert left[0] < len(head) + 160 and left[1:] == [len(body), len(body + tail)]


def test_edited_benchmark_copies_are_found(spark):
    rng = random.Random(2)
    words = [f"term{k}" for k in range(3000)]
    items = [(k, " ".join(rng.choices(words, k=40))) for k in range(5)] + [(5, None), (6, ""), (7, "short one")]
    edited = items[1][1].split()
    edited[10], edited[25] = "changed", "other"
    del edited[18]
    noise = " ".join(rng.choices(words, k=500))
    docs = [(1, noise + " " + items[0][1].upper() + ". " + noise), (2, " ".join(edited)), (3, noise), (4, None), (5, ""), (6, "A short, one!")]
    found = contamination.contaminated(
        spark.createDataFrame(docs, DOC), spark.createDataFrame(items, "item_id long, text string"),
        contamination.AlignmentSettings(block_items=3),
    ).collect()
    scores = {(r.doc_id, r.item_id): r.score for r in found}
    assert set(scores) == {(1, 0), (2, 1), (6, 7)}
    assert scores[1, 0] == 1 and scores[2, 1] == pytest.approx((37 * 2 - 3) / 80)
