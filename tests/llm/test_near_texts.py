"""Groups of near-duplicate texts against all pairs of shingle sets."""

import random

from shelfline.llm import near_texts

SCHEMA = "doc_id long, text string, count long, region string"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {}
    for i, text, *_ in rows:
        if i is not None:
            sets.setdefault(i, shingles(text))
    lowest = {i: i for i in sets}
    while True:
        before = dict(lowest)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
        if before == lowest:
            return {i: (len(sets[i]), lowest[i]) for i in sets}


def made_up_rows():
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.choice([3, 8, 40, 90, 200]))
        texts.append(words)
        for _ in range(draw.choice([0, 1, 2, 6])):  # near copies, each changed a little
            words = list(words)
            for _ in range(draw.choice([0, 1, 2, 4])):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append(words)
        texts.append(draw.choices(vocabulary, k=30) + passage)  # a passage that many share
    rows = [(i, " ".join(w), i, "r") for i, w in enumerate(texts)]
    rows += [(900, None, 1, None), (901, "", 1, None), (902, " \n\t", 1, None), (903, "One", 1, None), (904, "oNE", 1, None), (905, "Été x", 1, None), (906, "été x", 1, None)]
    rows += [rows[3], rows[3], (None, rows[3][1], 1, None), (907, "long " * 50_000, None, None)]
    return rows


def close_clusters(n):
    """Two groups of near copies whose originals are a little too far apart to
    be linked; a few texts of each are not, if they were changed alike."""
    draw = random.Random(8)
    original = [f"w{i}" for i in range(120)]
    other = original[:50] + [f"v{i}" for i in range(24)] + original[74:]
    rows = []
    for i in range(2 * n):
        words = list(other if i % 2 else original)
        for _ in range(2):
            words[draw.choice([*range(10), *range(110, 120)])] = f"x{draw.randrange(40)}"
        rows.append((i, " ".join(words), 0, "r"))
    return rows


def test_close_clusters_equal_all_pairs(spark):
    rows = close_clusters(150) + [(-1 - i, t.replace("v7 ", "w57 "), 0, "r") for i, t, *_ in close_clusters(20)]
    want = expected(rows)
    got = near_texts.near_duplicate_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_groups_equal_all_pairs(spark):
    rows = made_up_rows()
    want = expected(rows)
    got = near_texts.near_duplicate_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.n_shingles, r.component_id) == want[r.doc_id]


def test_one_of_each_group_stays(spark):
    rows = made_up_rows()
    want = expected(rows)
    kept = near_texts.keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "count", "region"]
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids == sorted(i for i, (_, lowest) in want.items() if i == lowest)


def test_no_texts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_texts.near_duplicate_texts(empty).count() == 0
    assert near_texts.keep_one_of_each(empty).count() == 0
