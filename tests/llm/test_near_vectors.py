"""Links between vectors against all cosines computed at once."""

import numpy as np

from shelfline.llm import near_vectors
from shelfline.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label string, id string"


def expected(rows):
    """vec_id -> (links, lowest id reachable) for sound vectors."""
    sound = {i: np.array(v, dtype=np.float32).astype(float) for i, v, *_ in rows if i is not None and v and None not in v}
    sound = {i: v for i, v in sound.items() if np.isfinite(v).all() and v.any()}
    links = {i: set() for i in sound}
    for i, a in sound.items():
        for j, b in sound.items():
            if i != j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9:
                links[i].add(j)
    found = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        found[i] = len(links[i]), min(seen)
    return found


def test_links_equal_all_cosines(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] + random.normal(size=8) * (0.05 if i % 2 else 0.4)).tolist(), "x", "y") for i in range(400)]
    rows += [(400 + i, rows[0][1], None, None) for i in range(40)]  # equal vectors
    rows += [rows[5], rows[5]]  # a repeated row
    odd = [(500, None), (501, []), (502, [0.0] * 8), (503, [float("nan")] * 8), (504, [None] + [1.0] * 7), (505, [1.0, 2.0]), (506, [float("inf")] * 8)]
    rows += [(i, v, None, None) for i, v in odd] + [(None, rows[0][1], None, None)]
    rows += [(600 + i, [1.0, i % 3 - 1.0, 0.01 * i], None, None) for i in range(30)]  # vectors of another length
    got = near_vectors.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    want = expected(rows)
    found = sum(r.n_links for r in got if r.vec_id in want)
    assert found >= 0.98 * sum(want[r.vec_id][0] for r in got if r.vec_id in want)
    for r in got:
        if r.vec_id in want:
            assert r.n_links <= want[r.vec_id][0]
            assert r.kept == (r.vec_id == r.component_id)
        else:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
    assert sum(r.component_id == want[r.vec_id][1] for r in got if r.vec_id in want) >= 0.98 * len(want)


def test_no_vectors(spark):
    assert near_vectors.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(99, i) for i in range(100, 120)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 99 for i in range(99, 120)}
