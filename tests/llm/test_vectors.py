"""Vector searches against brute force, on random vectors made up here."""

import numpy as np

from carflow.llm.near_vectors import near_duplicate_vectors
from carflow.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def rows():
    pick = np.random.default_rng(4)
    base = pick.normal(size=(300, 32))
    near = base[:40] + 0.02 * pick.normal(size=(40, 32))
    chain = [np.cos(a) * base[0] + np.sin(a) * base[1] for a in np.arange(0, 1, 0.15)]
    found = [*base, *near, *chain, base[5], base[5], base[5] * 7]
    odd = [None, [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], []]
    table = [(k, [float(np.float32(x)) for x in v], k % 2, "") for k, v in enumerate(found)]
    table += [(1000 + k, v, 0, "") for k, v in enumerate(odd)] + [(2000, table[5][1], None, "")]
    return table, {k: np.array(v) / np.linalg.norm(v) for k, v, _, _ in table if v and len(v) == 32
                   and None not in v and np.isfinite(v).all() and any(v)}


def test_links_and_components_equal_brute_force(spark):
    table, vectors = rows()
    labels = {k: label for k, _, label, _ in table}
    links = {k: set() for k in labels}
    for a in vectors:
        links[a] = {b for b in vectors if a != b and labels[a] == labels[b] is not None
                    and vectors[a] @ vectors[b] >= 0.98}
    component = {k: k for k in links}
    for _ in links:
        component = {k: min(component[x] for x in (k, *links[k])) for k in links}
    result = near_duplicate_vectors(spark.createDataFrame(table, SCHEMA)).collect()
    assert len(result) == len(table)
    for x in result:
        assert (x.n_links, x.component_id) == (len(links[x.vec_id]), component[x.vec_id])
        assert x.kept == (x.vec_id == x.component_id)


def test_separate_pairs_just_within_the_cosine(spark):
    pick, pairs, rows = np.random.default_rng(6), 1500, []
    for label, weights in enumerate([np.ones(64), np.repeat([1, 1 / 3], 32)]):  # in the latter, half the dimensions hold most
        a, b = pick.normal(size=(2, pairs, 64)) * weights
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(1, keepdims=True) * a
        b /= np.linalg.norm(b, axis=1, keepdims=True)
        for k, pair in enumerate(zip(a, 0.981 * a + np.sqrt(1 - 0.981 ** 2) * b, strict=True)):
            rows += [(10_000 * label + 2 * k + n, v.tolist(), label, "") for n, v in enumerate(pair)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).filter("n_links > 0 and not kept").groupBy("component_id").count()
    assert found.count() >= 0.999 * 2 * pairs


def test_nearest_equal_brute_force(spark):
    table, vectors = rows()
    data = spark.createDataFrame(table, SCHEMA)
    result = nearest(data, data.filter("vec_id % 5 = 0"), k=4).collect()
    hits, wanted = 0, [k for k in vectors if k % 5 == 0]
    for query in wanted:
        score = {k: float(vectors[query] @ v) for k, v in vectors.items() if k != query}
        best = sorted(score, key=lambda k: (-round(score[k], 12), k))[:4]
        found = sorted((x for x in result if x.query_id == query), key=lambda x: x.rank)
        assert [x.rank for x in found] == [1, 2, 3, 4]
        assert all(abs(x.score - score[x.vec_id]) < 1e-12 for x in found)
        hits += len({x.vec_id for x in found} & set(best))
    assert hits >= 0.95 * 4 * len(wanted)
    assert {x.query_id for x in result} - {1005} == set(wanted)


def test_many_equal_vectors_give_their_smallest_ids(spark):
    pick = np.random.default_rng(8)
    same = pick.normal(size=16)
    rows = [(k, (same if k % 3 else pick.normal(size=16)).tolist(), 0, "") for k in range(1500)]
    data = spark.createDataFrame(rows, SCHEMA).repartition(4)
    result = nearest(data, data.filter("vec_id in (1, 700)"), k=4, reranked=50).collect()
    found = {q: [x.vec_id for x in sorted(result, key=lambda x: x.rank) if x.query_id == q] for q in (1, 700)}
    assert found == {1: [2, 4, 5, 7], 700: [1, 2, 4, 5]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(none).count() == 0 and nearest(none, none).count() == 0
