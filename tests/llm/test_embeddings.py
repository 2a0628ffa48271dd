"""Near-duplicate vectors and whitening against brute force.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from shopflow.llm import embedding_dedup, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def vector_table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "old")
                                  for i, v, label in rows], SCHEMA)


def brute_force(rows, threshold=0.98):
    unit = {}
    for i, v, label in rows:
        if v is not None and label is not None and None not in list(v) and np.isfinite(v := np.array(v, float)).all() and v.any():
            v = v.astype(np.float32).astype(float)
            unit[i] = label, v / np.linalg.norm(v)
    links = {i: {j for j, (b, y) in unit.items() if j != i and a == b and len(x) == len(y) and x @ y >= threshold}
             for i, (a, x) in unit.items()}
    lowest = {i: i for i, *_ in rows}
    changed = True
    while changed:
        changed = False
        for i in links:
            low = min([lowest[i], *(lowest[j] for j in links[i])])
            changed, lowest[i] = changed or low < lowest[i], low
    return {i: (len(links.get(i, ())), lowest[i]) for i in lowest}


def test_links_and_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 50)
    rng = np.random.default_rng(1)
    rows = []
    for base in rng.standard_normal((60, 24)):
        for noise in (0, 0, 0.02, 0.06, 0.2, 1):
            rows.append((len(rows), base + noise * rng.standard_normal(24), len(rows) // 6 % 2))
    crowd = rng.standard_normal(24)
    rows += [(len(rows) + i, crowd + 0.08 * rng.standard_normal(24), 3) for i in range(200)]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0], [2.0], [1e-40] * 24, [3e38] * 24]
    rows += [(len(rows) + i, v, 7) for i, v in enumerate(odd)] + [(5000, [1.0], None), (5001, [1.0], None)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.link_vectors(vector_table(spark, rows), recall=0.999999).collect()}
    assert got == brute_force(rows)


def test_vectors_of_an_empty_table_and_repeated_ids(spark):
    table = vector_table(spark, [(1, [1, 2], 1), (1, [1, 2], 1), (2, [1, 2], 1), (None, [1, 2], 1)])
    assert embedding_dedup.link_vectors(table.limit(0)).count() == 0
    got = sorted(tuple(r) for r in embedding_dedup.link_vectors(table).where("vec_id is not null").collect())
    assert got == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]


def test_tables_reach_the_wanted_recall():
    rng = np.random.default_rng(2)
    bits, tables = embedding_dedup.plan_tables(100_000, 0.98, 0.95)
    one = rng.standard_normal((2000, 64))
    other = rng.standard_normal((2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other = 0.98 * one + np.sqrt(1 - 0.98**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    import pyarrow as pa
    names = [embedding_dedup._name_buckets(pa.array(list(x), pa.list_(pa.float64())), bits, tables) for x in (one, other)]
    assert (names[0] == names[1]).any(1).mean() >= 0.93


def test_components_match_a_direct_solver():
    rng = np.random.default_rng(3)
    for values in (rng.exponential(size=40), [5, 5, 5, 1, 1, 0], [2.0], [0, 0, 0], np.r_[1e6, np.ones(20), 1e-6], np.arange(9) - 4.0):
        basis, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
        matrix = basis * values @ basis.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.principal_components(matrix, 6)
        assert np.allclose(found, np.sort(values)[::-1][:6], atol=1e-12 * max(1, np.abs(values).max()))
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(1, np.abs(values).max()))


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(4)
    values = (rng.standard_normal((500, 6)) * [9, 5, 3, 2, 1, 0] + 1e5).astype(np.float32)
    rows = [(i, v, 1) for i, v in enumerate(values)] + [(900, None, 1), (901, [1, None, 1, 1, 1, 1], 1), (902, [1, 2], 1), (903, [], 1)]
    table = vector_table(spark, rows)
    fitted = whitening.fit_whitening(table, components=8)
    assert fitted.rows == 500 and len(fitted.variances) == 5
    white = {r.vec_id: r.whitened for r in whitening.whiten(table, fitted).collect()}
    assert sorted(white) == list(range(500))
    assert np.allclose(np.cov(np.array([white[i] for i in range(500)]).T, bias=True), np.eye(5), atol=1e-6)
    empty = whitening.fit_whitening(table.limit(0))
    assert empty.rows == 0 and whitening.whiten(table, empty).count() == 0
