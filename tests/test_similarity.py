"""The block-pair similarity engine against brute-force NumPy answers.

Small block sizes force many blocks, so cross-block merging is exercised.
The vector sets include zero vectors, exact copies and negative scores.
"""

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conceptspace.operators import similarity as sim

F5 = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 1.0]), (3, [-1.0, 0.0]), (4, [0.0, 0.0]), (5, [3.0, 4.0])]


def _cos_matrix(x):
    n = np.linalg.norm(x, axis=1)
    u = x / np.where(n > 0, n, 1)[:, None] * (n > 0)[:, None]
    return np.clip(u @ u.T, -1, 1)


@pytest.fixture(scope="module")
def vecs(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((90, 6))
    x[7] = 0
    x[11] = x[10]
    x[12] = x[10] * 3
    x[40] = 0
    ids = np.arange(90) * 3 + 1
    df = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(ids, x)],
                               "id bigint, vector array<double>")
    return x, ids, df


def _brute_pairs(x, ids):
    s = _cos_matrix(x)
    out = []
    for i in range(len(ids)):
        for j in range(i + 1, len(ids)):
            out.append((round(s[i, j], 9), ids[i], ids[j], s[i, j]))
    return out


def test_f5_pairs(spark):
    df = spark.createDataFrame(F5, "id bigint, vector array<double>")
    top = sim.top_pairs(df, 3, block_rows=2).orderBy("rank").collect()
    assert [(r["id_a"], r["id_b"]) for r in top] == [(0, 1), (2, 5), (0, 5)]
    assert [r["score"] for r in top] == pytest.approx([1.0, 0.8, 0.6])


def test_top_pairs_both_directions(vecs):
    x, ids, df = vecs
    brute = _brute_pairs(x, ids)
    for asc in (False, True):
        exp = sorted(brute, key=lambda t: ((t[0] if asc else -t[0]), t[1], t[2]))[:25]
        got = sim.top_pairs(df, 25, asc, block_rows=16).orderBy("rank").collect()
        assert [(r["id_a"], r["id_b"]) for r in got] == [(a, b) for _, a, b, _ in exp]
        assert [r["score"] for r in got] == pytest.approx([s for *_, s in exp], abs=1e-12)
        assert [r["rank"] for r in got] == list(range(1, 26))


def test_all_pairs_when_n_is_none(vecs):
    x, ids, df = vecs
    got = sim.top_pairs(df, None, block_rows=32)
    assert got.count() == len(ids) * (len(ids) - 1) // 2
    assert got.agg(F.min("rank"), F.max("rank")).first() == (1, len(ids) * (len(ids) - 1) // 2)


def test_neighbors(vecs):
    x, ids, df = vecs
    s = _cos_matrix(x)
    got = {}
    for r in sim.neighbors(df, 4, block_rows=16).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"], r["score"]))
    for i, a in enumerate(ids):
        cands = sorted(((-round(s[i, j], 9), ids[j], s[i, j]) for j in range(len(ids)) if j != i))[:4]
        rows = sorted(got[a])
        assert [n for _, n, _ in rows] == [c[1] for c in cands]
        assert [r for r, _, _ in rows] == [1, 2, 3, 4]


def test_search_per_query(vecs, spark):
    x, ids, df = vecs
    rng = np.random.default_rng(9)
    q = rng.standard_normal((13, 6))
    qdf = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in enumerate(q)],
                                "qid bigint, vector array<double>")
    got = {}
    for r in sim.search(qdf, df, 5, block_rows=16).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["id"]))
    full = _cos_matrix(np.vstack([q, x]))[:13, 13:]
    for i in range(13):
        exp = [ids[j] for j in sorted(range(len(ids)), key=lambda j: (-round(full[i, j], 9), ids[j]))[:5]]
        assert [d for _, d in sorted(got[i])] == exp


def test_all_pairs_matrix(vecs):
    x, ids, df = vecs
    sub = df.where(F.col("id") < 60)
    got = sim.all_pairs(sub, block_rows=8).collect()
    n = int(np.sum(ids < 60))
    assert len(got) == n * n
    s = _cos_matrix(x[ids < 60])
    pos = {int(a): i for i, a in enumerate(ids[ids < 60])}
    for r in got:
        assert r["score"] == pytest.approx(s[pos[r["id_a"]], pos[r["id_b"]]], abs=1e-12)


def test_group_top_pairs(vecs, spark):
    x, ids, df = vecs
    groups = ["g%d" % (i % 3) for i in range(len(ids))]
    gdf = df.join(spark.createDataFrame([(int(a), g) for a, g in zip(ids, groups)], "id bigint, grp string"), "id")
    got = {}
    for r in sim.group_top_pairs(gdf, 5, block_rows=8).collect():
        got.setdefault((r["group_a"], r["group_b"]), []).append((r["rank"], r["id_a"], r["id_b"]))
    s = _cos_matrix(x)
    for ga, gb in [("g0", "g1"), ("g0", "g2"), ("g1", "g2")]:
        ia = [i for i, g in enumerate(groups) if g == ga]
        ib = [i for i, g in enumerate(groups) if g == gb]
        cand = sorted(((-round(s[i, j], 9), ids[i], ids[j]) for i in ia for j in ib))[:5]
        assert [(a, b) for _, a, b in sorted(got[(ga, gb)])] == [(a, b) for _, a, b in cand]


def test_quantiles_exact_and_band(vecs):
    x, ids, df = vecs
    scores = sorted(s for *_, s in _brute_pairs(x, ids))
    total = len(scores)
    ps = [0.01, 0.25, 0.49, 0.5, 0.51, 0.99]
    got = sim.pair_quantiles(df, ps, exact=True, bins=64, block_rows=16)
    for p, v in got:
        assert v == scores[max(1, math.ceil(p * total)) - 1]
    (_, lo), (_, hi) = got[2], got[4]
    band = sim.pairs_in_range(df, lo, hi, block_rows=16).count()
    assert band == sum(1 for s in scores if lo <= s <= hi)


def test_quantiles_approx_within_tolerance(vecs):
    x, ids, df = vecs
    scores = sorted(s for *_, s in _brute_pairs(x, ids))
    total = len(scores)
    ps = [i / 100 for i in range(1, 100)]
    got = sim.pair_quantiles(df, ps, exact=False, bins=32, block_rows=16)
    prev = -2
    for p, v in got:
        t = max(1, math.ceil(p * total))
        window = scores[max(0, t - 1 - int(0.001 * total)): t + int(0.001 * total)]
        assert min(abs(v - w) for w in window) <= 1e-12
        assert v >= prev
        prev = v


def test_approx_recall(vecs):
    x, ids, df = vecs
    exact = {}
    for r in sim.neighbors(df, 5, block_rows=16).collect():
        exact.setdefault(r["id"], []).append(r["score"])
    approx = sim.approx_neighbors(df, 5, block_rows=16).collect()
    by_doc = {}
    for r in approx:
        by_doc.setdefault(r["id"], []).append(r)
    matched = sum(1 for d, rows in by_doc.items() for r in rows if r["score"] >= min(exact[d]) - 1e-12)
    assert matched >= 0.9 * sum(len(v) for v in exact.values())
    assert all(r["neighbor_id"] != r["id"] for r in approx)
    top = sim.approx_top_pairs(df, 10, block_rows=16).collect()
    assert len(top) == 10 and all(r["id_a"] < r["id_b"] for r in top)


def test_checked_pairs_handle_bad_rows(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, None), (4, [1.0, None]), (5, [1.0, 1.0, 1.0]),
            (6, [float("nan"), 1.0]), (7, [0.0, 0.0]), (8, [2.0, 2.0, 2.0])]
    df = spark.createDataFrame(rows, "id bigint, vector array<double>")
    got = {(r["id_a"], r["id_b"]): r["score"] for r in sim.all_pairs_checked(df, block_rows=3).collect()}
    assert len(got) == 28
    assert got[(1, 2)] == pytest.approx(0.0)
    assert got[(1, 3)] is None and got[(1, 4)] is None and got[(1, 6)] is None
    assert got[(1, 5)] is None
    assert got[(5, 8)] == pytest.approx(1.0)
    assert got[(1, 7)] == 0.0


def test_large_blocks_are_scored_in_chunks(spark):
    rng = np.random.default_rng(21)
    x = rng.standard_normal((3000, 5))
    x[100] = 0
    x[200] = x[201]
    df = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in enumerate(x)],
                               "id bigint, vector array<double>")
    s = _cos_matrix(x)
    iu = np.triu_indices(3000, 1)
    order = np.lexsort((iu[1], iu[0], -np.round(s[iu], 9)))[:30]
    got = sim.top_pairs(df, 30, block_rows=2048).orderBy("rank").collect()
    assert [(r["id_a"], r["id_b"]) for r in got] == [(int(iu[0][k]), int(iu[1][k])) for k in order]
    nb = sim.neighbors(df, 3, block_rows=2048).where("id < 40").collect()
    got = {}
    for r in nb:
        got.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"]))
    for i in range(40):
        exp = sorted((j for j in range(3000) if j != i), key=lambda j: (-round(s[i, j], 9), j))[:3]
        assert [j for _, j in sorted(got[i])] == exp


def test_few_queries_are_answered_where_the_targets_lie(vecs):
    x, ids, df = vecs
    queries = df.where("id < 60").withColumnRenamed("id", "qid")
    plain = {(r["qid"], r["rank"]): r["id"] for r in sim.search(queries, df.repartition(5), 7, block_rows=16).collect()}
    found = sim.search(queries, df.repartition(5), 7)
    assert {(r["qid"], r["rank"]): r["id"] for r in found.collect()} == plain
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "vector" not in "".join(line for line in plan.splitlines() if "hashpartitioning(ta" in line)
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("bits", [5, 10])
def test_approximate_neighbors_keep_their_recall_with_many_buckets(spark, bits):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((60, 12))[rng.integers(0, 60, 1500)] + 0.5 * rng.standard_normal((1500, 12))
    x[:3] = 0
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id bigint, vector array<double>")
    scores = _cos_matrix(x)
    np.fill_diagonal(scores, -2)
    tenth = np.sort(scores, axis=1)[:, -10]
    rows = sim.approx_neighbors(df, 10, bits=bits).collect()
    assert len(rows) == 15_000 and len({(r["id"], r["neighbor_id"]) for r in rows}) == 15_000
    assert sum(r["score"] >= tenth[r["id"]] - 1e-9 for r in rows) >= 0.9 * len(rows)
    upper = np.sort(scores[np.triu_indices(1500, 1)])[-100]
    top = sim.approx_top_pairs(df, 100, bits=bits).collect()
    assert len(top) == 100 and sum(r["score"] >= upper - 1e-9 for r in top) >= 90


@pytest.mark.parametrize("ascending", [False, True])
def test_top_pairs_skip_blocks(spark, monkeypatch, ascending):
    """Clusters, copies (ties) and zero vectors: equal to all pairs, though most pairs of blocks are never compared."""
    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(12, 3)), 50, axis=0) + 0.02 * rng.normal(size=(600, 3))
    x[:40] = x[0]
    x[100:110] = -3 * x[0]
    x[200:205] = 0
    vecs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    unit = sim.unit_rows(list(x))
    s = np.round(np.clip(unit @ unit.T, -1, 1), 9)
    expect = sorted((s[i, j] if ascending else -s[i, j], i, j) for i, j in zip(*np.triu_indices(600, 1)))
    compared, scored = [], sim._top_of_blocks
    monkeypatch.setattr(sim, "_top_of_blocks", lambda rows, pairs, *a: compared.append(len(pairs)) or scored(rows, pairs, *a))
    for n in (5, 300, 900):
        compared.clear()
        found = sim.top_pairs(vecs, n, ascending, block_rows=20).orderBy("rank").collect()
        assert [(r.id_a, r.id_b) for r in found] == [(i, j) for _, i, j in expect[:n]]
        assert sum(compared) < 0.5 * 30 * 31 / 2


def test_best_columns_are_those_of_a_full_sort():
    rng = np.random.default_rng(6)
    for columns in (3, 40, 5000):
        s = np.round(rng.standard_normal((30, columns)), 2)  # many ties
        s[rng.random(s.shape) < 0.1] = -np.inf
        row, column = sim.best_columns(s, 7, 6)
        for i in range(len(s)):
            wanted = [c for c in np.argsort(-s[i], kind="stable")[:7] if s[i, c] > -np.inf]
            assert column[row == i].tolist() == wanted


@pytest.mark.parametrize("n", [4, 40])
def test_blocks_compare_each_pair_once_for_both_sides(monkeypatch, n):
    """Small tiles, so that the best partners come from several; with copies, zero vectors and ids in both blocks."""
    monkeypatch.setattr(sim, "TILE_ROWS", 16)
    rng = np.random.default_rng(12)
    x = rng.integers(-2, 3, (150, 3)).astype(float)
    x[rng.random(150) < 0.2] = x[0]
    x[rng.random(150) < 0.2] = 0
    ids = rng.permutation(150)
    part = lambda some: pd.DataFrame({"id": ids[some], "vector": list(x[some])}).sort_values("id")
    a, b = part(slice(0, 90)), part(slice(70, 150))
    multiplied, matmul = [], np.matmul
    monkeypatch.setattr(np, "matmul", lambda p, q, **out: multiplied.append(len(p) * q.shape[1]) or matmul(p, q, **out))
    found = sim._tiled_top(a, b, n, True, True)
    assert sum(multiplied) == 90 * 80
    unit = dict(zip(ids, sim.unit_rows(list(x))))
    expect = []
    for own, others in ((a, b), (b, a)):
        for i in own["id"]:
            best = sorted((-round(float(unit[i] @ unit[j]), 9) + 0.0, j) for j in others["id"] if j != i)[:n]
            expect += [(i, j, -score) for score, j in best]
    assert sorted(zip(found["id"], found["neighbor_id"], found["score"].round(9))) == sorted(expect)


def test_neighbour_search_holds_few_scores_at_once():
    rng = np.random.default_rng(7)
    rows = lambda n: pd.DataFrame({"id": np.arange(n), "vector": list(rng.standard_normal((n, 4)))})
    a, b = rows(1000), rows(30_000)
    tracemalloc.start()
    try:
        assert len(sim._chunked_row_top(a, b, 10, True)) == 10_000
        assert tracemalloc.get_traced_memory()[1] < 60e6  # all scores would be 240 MB
    finally:
        tracemalloc.stop()


def test_top_pairs_hold_few_scores_at_once():
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame({"id": np.arange(8000), "vector": list(rng.standard_normal((8000, 4))), "blk": np.repeat([0, 1], 4000), "ta": 0, "tb": 1})
    tracemalloc.start()
    try:
        assert len(sim._chunked_top(pdf, 20, False)) == 20
        assert tracemalloc.get_traced_memory()[1] < 140e6  # all scores would be 128 MB, with two ids each 384 MB
    finally:
        tracemalloc.stop()


def test_rows_of_groups_go_to_few_tasks(spark, monkeypatch):
    """Copies of a row grow with the blocks of all other groups, so larger corpora need larger blocks."""
    monkeypatch.setattr(sim, "MIN_BLOCK_ROWS", 4)
    monkeypatch.setattr(sim, "MAX_BLOCK_ROWS", 4)
    from pyspark.sql.group import GroupedData
    sent, apply = [], GroupedData.applyInPandas
    monkeypatch.setattr(GroupedData, "applyInPandas", lambda self, func, schema: sent.append(self._df.count()) or apply(self, func, schema))
    rng = np.random.default_rng(9)
    rows = [(i, rng.standard_normal(3).tolist(), "ab"[i % 2]) for i in range(400)]
    found = sim.group_top_pairs(spark.createDataFrame(rows, "id long, vector array<double>, grp string"), 5).collect()
    unit = np.array([r[1] for r in rows]) / np.linalg.norm([r[1] for r in rows], axis=1)[:, None]
    assert np.allclose(sorted(r.score for r in found), np.sort((unit[::2] @ unit[1::2].T).ravel())[-5:])
    assert sent[0] <= 400 * sim.STRIPS


def test_joined_rows_are_copied_to_few_tasks(spark, monkeypatch):
    copies = []
    tasks = sim.self_tasks

    def counted(*args, **more):
        tagged, blocks = tasks(*args, **more)
        copies.append(blocks)
        return tagged, blocks

    monkeypatch.setattr(sim, "self_tasks", counted)
    monkeypatch.setattr(sim, "SCORES_AT_ONCE", 1 << 12)
    df = spark.range(1500).selectExpr("id", "array(float(id % 7), float(id % 3 - 1)) as vector")
    found = sim.all_pairs_checked(df).selectExpr("count(*)", "count_if(id_a < id_b)", "count(score)", "count(distinct id_a * 1500 + id_b)").first()
    assert list(found) == [1500 * 1499 // 2] * 4
    sim.all_pairs_checked(spark.range(60_000).selectExpr("id", "array(1.0D) as vector"))
    assert copies == [3, 8]


def test_rows_of_a_bucket_are_not_copied(spark):
    rows = spark.range(5000).selectExpr("id", "array(1.0D) as vector", "'a' as grp")
    assert sim._grouped_self_tasks(rows, None).count() == 5000
