"""Properties: block engine equals brute force, fits ignore partitioning, full rank keeps cosines."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conceptspace.functions.vectors import cosine
from conceptspace.model import ConceptModel
from conceptspace.operators import similarity as sim
from conceptspace.operators.weighting import term_counts


def _cos(x):
    nrm = np.linalg.norm(x, axis=1)
    un = x / np.where(nrm > 0, nrm, 1)[:, None] * (nrm > 0)[:, None]
    return np.clip(un @ un.T, -1, 1)


vector_sets = st.integers(min_value=2, max_value=30).flatmap(
    lambda n: st.tuples(
        st.lists(st.lists(st.sampled_from([-2.0, -1.0, 0.0, 0.5, 1.0, 3.0]), min_size=3, max_size=3),
                 min_size=n, max_size=n),
        st.sampled_from([2, 3, 7, 64])))


@settings(max_examples=8, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vector_sets)
def test_block_engine_equals_brute_force(spark, case):
    rows, block = case
    x = np.array(rows, dtype=float)
    df = spark.createDataFrame([(i * 7 + 3, [float(v) for v in r]) for i, r in enumerate(rows)],
                               "id bigint, vector array<double>")
    ids = np.arange(len(rows)) * 7 + 3
    s = _cos(x)
    pairs = sorted((-round(s[i, j], 9), ids[i], ids[j]) for i in range(len(ids)) for j in range(i + 1, len(ids)))
    got = sim.top_pairs(df, 5, block_rows=block).orderBy("rank").collect()
    assert [(r["id_a"], r["id_b"]) for r in got] == [(a, b) for _, a, b in pairs[:5]]
    nb = {}
    for r in sim.neighbors(df, 2, block_rows=block).collect():
        nb.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"]))
    for i, a in enumerate(ids):
        exp = sorted((-round(s[i, j], 9), ids[j]) for j in range(len(ids)) if j != i)[:2]
        assert [b for _, b in sorted(nb[a])] == [b for _, b in exp]


DOCS = [(0, "smog dust dust air"), (1, "dust air air wind"), (2, "lung cancer cancer smog"),
        (3, "lung lung cancer air"), (4, "city river river"), (5, "city city river dust smog"), (6, "")]


@pytest.fixture(scope="module")
def seven(spark):
    return spark.createDataFrame([(d, t.split() if t else []) for d, t in DOCS], "doc_id bigint, terms array<string>")


def test_fit_ignores_partitioning(spark, seven):
    a = ConceptModel.fit(term_counts(seven.coalesce(1)), seven.select("doc_id"), 7, m=8, k=3)
    b = ConceptModel.fit(term_counts(seven.repartition(5)), seven.select("doc_id"), 7, m=8, k=3)
    assert a.sigma == pytest.approx(b.sigma, rel=1e-12)
    assert np.allclose(a.v, b.v, atol=1e-10)


def test_full_rank_keeps_row_cosines(spark, seven):
    counts = term_counts(seven)
    model = ConceptModel.fit(counts, seven.select("doc_id"), 7, m=8, k=8)
    vocab = {r["term"]: (r["term_id"], r["idf"]) for r in model.vocabulary.collect()}
    a = np.zeros((7, 8))
    for r in counts.collect():
        a[r["doc_id"], vocab[r["term"]][0]] = r["tf"] * vocab[r["term"]][1]
    dv = model.doc_vectors()
    got = {(r["a"], r["b"]): r["c"] for r in dv.alias("x").crossJoin(dv.alias("y")).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"),
        cosine(F.col("x.vector"), F.col("y.vector")).alias("c")).collect()}
    want = _cos(a)
    for (i, j), c in got.items():
        assert c == pytest.approx(want[i, j], abs=1e-9)
    v = model.v
    assert np.allclose(v.T @ v, np.eye(v.shape[1]), atol=1e-10)
