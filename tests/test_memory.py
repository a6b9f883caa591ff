"""Steps that tasks run on many rows at once keep only a part of them in memory in full."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa

from conceptspace.operators import factorize, normalize
from conceptspace.session import small_table


def test_fit_makes_few_rows_dense_together():
    rng = np.random.default_rng(0)
    rows = pd.DataFrame({"term_ids": list(rng.integers(0, 50, (20_000, 1)) + np.arange(0, 1000, 50)), "weights": list(rng.random((20_000, 20)))})
    tracemalloc.start()
    r, frob2 = factorize.r_of_rows([rows], 1000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000  # all rows would take 160 MB, and their QR several times that
    weights = np.vstack(rows["weights"])
    assert np.isclose(frob2, (weights**2).sum()) and np.isclose((r**2).sum(), frob2)


def test_replacing_tokens_holds_little_beside_the_texts():
    lists = pa.array([[f"w{j % 997}" for j in range(i % 700)] for i in range(5000)])
    usual = pa.default_memory_pool()
    pool = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(pool)
    try:
        found = normalize.replace_tokens(lists, pa.array(["w1", "w2"]), pa.array(["x", None]))
        peak = pool.max_memory()
        assert found.to_pylist()[699] == ["x" if j % 997 == 1 else f"w{j % 997}" for j in range(699) if j % 997 != 2]
        del found
    finally:
        pa.set_memory_pool(usual)
    assert peak < 2.5 * lists.nbytes


def test_replaced_tokens_are_the_same_in_any_pieces(monkeypatch):
    lists = pa.array([["a", "b"], [], None, ["b"], ["c", "a", "c", "d"], ["a"], []], pa.list_(pa.string()))
    for size in (1, 2, 3, 100):
        monkeypatch.setattr(normalize, "TOKENS_AT_ONCE", size)
        found = normalize.replace_tokens(lists, pa.array(["a", "b"]), pa.array(["x", None]))
        assert found.to_pylist() == [["x"], [], [], [], ["c", "x", "c", "d"], ["x"], []]
        assert normalize.replace_tokens(lists.slice(4), pa.array(["a", "b"]), pa.array(["x", None])).to_pylist() == [["c", "x", "c", "d"], ["x"], []]
    assert normalize.replace_tokens(lists.slice(0, 0), pa.array(["a"]), pa.array(["x"])).to_pylist() == []


def test_tables_from_the_driver_need_no_python_workers(spark):
    found = small_table(spark, [(1, "a", [1.0, 2.0]), (2, None, [])], "id int, name string, vector array<double>")
    assert [tuple(r) for r in found.collect()] == [(1, "a", [1.0, 2.0]), (2, None, [])]
    assert "LocalTableScan" in found._jdf.queryExecution().executedPlan().toString()
    assert small_table(spark, [], "id int, vector array<double>").collect() == []


def test_normalized_texts_leave_a_task_in_pieces(monkeypatch):
    monkeypatch.setattr(normalize, "TOKENS_AT_ONCE", 10)
    batch = pa.record_batch([pa.array(range(20)), pa.array([["a", "b", "c"]] * 20)], ["doc_id", "terms"])
    parts = list(normalize.replaced_tokens(pa.table({"token": ["a", "b"], "term": ["x", None]}))([batch]))
    assert len(parts) > 4 and pa.Table.from_batches(parts).to_pydict() == {"doc_id": list(range(20)), "terms": [["x", "c"]] * 20}
