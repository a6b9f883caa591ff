import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    builder = (SparkSession.builder.master("local[4]").appName("conceptspace-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "6g")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="conceptspace-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="conceptspace-test-")


@pytest.fixture(scope="session")
def ref(spark, data_root):
    """Dense NumPy SVD of the odd tables' TF-IDF matrix, signs fixed like the model's."""
    import numpy as np
    from conceptspace.plans import wiki_queries as wq
    data_dir = os.path.join(data_root, "odd")
    corpus = {r["doc_id"]: r for r in wq.build_corpus(spark, data_dir).collect()}
    vocab = {r["term_id"]: r for r in wq.vocabulary_top_n(spark, data_dir).collect()}
    n, m = len(corpus), len(vocab)
    a = np.zeros((n, m))
    for r in wq.tfidf_weights(spark, data_dir).collect():
        a[r["doc_id"], r["term_id"]] = r["weight"]
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    keep = min(100, int(np.sum(s >= 1e-6 * s[0])))
    s, v = s[:keep], vt[:keep].T
    idx = np.argmax(np.abs(v), axis=0)
    v = v * np.sign(v[idx, np.arange(keep)])
    return dict(dir=data_dir, a=a, s=s, v=v, dv=a @ v, tv=v * s, corpus=corpus, vocab=vocab)
