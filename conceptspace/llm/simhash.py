"""Near-duplicate documents by SimHash, linked through vantage-point trees.

A fingerprint holds 64 bits; two documents are linked when few bits differ.
Links are found exactly. In 64 dimensions nearly every fingerprint lies near
each boundary of a vantage-point tree, so one tree over all bits would send
copies to most leaves. Instead there is one tree for each of a few masks: linked
fingerprints agree fully under one of them, so each visits a single leaf of each
tree, at any number of documents. Each task goes on splitting its share and
then compares all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conceptspace.llm.common import byte_texts, prepare
from conceptspace.llm.components import connected_components

SAMPLE = 8192     # fingerprints that choose vantage points and radii; they don't change the result
SHARD = 4096      # fingerprints at home in one leaf of the distributed tree
MOST_TREES = 100  # copies of a fingerprint at most
LEAF = 128        # fingerprints below which comparing all is cheaper than splitting


def simhash_text(text: bytes, shingle: int) -> int:
    """Bit i is 1 if it is set in over half the XXH64 hashes of the word shingles (repeats count)."""
    words = text.lower().split()  # of bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], ">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: str, shingle: int):
    """Column: the SimHash of a text column as a long; null and blank texts have 0."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([simhash_text(t, shingle) for t in byte_texts(texts)], pa.int64())
    return simhash(F.col(f"`{text}`"))


def _distance(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def bit_blocks(n: int, max_bits: int) -> list[np.uint64]:
    """Masks of the bits that each tree looks at; two fingerprints within ``max_bits`` agree fully under one of them.

    The 64 bits are cut into blocks, of which ``max_bits`` can differ, so every choice of the others is a mask. More
    blocks give wider masks, which tell more fingerprints apart; their number follows from ``n``.
    """
    if max_bits > 62:
        return [np.uint64(0)]
    for blocks in range(max_bits + 1, 65):
        agree = blocks - max_bits
        if n >> (64 // blocks * agree) < LEAF or comb(blocks + 1, max_bits) > MOST_TREES:
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [np.uint64(sum(chosen)) for chosen in combinations(parts, agree)]


def grow_tree(sample: np.ndarray, depth: int, seed: int = 7) -> list[tuple[np.uint64, int]]:
    """Vantage fingerprint and radius of each inner node, level by level; children of node i are 2i+1 and 2i+2.

    Of a few candidates, the one whose distances vary most splits best; the radius is the median distance.
    """
    rng, nodes, shares = np.random.default_rng(seed), [], [sample]
    for _ in range(2**depth - 1):
        own = shares[len(nodes)]
        if not len(own):
            own = sample
        tried = rng.choice(own, 8)
        point = max(tried, key=lambda v: _distance(own, v).std())
        d = _distance(own, point)
        radius = int(np.median(d))
        nodes.append((point, radius))
        shares += [own[d <= radius], own[d > radius]]
    return nodes


def route(keys: np.ndarray, nodes: list, depth: int) -> np.ndarray:
    """The leaf of each masked fingerprint. Linked ones are at distance 0 there, so no other leaf can hold a partner."""
    vantage = np.array([n[0] for n in nodes], np.uint64)
    radius = np.array([n[1] for n in nodes], np.int64)
    node = np.zeros(len(keys), np.int64)
    for _ in range(depth):
        node = 2 * node + 1 + (_distance(keys, vantage[node]) > radius[node])
    return node


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of the linked rows ``a`` and ``b``; a group's label is its smallest row."""
    while True:
        la, lb = label[a], label[b]
        differ = la != lb
        if not differ.any():
            return label
        a, b, la, lb = a[differ], b[differ], la[differ], lb[differ]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(label, label[label]):
            label = label[label]


def same_keys(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Rows that may have equal keys: the leaves of a local vantage-point tree over the masked fingerprints."""
    stack = [np.arange(len(keys))]
    while stack:
        rows = stack.pop()
        d = _distance(keys[rows], keys[rows[len(rows) // 2]])
        if len(rows) <= LEAF or not d.any():
            yield rows
            continue
        inside = d <= min(int(np.median(d)), int(d.max()) - 1)
        stack += [rows[inside], rows[~inside]]


def link_shard(points: np.ndarray, keys: np.ndarray, reach: int) -> np.ndarray:
    """Group label of each row after linking all rows with equal keys that lie within ``reach``.

    Where many rows share a key, a tree over all bits narrows both sides by the triangle inequality: rows within
    ``reach`` of a boundary are compared on both sides of it. Groups are merged as they are found, so a dense
    group never becomes a list of all its pairs.
    """
    label = np.arange(len(points))
    for rows in same_keys(keys):
        stack = [(rows, rows, 0)]
        while stack:
            own, others, failed = stack.pop()
            if len(own) > LEAF and failed < 3:
                point = points[own[len(own) // 2]]
                d_own, d = _distance(points[own], point), _distance(points[others], point).astype(np.int64)
                r = int(np.median(d_own))
                inside = d_own <= r
                parts = (own[inside], others[d - reach <= r]), (own[~inside], others[d + reach > r])
                bad = failed + 1 if max(len(x[1]) for x in parts) > 0.95 * len(others) else 0
                stack += [(o, x, bad) for o, x in parts if len(o) and len(x)]
                continue
            step = max(1, (1 << 21) // max(1, len(others)))
            for i in range(0, len(own), step):
                chunk = own[i:i + step]
                a, b = np.nonzero(_distance(points[chunk][:, None], points[others][None, :]) <= reach)
                label = _unite(label, chunk[a], others[b])
    return label


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                    max_bits: int = 4, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (long), component_id and the columns in ``also``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id that links lead to. Texts without words
    (null too) have fingerprint 0 and are linked like any other. Rows with a null
    doc_id get a fingerprint; they take the component of their fingerprint and
    never name one, unless no other row has it (then null).
    """
    spark = docs.sparkSession
    prepare(spark)
    prints = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), fingerprint(text, shingle).alias("fingerprint"), *also).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()
    n = classes.count()
    depth = max(0, int(np.ceil(np.log2(max(1, n) / SHARD))))
    masks = bit_blocks(n, max_bits)
    sample = classes.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).select("fingerprint").toPandas()
    points = sample.fingerprint.to_numpy(np.int64).view(np.uint64)
    trees = spark.sparkContext.broadcast([grow_tree(points & mask, depth) if depth else [] for mask in masks])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy().view(np.uint64)
            for k, (mask, nodes) in enumerate(zip(masks, trees.value)):
                leaf = route(points & mask, nodes, depth)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(leaf), k)), pa.array(leaf), *batch.columns],
                                                 ["tree", "leaf", "fingerprint", "node"])

    def links(table: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        points, ids = table.column("fingerprint").to_numpy().view(np.uint64), table.column("node").to_numpy()
        label = link_shard(points, points & masks[table.column("tree")[0].as_py()], max_bits)
        tied = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": ids[tied], "b": ids[label[tied]]})

    visits = classes.mapInArrow(visit, "tree long, leaf long, fingerprint long, node long")
    edges = visits.groupBy("tree", "leaf").applyInArrow(links, "a long, b long")
    roots = connected_components(edges)
    known = classes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(known, "fingerprint", "left").select("doc_id", "fingerprint", "component_id", *also)
