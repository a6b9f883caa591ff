"""Fingerprints that tell how much text two documents share.

A document is represented by its improbable features: windows of bytes whose
entropy is rare in the corpus. In every neighbourhood the rarest window gets a
vote, and windows with enough votes go into a chain of Bloom filters. Two documents are
as alike as their filters overlap, beyond what chance would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conceptspace.llm.common import byte_texts, prepare

WINDOW = 32        # bytes of a feature
AROUND = 32        # neighbouring windows that vote for the rarest of them
VOTES = 8          # votes that make a window a feature
BITS = 2048        # of one Bloom filter
HASHES = 5         # bits that a feature sets
FEATURES = 160     # features that fill a filter
LEVEL = 0.01       # bits of entropy that count as one level
CHUNK = 1 << 20    # bytes looked at together

_PLAIN = np.arange(WINDOW + 1) / WINDOW
_PART = np.round(-_PLAIN * np.log2(np.maximum(_PLAIN, 1e-9)) * 2**24).astype(np.int64)
_GAIN = np.diff(_PART)  # entropy that the next equal byte adds to a window, in 2^-24 bits
_MIX = np.random.default_rng(3).integers(1 << 62, size=WINDOW // 8, dtype=np.uint64) | np.uint64(1)


def window_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level of every window of ``WINDOW`` bytes.

    A byte that leaves or enters a window changes its entropy by how many equal ones stay; those are counted
    over the positions of each byte value, so the work hardly depends on the window's length.
    """
    order = np.argsort(data, kind="stable").astype(np.int32)
    key = order + data[order].astype(np.int32) * np.int32(2 * CHUNK)
    behind, before = np.zeros(len(data), np.int8), np.zeros(len(data), np.int8)
    for k in range(1, WINDOW):
        near = key[k:] - key[:-k] < WINDOW
        if not near.any():
            break
        behind[:-k] += near
        before[k:] += near
    enters, leaves = np.empty(len(data), np.int64), np.empty(len(data), np.int64)
    enters[order], leaves[order] = _GAIN[before], _GAIN[behind]
    total = np.cumsum(enters)[WINDOW - 1:]
    total[1:] -= np.cumsum(leaves)[:len(total) - 1]
    return (total / (LEVEL * 2**24)).astype(np.int64)


def _batches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(joined bytes, lengths) of runs of texts; a text shorter than a window is filled up with zeros."""
    held, size = [], 0
    for t in texts:
        held.append(t.ljust(WINDOW, b"\0"))
        size += len(held[-1])
        if size >= CHUNK // 2:
            yield np.frombuffer(b"".join(held), np.uint8), np.array([len(h) for h in held])
            held, size = [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.array([len(h) for h in held])


def _levels(data: np.ndarray) -> np.ndarray:
    """``window_levels`` of data of any length, in overlapping chunks."""
    return np.concatenate([window_levels(data[a:a + CHUNK + WINDOW - 1]) for a in range(0, len(data) - WINDOW + 1, CHUNK)])


def _inside(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Whether each window lies in one text."""
    inside = np.ones(windows + WINDOW - 1, bool)
    for end in np.cumsum(lengths).tolist():
        inside[end - WINDOW + 1:end] = False
    return inside[:windows]


def level_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of each entropy level, the rarest first, by its count over all windows of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(int(8 / LEVEL) + 1, np.int64)
        for batch in batches:
            for data, lengths in _batches(byte_texts(batch.column(0))):
                level = _levels(data)
                total += np.bincount(level[_inside(lengths, len(level))], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["level", "n"])

    counts = (docs.select(text).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).toPandas())
    n = np.zeros(int(8 / LEVEL) + 1)
    n[counts.level.to_numpy(int)] = counts.n
    ranks = np.empty(len(n), np.int64)
    ranks[np.argsort(n, kind="stable")] = np.arange(len(n))
    return ranks


def digest(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """The chained Bloom filters of each text, joined. Every text has one feature at least, an empty one too."""
    out: list[bytes] = []
    for data, lengths in _batches(texts):
        level = _levels(data)
        rank = np.where(_inside(lengths, len(level)), ranks[level], len(ranks))
        # rank and place in one number: the least is the rarest, the first of equals
        edge = np.full(AROUND - 1, len(ranks))
        best = np.concatenate([edge, rank, edge]) * (1 << 40)
        best += np.arange(len(best))
        width = 1
        while width < AROUND:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        place = best % (1 << 40) - (AROUND - 1)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        votes, place = np.diff(first, append=len(place)), place[first]
        place = place[(votes >= VOTES) & (place >= 0) & (place < len(rank))]
        place = place[rank[place] < len(ranks)]
        words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[place].view("<u8")
        mixed = np.zeros(len(place), np.uint64)
        for k in range(words.shape[1]):
            mixed = (mixed ^ words[:, k]) * _MIX[k]
            mixed ^= mixed >> np.uint64(32)
        ends = np.cumsum(lengths)
        bounds = np.searchsorted(place, np.concatenate([[0], ends]))
        for a, b in zip(bounds[:-1], bounds[1:]):
            _, at = np.unique(mixed[a:b], return_index=True)
            feature = mixed[a:b][np.sort(at)]
            filters = np.zeros((max(1, -(-len(feature) // FEATURES)), BITS), np.uint8)
            chain = np.arange(len(feature)) // FEATURES
            for k in range(HASHES):
                filters[chain, (feature >> np.uint64(11 * k + 5)).astype(np.int64) % BITS] = 1
            out.append(np.packbits(filters, axis=1).tobytes())
    return out


def likeness(a: bytes, b: bytes) -> float:
    """Share of the shorter digest's bits that the other one has, from 0 (as by chance) to 1 (all).

    Each filter is compared with the one that covers it best, and counts by its number of bits.
    """
    x, y = (np.frombuffer(v, np.uint64).reshape(-1, BITS // 64) for v in sorted((a, b), key=len))
    if a == b:
        return 1.0
    size_x, size_y = (np.bitwise_count(v).sum(1, dtype=np.int64) for v in (x, y))
    total = 0.0
    for row, n in zip(x, size_x):
        least = np.minimum(n, size_y)
        chance = n * size_y / BITS
        shared = np.bitwise_count(row & y).sum(1, dtype=np.int64)
        total += n * float(np.clip((shared - chance) / np.maximum(least - chance, 1e-9), 0, 1).max())
    return total / max(1, int(size_x.sum()))


def compare_neighbours(docs: DataFrame, edit, doc_id: str = "doc_id", text: str = "text", part_bytes: int = 4 << 20) -> DataFrame:
    """Compare each document with the next one by doc_id and with a text made from the two by ``edit(text, next_text)``.

    Returns doc_id, text (null: empty), edited, fingerprint, edited_fingerprint (binary), near_edited and near_next. The last
    document's next one is the first. Nulls count as the largest doc_id; rows that share one are ordered by text.
    Documents are dealt out by ranges of doc_id, and the first of each range also goes to the range before.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    order = F.coalesce("doc_id", F.lit(2**63 - 1))
    parts = max(1, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes)
    steps = [i / parts for i in range(1, parts)] or [0.5]
    edges = np.unique(np.array(rows.agg(F.percentile_approx(order, steps, 100 * parts)).first()[0] or [], np.int64))
    ranks = level_ranks(rows)

    def place(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, ids.to_numpy(zero_copy_only=False), "right"), pa.int32())

    dealt = rows.withColumn("part", F.arrow_udf(place, "int")(order))
    firsts = [tuple(r) for r in dealt.select("part", order.alias("id")).groupBy("part").agg(F.min("id")).orderBy("part").collect()]
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}  # also to this part, as the next document

    def targets(ids: pa.Array, part: pa.Array) -> pa.Array:
        return pa.array([[p, before[i]] if i in before else [p] for i, p in zip(ids.to_pylist(), part.to_pylist())], pa.list_(pa.int32()))

    sent = dealt.select("doc_id", "text", F.posexplode(F.arrow_udf(targets, "array<int>")(order, "part")).alias("guest", "part"))

    def compare(table: pa.Table) -> pa.Table:
        last = 2**63 - 1
        rows = sorted(zip(table.column("guest").to_pylist(), table.column("doc_id").to_pylist(), table.column("text").to_pylist()),
                      key=lambda r: (r[0], last if r[1] is None else r[1], r[2]))
        own = sum(not r[0] for r in rows)
        ids, texts = [r[1] for r in rows[:own]], [r[2] for r in rows[:own + 1]]
        edited = [edit(a, b) for a, b in zip(texts, texts[1:])]
        prints = digest([t.encode() for t in texts], ranks)
        changed = digest([t.encode() for t in edited], ranks)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts[:own], pa.string()), "edited": pa.array(edited, pa.string()),
                         "fingerprint": pa.array(prints[:own], pa.binary()), "edited_fingerprint": pa.array(changed, pa.binary()),
                         "near_edited": pa.array(map(likeness, prints, changed), pa.float64()),
                         "near_next": pa.array(map(likeness, prints, prints[1:]), pa.float64())})

    return sent.groupBy("part").applyInArrow(compare, "doc_id long, text string, edited string, fingerprint binary, "
                                                      "edited_fingerprint binary, near_edited double, near_next double")
