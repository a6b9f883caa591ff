"""Cosine similarity between rows of vector tables, computed in bounded blocks.

All pair questions (top pairs, neighbour lists, bipartite search, full
matrices, histograms and percentile bands) share one plan:

1. rows get a block number by hashing their id (blocks hold about
   ``block_rows`` rows, so no block is skewed);
2. each row is copied once to every block-pair task it takes part in — an
   equi-key generator, not a cross join;
3. ``groupBy(task).applyInPandas`` multiplies the two unit-normalized blocks
   with NumPy (memory bounded by two blocks) and emits only what the question
   needs: a local top-n, per-row top-n, all rows of a requested output, or a
   histogram;
4. local results are merged by ``orderBy().limit()`` or a per-key
   ``row_number() <= n`` window (which Spark runs as a group limit).

Rows inside a task are sorted by id before multiplying, so every pair gets
the same bits on every run.  Ranking uses the score rounded to 9 decimals,
then the ids, so float noise cannot reorder mathematically equal scores.
Zero vectors score 0.0 against everything.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conceptspace.session import small_table

DEFAULT_BLOCK_ROWS = None
SENT_FLOATS = 2_000_000  # of query vectors that go to every task (16 MB)
SENT_RESULTS = 1_000_000  # rows that a task may find for the queries it holds
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 512, 4096
PRUNED_FROM = 16    # blocks; the few pairs of fewer blocks are all compared, which saves preparing them
MOST_BLOCKS = 4096  # whose pairs are listed on the driver; they grow with more rows than fill them
MAX_STRIP_ROWS = 50_000  # of blocks that are only scored a few rows at a time
STRIPS = 20         # of that kind, so that each row is copied as often whatever their number
JOINED_STRIPS = 8   # where every pair is returned, which takes tasks far longer than reading their rows
MAX_BUCKET_ROWS = 10_000  # of a hash bucket that are compared in one task; larger buckets are cut
SCORES_AT_ONCE = 1 << 20
TILE_ROWS = 1024    # of both blocks, whose scores stay in the cache while both sides look at them
PAIRS_AT_ONCE = 1 << 14  # whose vectors are multiplied one by one
RANK_DECIMALS = 9
SAMPLED_PAIRS = 8_000_000  # that show the percentiles of all pairs


def choose_block_rows(n_rows: int) -> int:
    """Rows per block: about 8·sqrt(N), kept within [512, 4096].

    Each row is copied to N / block_rows tasks, so larger blocks cut the
    shuffle; tasks look at SCORES_AT_ONCE scores at a time, so memory stays
    bounded.
    """
    return int(min(MAX_BLOCK_ROWS, max(MIN_BLOCK_ROWS, 8 * math.ceil(math.sqrt(max(1, n_rows))))))


def choose_strip_rows(n_rows: int, strips: int = STRIPS) -> int:
    """Rows per block where tasks hold only vectors and a few scores: a row goes to about ``strips`` tasks until blocks are full."""
    return min(MAX_STRIP_ROWS, max(MIN_BLOCK_ROWS, math.ceil(n_rows / strips)))


def rows_at_once(columns: int) -> int:
    """Rows that are scored together against so many columns."""
    return max(1, SCORES_AT_ONCE // max(1, columns))


def rank_key(score: F.Column, decimals: int = RANK_DECIMALS) -> F.Column:
    return F.round(score, decimals)


def _np_rank_key(x: np.ndarray, decimals: int = RANK_DECIMALS) -> np.ndarray:
    return np.round(x, decimals)


def unit_rows(vectors) -> np.ndarray:
    mat = np.vstack([np.asarray(v, dtype=np.float64) for v in vectors]) if len(vectors) else np.zeros((0, 0))
    if mat.size == 0:
        return mat
    norms = np.linalg.norm(mat, axis=1)
    safe = np.where(norms > 0, norms, 1.0)
    mat /= safe[:, None]
    mat *= (norms > 0)[:, None]
    return mat


def _block_count(n_rows: int, block_rows: int | None) -> int:
    block_rows = block_rows or choose_block_rows(n_rows)
    return max(1, math.ceil(n_rows / max(1, block_rows)))


def _assign_blocks(vecs: DataFrame, id_col: str, n_blocks: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_blocks)).cast("int")


def self_tasks(vecs: DataFrame, id_col: str, block_rows: int | None, also: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """Rows (id, vector and the columns ``also``) tagged with (ta, tb) for every unordered block pair that contains their block."""
    n = vecs.count()
    nb = _block_count(n, block_rows)
    blk = vecs.select(F.col(id_col).alias("id"), "vector", *also).withColumn("blk", _assign_blocks(vecs, "id", nb))
    tagged = blk.withColumn("p", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))))
    tagged = tagged.select("id", "vector", *also, "blk", F.least("blk", "p").alias("ta"), F.greatest("blk", "p").alias("tb"))
    return tagged, nb


def split_task(pdf: pd.DataFrame):
    ta, tb = int(pdf["ta"].iloc[0]), int(pdf["tb"].iloc[0])
    a = pdf[pdf["blk"] == ta].sort_values("id")
    b = a if ta == tb else pdf[pdf["blk"] == tb].sort_values("id")
    return ta, tb, a, b


def _scores(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    ua, ub = unit_rows(list(a["vector"])), unit_rows(list(b["vector"]))
    if ua.size == 0 or ub.size == 0:
        return np.zeros((len(a), len(b)))
    return np.clip(ua @ ub.T, -1.0, 1.0)


def _pair_frame(ids_a, ids_b, scores) -> pd.DataFrame:
    return pd.DataFrame({"id_a": np.asarray(ids_a, dtype=np.int64), "id_b": np.asarray(ids_b, dtype=np.int64),
                         "score": np.asarray(scores, dtype=np.float64)})


PAIR_SCHEMA = "id_a bigint, id_b bigint, score double"


def _pair_chunks(pdf: pd.DataFrame, wanted=None):
    """Unordered pairs of one task, oriented id_a < id_b, some rows of the first block at a time.

    ``wanted`` tells which scores are of use, so that no others are copied.
    """
    ta, tb, a, b = split_task(pdf)
    ua, ub = unit_rows(list(a["vector"])), unit_rows(list(b["vector"]))
    ids_a, ids_b = a["id"].to_numpy(), b["id"].to_numpy()
    step = rows_at_once(len(b))
    for start in range(0, len(a), step):
        own = ids_a[start:start + step]
        s = np.zeros((len(own), len(ids_b))) if ua.size == 0 or ub.size == 0 else np.clip(ua[start:start + step] @ ub.T, -1.0, 1.0)
        mask = own[:, None] < ids_b if ta == tb else own[:, None] != ids_b
        if wanted is not None:
            mask &= wanted(s)
        row, column = np.nonzero(mask)
        x, y = own[row], ids_b[column]
        yield np.minimum(x, y), np.maximum(x, y), s[row, column]


def _upper_pairs(pdf: pd.DataFrame):
    """All unordered pairs of one task, oriented id_a < id_b, as flat arrays."""
    parts = list(_pair_chunks(pdf))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*parts))


def _select_top(lo, hi, sc, n: int | None, ascending: bool, decimals: int = RANK_DECIMALS):
    """The n best pairs by (rounded score, id_a, id_b); ties at the cut are all considered."""
    key = _np_rank_key(sc, decimals)
    key = key if ascending else -key
    if n is not None and key.size > n:
        kth = np.partition(key, n - 1)[n - 1]
        cand = np.nonzero(key <= kth)[0]
        lo, hi, sc, key = lo[cand], hi[cand], sc[cand], key[cand]
    order = np.lexsort((hi, lo, key))
    if n is not None:
        order = order[:n]
    return lo[order], hi[order], sc[order]


def _may_rank(best: np.ndarray, n: int | None, ascending: bool, decimals: int = RANK_DECIMALS):
    """Which scores can be among the n best, given the best so far."""
    if n is None or len(best) < n:
        return None
    limit, slack = best[-1], 2 * 10.0**-decimals
    return (lambda s: s <= limit + slack) if ascending else (lambda s: s >= limit - slack)


def _chunked_top(pdf: pd.DataFrame, n: int | None, ascending: bool) -> pd.DataFrame:
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def wanted(s: np.ndarray) -> np.ndarray:
        use = _may_rank(best[2], n, ascending)
        return np.True_ if use is None else use(s)

    for found in _pair_chunks(pdf, wanted):
        if len(found[2]):
            best = _select_top(*(np.concatenate(x) for x in zip(best, found)), n, ascending)
    return _pair_frame(*best)


def cut_space(sample: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """Coordinate and median of each cut of a k-d tree; children of cut i are 2i+1 and 2i+2."""
    cuts, shares = [], [sample]
    for i in range(2**depth - 1):
        own = shares[i] if len(shares[i]) else sample
        at = int(own.var(axis=0).argmax())
        cuts.append((at, float(np.median(own[:, at]))))
        high = shares[i][:, at] > cuts[-1][1]
        shares += [shares[i][~high], shares[i][high]]
    return cuts


def _near_blocks(vecs: DataFrame, n_blocks: int, sample: int = 20_000) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """(rows, low, high): unit-length neighbours share a block, and each block's coordinates lie between its low and high.

    Leaves of the tree that hold far more rows than others, as copies do, are cut by a hash of the id.
    """
    depth = max(1, math.ceil(math.log2(n_blocks)))
    some = vecs.orderBy(F.xxhash64("id")).limit(sample).toPandas()
    cuts = cut_space(unit_rows(some["vector"].to_list()), depth)

    def assign(batches):
        for pdf in batches:
            if len(pdf):
                unit = unit_rows(pdf["vector"].to_list())
                at, value = np.array([c[0] for c in cuts]), np.array([c[1] for c in cuts])
                node = np.zeros(len(pdf), np.int64)
                for _ in range(depth):
                    node = 2 * node + 1 + (unit[np.arange(len(pdf)), at[node]] > value[node])
                yield pdf.assign(leaf=node.astype(np.int32))

    def extent(batches):
        low, high, count = {}, {}, {}
        for pdf in batches:
            for leaf, own in pdf.groupby("leaf"):
                unit = unit_rows(own["vector"].to_list())
                low[leaf] = np.minimum(low.get(leaf, np.inf), unit.min(0))
                high[leaf] = np.maximum(high.get(leaf, -np.inf), unit.max(0))
                count[leaf] = count.get(leaf, 0) + len(own)
        yield pd.DataFrame({"leaf": np.array(list(count), np.int32), "n": np.array(list(count.values()), np.int64), "low": list(low.values()), "high": list(high.values())})

    dealt = vecs.mapInPandas(assign, "id bigint, vector array<double>, leaf int").checkpoint()
    every = lambda name, pick: F.reduce(F.collect_list(name), F.first(name), lambda a, b: F.zip_with(a, b, lambda p, q: pick(p, q))).alias(name)
    leaves = (dealt.mapInPandas(extent, "leaf int, n bigint, low array<double>, high array<double>").groupBy("leaf")
              .agg(F.sum("n").alias("n"), every("low", F.least), every("high", F.greatest)).orderBy("leaf").toPandas())  # one row per leaf
    parts = np.maximum(1, np.round(leaves["n"].to_numpy() * n_blocks / max(1, leaves["n"].sum()))).astype(np.int64)
    first = np.cumsum(parts) - parts
    numbers = small_table(vecs.sparkSession, pd.DataFrame({"leaf": leaves["leaf"], "first": first, "parts": parts}), "leaf int, first bigint, parts bigint")
    rows = dealt.join(F.broadcast(numbers), "leaf").select("id", "vector", (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int").alias("blk"))
    return rows, *(np.repeat(np.vstack(leaves[c].to_list()), parts, axis=0) for c in ("low", "high"))


def best_possible(low: np.ndarray, high: np.ndarray, ascending: bool) -> np.ndarray:
    """The highest (or lowest) cosine that rows of every two blocks can have.

    Vectors of length one or zero that lie g apart have a product of at most 1 - g²/2. For the lowest, one side is mirrored.
    """
    out = np.empty((len(low), len(low)))
    other_low, other_high = (-high, -low) if ascending else (low, high)
    for i in range(len(low)):
        gap = np.maximum(0.0, np.maximum(low[i] - other_high, other_low - high[i]))
        out[i] = 1.0 - (gap * gap).sum(1) / 2
    return -out if ascending else out


def _top_of_blocks(rows: DataFrame, pairs: np.ndarray, n: int, ascending: bool) -> DataFrame:
    """The n best pairs of rows over some pairs of blocks (ta <= tb)."""
    from conceptspace.session import broadcast_if_small
    sides = np.concatenate([np.column_stack([pairs[:, 0], pairs]), np.column_stack([pairs[:, 1], pairs])[pairs[:, 0] != pairs[:, 1]]])
    tasks = small_table(rows.sparkSession, pd.DataFrame(sides.astype(np.int32), columns=["blk", "ta", "tb"]), "blk int, ta int, tb int")
    tagged = rows.join(broadcast_if_small(tasks), "blk")
    local = tagged.groupBy("ta", "tb").applyInPandas(lambda pdf: _chunked_top(pdf, n, ascending), PAIR_SCHEMA)
    return local.orderBy(*_pair_order(ascending)).limit(n)


def _pair_order(ascending: bool) -> list:
    key = rank_key(F.col("score"))
    return [key.asc() if ascending else key.desc(), F.col("id_a").asc(), F.col("id_b").asc()]


def _pruned_top_pairs(vecs: DataFrame, n: int, ascending: bool, n_blocks: int) -> DataFrame:
    """The n best pairs, without the pairs of blocks that can't hold any.

    Each block is first compared with the one that promises most. The n-th best score found then rules out the others.
    """
    rows, low, high = _near_blocks(vecs, n_blocks)
    bound = best_possible(low, high, ascending)
    promising = np.column_stack([np.arange(len(bound)), bound.argmin(1) if ascending else bound.argmax(1)])
    if not ascending:
        promising[:, 1] = promising[:, 0]
    done = np.unique(np.sort(promising, axis=1), axis=0)
    best = _top_of_blocks(rows, done, n, ascending).checkpoint()
    scores = sorted((r["score"] for r in best.select("score").collect()), reverse=not ascending)
    wanted = np.triu(np.ones(bound.shape, bool))
    wanted[done[:, 0], done[:, 1]] = False
    if len(scores) == n:
        slack = 2 * 10.0**-RANK_DECIMALS
        wanted &= bound <= scores[-1] + slack if ascending else bound >= scores[-1] - slack
    rest = np.argwhere(wanted)
    if len(rest):
        best = best.union(_top_of_blocks(rows, rest, n, ascending))
    return best.orderBy(*_pair_order(ascending)).limit(n)


def top_pairs(vecs: DataFrame, n: int | None, ascending: bool = False, id_col: str = "id",
              block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The n unordered pairs (id_a < id_b) with the highest (or lowest) cosine.

    Returns (rank, id_a, id_b, score).  ``n=None`` returns every pair.
    """
    from conceptspace.session import checkpoint_root
    checkpoint_root(vecs.sparkSession)
    order = _pair_order(ascending)
    if n:
        n_blocks = min(MOST_BLOCKS, _block_count(vecs.count(), block_rows))
        if n_blocks > PRUNED_FROM:
            top = _pruned_top_pairs(vecs.select(F.col(id_col).cast("bigint").alias("id"), "vector"), n, ascending, n_blocks)
            return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id_a", "id_b", "score")
    tagged, _ = self_tasks(vecs, id_col, block_rows)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _chunked_top(pdf, n, ascending)

    local = tagged.groupBy("ta", "tb").applyInPandas(run, PAIR_SCHEMA)
    if n is None:
        from conceptspace.operators.numbering import dense_number
        return dense_number(local, order, "rank", start=1).select(
            F.col("rank").cast("int"), "id_a", "id_b", "score")
    top = local.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id_a", "id_b", "score")


NEIGHBOR_SCHEMA = "id bigint, neighbor_id bigint, score double"


def _candidates(s: np.ndarray, n: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, column), ascending, of every score that is at most ``slack`` below the n-th best of its row, and of some more.

    The n-th best among the highest scores of groups of columns is a lower limit, found without sorting the row.
    """
    width = max(1, s.shape[1] // (8 * n))
    groups = s.shape[1] // width
    if groups > n:
        tops = s[:, :groups * width].reshape(len(s), groups, width).max(2)
        limit = np.partition(tops, groups - n, axis=1)[:, groups - n] - s.dtype.type(slack)
        found = np.flatnonzero(s >= limit[:, None])
    else:
        found = np.arange(s.size)
    return np.divmod(found, s.shape[1])


def best_columns(s: np.ndarray, n: int, decimals: int = RANK_DECIMALS) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the n best scores of each row, by rounded score, then column; scores of minus infinity don't count."""
    row, column = _candidates(s, n, 2 * 10.0**-decimals)
    return _first_of_rows(row, column, s[row, column], n, decimals)[:2]


def _first_of_rows(row: np.ndarray, column: np.ndarray, score: np.ndarray, n: int, decimals: int = RANK_DECIMALS) -> tuple:
    """The n best of each row; row and column must ascend, so that a stable sort leaves ties by column."""
    held = score > -np.inf
    row, column, score = row[held], column[held], score[held]
    order = np.lexsort((-_np_rank_key(score, decimals), row))
    row = row[order]
    order = order[np.arange(len(row)) - np.searchsorted(row, row) < n]
    return np.sort(row)[np.arange(len(row)) - np.searchsorted(row, row) < n], column[order], score[order]


class _BestPartners:
    """The n best partners of each of some rows by (rounded score, partner), found tile by tile; partners must come in ascending order.

    Single precision finds the few partners that can be among the best; their scores are then computed in full.
    """

    def __init__(self, own: np.ndarray, others: np.ndarray, n: int, flags: np.ndarray):
        self.own, self.others, self.n, self.flags = own, others, n, flags
        self.slack = 2 * 10.0**-RANK_DECIMALS + 4 * (own.shape[1] + 2) * float(np.finfo(np.float32).eps)
        self.best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.limit = np.full(len(own), -2, np.float32)  # lower scores can't be among the best; minus infinity marks what is no pair
        self.found: list[tuple[np.ndarray, np.ndarray]] = []
        self.tiles = self.waiting = 0

    def look(self, s: np.ndarray, first: int, turned: bool = False) -> None:
        """Take up the scores with the partners from ``first`` on; these are the rows of ``s`` if it is turned."""
        if not self.tiles:
            s = np.ascontiguousarray(s.T) if turned else s
            row, partner = _candidates(s, self.n, self.slack)
            paired = s[row, partner] > -np.inf
            row, partner = row[paired], partner[paired]
        else:
            row, partner = np.divmod(self._reached(s, self.limit if turned else self.limit[:, None]), s.shape[1])
            if turned:
                row, partner = partner, row
        self.found.append((row, partner + first))
        self.waiting += len(row)
        self.tiles += 1
        # The limits rise more and more slowly, so they are raised each time that the partners have doubled
        if self.tiles & (self.tiles - 1) == 0 or self.waiting > PAIRS_AT_ONCE * 8:
            self.settle()

    def _reached(self, s: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Flat places of the scores that reach the limit; most scores don't, so eight are ruled out at a time."""
        flags = self.flags[:s.size]
        np.greater_equal(s, limit, out=flags.reshape(s.shape))
        words = np.flatnonzero(self.flags[:-(-s.size // 8) * 8].view(np.int64))
        places = (8 * words[:, None] + np.arange(8)).ravel()
        places = places[places < s.size]
        return places[flags[places]]

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, partner, score) of the best so far."""
        if self.waiting:
            row, partner = (np.concatenate(x) for x in zip(*self.found))
            score = np.empty(len(row))
            for some in (slice(i, i + PAIRS_AT_ONCE) for i in range(0, len(row), PAIRS_AT_ONCE)):
                score[some] = np.clip(np.einsum("ij,ij->i", self.own[row[some]], self.others[partner[some]]), -1.0, 1.0)
            row, partner, score = (np.concatenate(x) for x in zip(self.best, (row, partner, score)))
            # Partners ascend already, so stable sorts leave ties in their order
            order = np.argsort(-_np_rank_key(score), kind="stable")
            order = order[np.argsort(row[order].astype(np.int16), kind="stable")]
            row = row[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            self.best = row[place < self.n], partner[order][place < self.n], score[order][place < self.n]
            last = place == self.n - 1
            worst, score = row[last], score[order][last]
            # Later partners lose ties, so nothing beats n scores of 1 or, for a zero vector, any n scores
            full = (_np_rank_key(score) >= 1.0) | ~self.own[worst].any(axis=1)
            self.limit[worst] = np.where(full, np.inf, score - self.slack)
        self.found, self.waiting = [], 0
        return self.best


def _tiled_top(a: pd.DataFrame, b: pd.DataFrame, n: int, exclude_same: bool, both: bool) -> pd.DataFrame:
    """Per row of ``a``, its n best rows of ``b`` by (rounded score desc, id asc), and with ``both`` also the reverse.

    Both must be sorted by id. Every score is computed once.
    """
    ua, ub = unit_rows(list(a["vector"])), unit_rows(list(b["vector"]))
    ids_a, ids_b = a["id"].to_numpy(), b["id"].to_numpy()
    if not ua.size or not ub.size:
        ua, ub = np.zeros((len(ids_a), 1)), np.zeros((len(ids_b), 1))
    short_a, short_b = ua.astype(np.float32), ub.astype(np.float32).T
    low, high = (np.searchsorted(ids_b, ids_a, side) for side in ("left", "right"))
    same_a = np.repeat(np.arange(len(ids_a)), high - low if exclude_same else 0)
    same_b = np.arange(len(same_a)) - np.searchsorted(same_a, same_a) + low[same_a]
    starts = range(0, len(ids_b), TILE_ROWS)
    # Used again for each tile, which is faster than new memory
    held, flags = np.empty(TILE_ROWS * TILE_ROWS, np.float32), np.zeros(TILE_ROWS * TILE_ROWS, bool)
    reverse = [_BestPartners(ub[j:j + TILE_ROWS], ua, n, flags) for j in starts] if both else []
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for i in range(0, len(ids_a) if len(ids_b) else 0, TILE_ROWS):
        best = _BestPartners(ua[i:i + TILE_ROWS], ub, n, flags)
        near = slice(*np.searchsorted(same_a, [i, i + TILE_ROWS]))
        for tile, j in enumerate(starts):
            left, right = short_a[i:i + TILE_ROWS], short_b[:, j:j + TILE_ROWS]
            s = np.matmul(left, right, out=held[:len(left) * right.shape[1]].reshape(len(left), -1))
            here = (same_b[near] >= j) & (same_b[near] < j + TILE_ROWS)
            s[same_a[near][here] - i, same_b[near][here] - j] = -np.inf
            best.look(s, j)
            if both:
                reverse[tile].look(s, i, turned=True)
        row, column, score = best.settle()
        parts.append((ids_a[i + row], ids_b[column], score))
    for j, best in zip(starts, reverse):
        row, column, score = best.settle()
        parts.append((ids_b[j + row], ids_a[column], score))
    ids, near_ids, scores = (np.concatenate(x) for x in zip(*parts))
    return pd.DataFrame({"id": ids.astype(np.int64), "neighbor_id": near_ids.astype(np.int64), "score": scores})


def _chunked_row_top(a: pd.DataFrame, b: pd.DataFrame, n: int, exclude_same: bool) -> pd.DataFrame:
    """Per row of ``a``, its n best rows of ``b`` by (rounded score desc, id asc); ``b`` must be sorted by id."""
    return _tiled_top(a, b, n, exclude_same, False)


def _task_neighbors(pdf: pd.DataFrame, n: int) -> pd.DataFrame:
    """The n best neighbours that each row of a block pair has in the other block."""
    ta, tb, a, b = split_task(pdf)
    return _tiled_top(a, b, n, True, ta != tb)


def _best_per_row(found: pd.DataFrame, n: int) -> pd.DataFrame:
    """The n best neighbours of each id, by rounded score, then neighbour id."""
    order = np.lexsort((found["neighbor_id"], -_np_rank_key(found["score"].to_numpy()), found["id"]))
    return found.iloc[order].groupby("id", sort=False).head(n)


def _rank_neighbors(local: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("id").orderBy(rank_key(F.col("score")).desc(), F.col("neighbor_id").asc())
    ranked = local.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("id", "rank", "neighbor_id", "score")


def neighbors(vecs: DataFrame, n: int, id_col: str = "id",
              block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """For every row, its n most similar other rows: (id, rank, neighbor_id, score)."""
    tagged, _ = self_tasks(vecs, id_col, block_rows or choose_strip_rows(vecs.count()))

    local = tagged.groupBy("ta", "tb").applyInPandas(lambda pdf: _task_neighbors(pdf, n), NEIGHBOR_SCHEMA)
    return _rank_neighbors(local, n)


def search(queries: DataFrame, targets: DataFrame, n: int, query_col: str = "qid",
           target_col: str = "id", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """For every query row, the n target rows with the highest cosine.

    Returns (qid, rank, id, score).  When a size check finds the query vectors
    small, they go to every task, which scans its targets where they lie and
    passes on its n best per query.  Larger query tables are blocked like the
    targets, and every query block meets every target block once.  The query
    vectors are checkpointed first, so sizing does not compute them twice.
    """
    from conceptspace.session import checkpoint_root
    checkpoint_root(queries.sparkSession)
    queries = queries.checkpoint(eager=True)
    n_queries, floats = queries.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    if block_rows is None and floats <= SENT_FLOATS and n_queries * n <= SENT_RESULTS:
        sent = queries.select(F.col(query_col).alias("id"), "vector").toPandas().sort_values("id")

        def scan(batches):
            best = None
            for pdf in batches:
                found = _chunked_row_top(sent, pdf.sort_values("id"), n, False)
                best = found if best is None else _best_per_row(pd.concat([best, found], ignore_index=True), n)
            if best is not None:
                yield best

        local = targets.select(F.col(target_col).alias("id"), "vector").mapInPandas(scan, NEIGHBOR_SCHEMA)
        return _rank_neighbors(local, n).select(F.col("id").alias("qid"), "rank", F.col("neighbor_id").alias("id"), "score")
    n_targets = targets.count()
    nq = _block_count(n_queries, block_rows or max(MIN_BLOCK_ROWS, SENT_RESULTS // n))
    nt = _block_count(n_targets, block_rows or choose_strip_rows(n_targets))
    q = queries.select(F.col(query_col).alias("id"), "vector", F.lit(0).alias("side"))
    q = q.withColumn("ta", _assign_blocks(q, "id", nq)).withColumn("tb", F.explode(F.sequence(F.lit(0), F.lit(nt - 1))))
    t = targets.select(F.col(target_col).alias("id"), "vector", F.lit(1).alias("side"))
    t = t.withColumn("tb", _assign_blocks(t, "id", nt)).withColumn("ta", F.explode(F.sequence(F.lit(0), F.lit(nq - 1))))
    tagged = q.select("id", "vector", "side", "ta", "tb").unionByName(t.select("id", "vector", "side", "ta", "tb"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        a = pdf[pdf["side"] == 0].sort_values("id")
        b = pdf[pdf["side"] == 1].sort_values("id")
        return _chunked_row_top(a, b, n, False)

    local = tagged.groupBy("ta", "tb").applyInPandas(run, NEIGHBOR_SCHEMA)
    ranked = _rank_neighbors(local, n)
    return ranked.select(F.col("id").alias("qid"), "rank", F.col("neighbor_id").alias("id"), "score")


def _nearest_cells(unit: np.ndarray, centres: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` centres closest to each row, closest first."""
    return np.argsort(-np.round(unit @ centres.T, RANK_DECIMALS), axis=1, kind="stable")[:, :most]


def approx_search(queries: DataFrame, targets: DataFrame, n: int, recall: float = 0.95, cells: int | None = None,
                  sample: int = 200, seed: int = 5) -> DataFrame:
    """Like :func:`search`, but each query looks only at the cells of targets whose centres are closest to it.

    A cell holds the targets closest to one of some vectors drawn from them. How many cells a query looks at is the
    least number with which ``sample`` of the queries find a share ``recall`` of their exact n best. Queries that meet
    fewer than n targets are compared with all of them. A few thousand targets make one cell, and the search is exact.
    """
    from conceptspace.functions.vectors import norm
    from conceptspace.session import checkpoint_root
    checkpoint_root(queries.sparkSession)
    queries = queries.checkpoint(eager=True)
    held = targets.where(norm(F.col("vector")) > 0)
    n_held = held.count()
    cells = min(4096, n_held // MAX_BLOCK_ROWS) if cells is None else min(cells, n_held)
    if cells < 2:
        return search(queries, targets, n)
    drawn = held.orderBy(F.xxhash64("id", F.lit(seed))).limit(cells).select("vector").toPandas()
    centres = unit_rows(drawn["vector"].to_list())
    some = queries.orderBy(F.xxhash64("qid", F.lit(seed))).limit(sample)
    exact = search(some, targets, n).where("score > 0").join(held.select("id", F.col("vector").alias("found")), "id").join(
        F.broadcast(some), "qid").select("vector", "found").toPandas()  # sample x n rows
    if exact.empty:
        probes = 1
    else:
        order = _nearest_cells(unit_rows(exact["vector"].to_list()), centres, cells)
        own = _nearest_cells(unit_rows(exact["found"].to_list()), centres, 1)
        probes = int(np.sort((order == own).argmax(1))[max(0, math.ceil(recall * len(exact)) - 1)]) + 1

    def deal(most: int):
        def run(batches):
            for pdf in batches:
                if len(pdf):
                    near = _nearest_cells(unit_rows(pdf["vector"].to_list()), centres, most)
                    yield pd.DataFrame({"id": pdf["id"], "vector": pdf["vector"], "cells": list(near.astype(np.int32))})
        return run

    def by_cell(df: DataFrame, most: int) -> DataFrame:
        dealt = df.mapInPandas(deal(most), "id bigint, vector array<double>, cells array<int>")
        return dealt.select("id", "vector", F.explode("cells").alias("cell"))

    t, q = by_cell(held.select("id", "vector"), 1).checkpoint(), by_cell(queries.select(F.col("qid").alias("id"), "vector"), probes)
    blocks = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / MAX_BLOCK_ROWS).cast("int").alias(name))  # one row per cell
    sizes = F.broadcast(blocks(t, "nt").join(blocks(q, "nq"), "cell"))
    part = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    tagged = (q.join(sizes, "cell").select("id", "vector", F.lit(0).alias("side"), "cell", part("nq").alias("qb"), every("nt").alias("tb"))
              .unionByName(t.join(sizes, "cell").select("id", "vector", F.lit(1).alias("side"), "cell", every("nq").alias("qb"), part("nt").alias("tb"))))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _chunked_row_top(*(pdf[pdf["side"] == side].sort_values("id") for side in (0, 1)), n, False)

    local = tagged.groupBy("cell", "qb", "tb").applyInPandas(run, NEIGHBOR_SCHEMA)
    zeros = [r[0] for r in targets.where(~(norm(F.col("vector")) > 0)).select("id").orderBy("id").limit(n).collect()]
    if zeros:  # these score 0.0 with every query
        ids = F.explode(F.array(*map(F.lit, zeros)).cast("array<bigint>"))
        local = local.union(queries.select("qid", ids.alias("id"), F.lit(0.0).alias("score")))
    found = _rank_neighbors(local, n).select(F.col("id").alias("qid"), "rank", F.col("neighbor_id").alias("id"), "score").checkpoint()
    full = found.groupBy("qid").count().where(F.col("count") >= min(n, targets.count()))
    again = search(queries.join(full, "qid", "left_anti"), targets, n)
    return found.join(full, "qid", "left_semi").unionByName(again)


def all_pairs(vecs: DataFrame, id_col: str = "id", both_orders: bool = True, diagonal: bool = True,
              block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every pair's cosine as (id_a, id_b, score) — for outputs that are the full matrix."""
    tagged, _ = self_tasks(vecs, id_col, block_rows)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ta, tb, a, b = split_task(pdf)
        s = _scores(a, b)
        ia = a["id"].to_numpy()[:, None].repeat(len(b), axis=1)
        ib = b["id"].to_numpy()[None, :].repeat(len(a), axis=0)
        if ta == tb:
            keep = ia <= ib if diagonal else ia < ib
        else:
            keep = ia != ib
        lo, hi, sc = np.minimum(ia, ib)[keep], np.maximum(ia, ib)[keep], s[keep]
        # A nonzero vector's cosine with itself is exactly 1.0.
        sc = np.where((lo == hi) & (sc != 0), 1.0, sc)
        frames = [_pair_frame(lo, hi, sc)]
        if both_orders:
            off = lo != hi
            frames.append(_pair_frame(hi[off], lo[off], sc[off]))
        return pd.concat(frames, ignore_index=True)

    return tagged.groupBy("ta", "tb").applyInPandas(run, PAIR_SCHEMA)


def group_top_pairs(vecs: DataFrame, n: int, id_col: str = "id", group_col: str = "grp",
                    block_rows: int = DEFAULT_BLOCK_ROWS, decimals: int = RANK_DECIMALS,
                    apart_col: str | None = None) -> DataFrame:
    """Per pair of distinct groups (group_a < group_b), the n most similar cross pairs.

    Scores are rounded to ``decimals`` before they are ranked. Rows with equal values in ``apart_col`` form no pair.
    Returns (group_a, group_b, rank, id_a, id_b, score) with id_a from group_a.
    Blocks never mix groups; a row meets only blocks of other groups.
    """
    sizes = vecs.groupBy(group_col).agg(F.count(F.lit(1)).alias("n")).orderBy(group_col).collect()
    info, offset = [], 0
    block_rows = block_rows or choose_strip_rows(sum(r["n"] for r in sizes))
    for r in sizes:
        nb = _block_count(r["n"], block_rows)
        info.append((r[group_col], offset, nb))
        offset += nb
    total = offset
    spark = vecs.sparkSession
    ginfo = small_table(spark, info, f"{group_col} string, off int, nb int")
    base = vecs.select(F.col(id_col).alias("id"), "vector", F.col(group_col).alias("grp"),
                       (F.col(apart_col) if apart_col else F.lit(None)).cast("bigint").alias("apart")).join(
        F.broadcast(ginfo.withColumnRenamed(group_col, "grp")), "grp")
    base = base.withColumn("blk", (F.col("off") + F.pmod(F.xxhash64("id"), F.col("nb"))).cast("int"))
    tagged = base.withColumn("p", F.explode(F.sequence(F.lit(0), F.lit(total - 1))))
    tagged = tagged.where((F.col("p") < F.col("off")) | (F.col("p") >= F.col("off") + F.col("nb")))
    tagged = tagged.select("id", "vector", "grp", "apart", "blk", F.least("blk", "p").alias("ta"),
                           F.greatest("blk", "p").alias("tb"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ta, tb = int(pdf["ta"].iloc[0]), int(pdf["tb"].iloc[0])
        a = pdf[pdf["blk"] == ta].sort_values("id")
        b = pdf[pdf["blk"] == tb].sort_values("id")
        ua, ub = unit_rows(list(a["vector"])), unit_rows(list(b["vector"]))
        ids_a, ids_b = a["id"].to_numpy(), b["id"].to_numpy()
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        step = rows_at_once(len(b))
        for start in range(0, len(a), step):
            own = ids_a[start:start + step]
            sc = np.zeros((len(own), len(ids_b))) if ua.size == 0 or ub.size == 0 else np.clip(ua[start:start + step] @ ub.T, -1, 1)
            use = _may_rank(best[2], n, False, decimals)
            mask = np.ones(sc.shape, bool) if use is None else use(sc)
            if apart_col:
                mask &= np.not_equal.outer(a["apart"].to_numpy()[start:start + step], b["apart"].to_numpy())
            row, column = np.nonzero(mask)
            if len(row):
                merged = (np.concatenate(x) for x in zip(best, (own[row], ids_b[column], sc[row, column])))
                best = _select_top(*merged, n, False, decimals)
        out = _pair_frame(*best)
        out.insert(0, "group_b", b["grp"].iloc[0] if len(b) else None)
        out.insert(0, "group_a", a["grp"].iloc[0] if len(a) else None)
        return out

    local = tagged.groupBy("ta", "tb").applyInPandas(
        run, "group_a string, group_b string, id_a bigint, id_b bigint, score double")
    w = Window.partitionBy("group_a", "group_b").orderBy(
        rank_key(F.col("score"), decimals).desc(), F.col("id_a").asc(), F.col("id_b").asc())
    ranked = local.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("group_a", "group_b", "rank", "id_a", "id_b", "score")


HIST_SCHEMA = "window int, bucket bigint, n bigint, lo double, hi double"


def _pair_histograms(vecs: DataFrame, id_col: str, windows: list[tuple[float, float]], bins: int,
                     block_rows: int | None) -> dict[int, list]:
    """Per score window [lo, hi]: counts, min and max of pair scores (id_a < id_b) in ``bins`` buckets.

    All windows are filled in one pass over the pairs; only the histograms
    (at most ``bins`` rows per window) reach the driver.
    """
    tagged, _ = self_tasks(vecs, id_col, block_rows)
    spec = [(float(lo), float(hi), (hi - lo) / bins) for lo, hi in windows]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(spec), bins), np.int64)
        mins, maxs = np.full((len(spec), bins), np.inf), np.full((len(spec), bins), -np.inf)
        for _, _, sc in _pair_chunks(pdf):
            for w, (lo, hi, width) in enumerate(spec):
                x = sc[(sc >= lo) & (sc <= hi)]
                if x.size == 0:
                    continue
                b = np.minimum(((x - lo) / width).astype(np.int64), bins - 1) if width > 0 else np.zeros(x.size, np.int64)
                counts[w] += np.bincount(b, minlength=bins)
                np.minimum.at(mins[w], b, x)
                np.maximum.at(maxs[w], b, x)
        ws, bs = np.nonzero(counts)
        return pd.DataFrame({"window": ws.astype(np.int32), "bucket": bs.astype(np.int64), "n": counts[ws, bs],
                             "lo": mins[ws, bs], "hi": maxs[ws, bs]})

    local = tagged.groupBy("ta", "tb").applyInPandas(run, HIST_SCHEMA)
    rows = (local.groupBy("window", "bucket")
            .agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
            .orderBy("window", "bucket").collect())
    out: dict[int, list] = {w: [] for w in range(len(spec))}
    for r in rows:
        out[r["window"]].append(r)
    return out


def pair_count(vecs: DataFrame) -> int:
    n = vecs.count()
    return n * (n - 1) // 2


def pair_quantiles(vecs: DataFrame, ps: list[float], id_col: str = "id", exact: bool = False,
                   tolerance: float = 0.001, bins: int = 4096,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> list[tuple[float, float]]:
    """Scores at 1-based ascending positions ``max(1, ceil(p * P))`` of all P pair cosines.

    Histograms over the pair scores are refined around each target position
    until the target bucket is resolved: exactly (a bucket holding one value)
    or, when ``exact`` is False, to a bucket edge within ``tolerance * P``
    positions.  Every pass narrows a window ``bins`` times, so a few resolve any
    double.  Only histograms (``bins`` rows) reach the driver.
    """
    total = pair_count(vecs)
    if total == 0:
        return [(p, 0.0) for p in ps]
    targets = {p: max(1, math.ceil(p * total - 1e-9)) for p in ps}
    slack = tolerance * total if not exact else 0.0
    results: dict[float, float] = {}
    # Each pending target: (p, position within window, lo, hi)
    pending = [(p, targets[p], -1.0, 1.0) for p in ps]
    while pending:
        nxt = []
        windows = sorted({(lo, hi) for _, _, lo, hi in pending})
        hists = _pair_histograms(vecs, id_col, windows, bins, block_rows)
        for w, (lo, hi) in enumerate(windows):
            hist = hists[w]
            cum = 0
            rows = []
            for r in hist:
                rows.append((cum + 1, cum + r["n"], r["lo"], r["hi"]))
                cum += r["n"]
            for p, t, plo, phi in [x for x in pending if (x[2], x[3]) == (lo, hi)]:
                for start, end, blo, bhi in rows:
                    if start <= t <= end:
                        if blo == bhi:
                            results[p] = blo
                        elif t - start <= slack:
                            results[p] = blo
                        elif end - t <= slack:
                            results[p] = bhi
                        else:
                            nxt.append((p, t - start + 1, blo, bhi))
                        break
        pending = nxt
    out, running = [], -math.inf
    for p in ps:
        running = max(running, results[p])
        out.append((p, running))
    return out


def sampled_quantiles(vecs: DataFrame, ps: list[float], pairs: int = SAMPLED_PAIRS, id_col: str = "id",
                      seed: int = 3) -> list[tuple[float, float]]:
    """Percentiles of all pair cosines from about ``pairs`` random pairs; ``id_col`` must number the rows from 0.

    Every row draws the numbers of its partners by a hash, so pairs are formed by an equi-join. One shift for all rows would
    not do: neighbouring rows are alike. Eight million pairs put a percentile within 0.001 of its place with near
    certainty, whatever the number of rows.
    """
    n = vecs.count()
    draws = F.explode(F.sequence(F.lit(1), F.lit(-(-pairs // n))))
    a = vecs.select(F.col(id_col).alias("id"), draws.alias("draw"), F.col("vector").alias("a"))
    shift = F.pmod(F.xxhash64("id", "draw", F.lit(seed)), F.lit(n - 1)) + 1
    a = a.select(((F.col("id") + shift) % n).alias("other"), "a")

    def score(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"score": np.clip(np.einsum("ij,ij->i", unit_rows(pdf["a"].to_list()), unit_rows(pdf["b"].to_list())), -1.0, 1.0)})

    scored = a.join(vecs.select(F.col(id_col).alias("other"), F.col("vector").alias("b")), "other").select("a", "b").mapInPandas(score, "score double")
    return list(zip(ps, scored.agg(F.percentile_approx("score", ps, 100_000)).first()[0]))


def pairs_in_range(vecs: DataFrame, lo: float, hi: float, id_col: str = "id",
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """All pairs (id_a < id_b) whose cosine lies in [lo, hi]."""
    tagged, _ = self_tasks(vecs, id_col, block_rows)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        a, b, sc = _upper_pairs(pdf)
        keep = (sc >= lo) & (sc <= hi)
        return _pair_frame(a[keep], b[keep], sc[keep])

    return tagged.groupBy("ta", "tb").applyInPandas(run, PAIR_SCHEMA)


def _grouped_self_tasks(vecs: DataFrame, block_rows: int | None) -> DataFrame:
    """Like the plain block tasks, but blocks never mix rows of different ``grp`` values.

    Most groups fit one block, so that their rows are not copied again.
    """
    from conceptspace.session import broadcast_if_small
    block_rows = block_rows or MAX_BUCKET_ROWS
    sizes = vecs.groupBy("grp").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select("grp", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("int").alias("nb"))
    j = vecs.join(broadcast_if_small(sizes), "grp")
    j = j.withColumn("blk", F.pmod(F.xxhash64("id"), F.col("nb")).cast("int"))
    j = j.withColumn("p", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)))
    return j.select("id", "vector", "grp", "blk", F.least("blk", "p").alias("ta"), F.greatest("blk", "p").alias("tb"))


def _buckets(mat: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """Bucket number of every row in every table; one table's planes don't depend on how many there are."""
    out = np.zeros((len(mat), tables), np.int64)
    for t in range(tables if bits else 0):
        planes = np.random.default_rng((seed, t)).standard_normal((mat.shape[1], bits))
        out[:, t] = ((mat @ planes) > 0) @ (1 << np.arange(bits))
    return out


def lsh_signatures(vecs: DataFrame, tables: int, bits: int, seed: int = 17) -> DataFrame:
    """Random-hyperplane signatures: (id, vector, grp) with one row per hash table.

    ``grp`` packs the table number and the signature bits; rows whose
    vectors point the same way tend to share a ``grp``.  Zero vectors are
    dropped (their cosine with everything is 0.0).
    """
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            mat = np.vstack(pdf["vector"].to_list())
            kept = np.flatnonzero(np.linalg.norm(mat, axis=1) > 0)
            ids, vectors = pdf["id"].to_numpy()[kept], [pdf["vector"].iloc[i] for i in kept]
            for t, signature in enumerate(_buckets(mat[kept], tables, bits, seed).T):
                yield pd.DataFrame({"id": ids, "vector": vectors, "grp": [f"{t}:{s}" for s in signature]})

    return vecs.select("id", "vector").mapInPandas(run, "id bigint, vector array<double>, grp string")


def _lsh_bits(n: int, block_rows: int | None) -> int:
    block_rows = block_rows or MIN_BLOCK_ROWS
    return max(0, math.ceil(math.log2(max(1, n) / block_rows))) if n > block_rows else 0


def choose_tables(a: np.ndarray, b: np.ndarray, bits: int, recall: float, seed: int = 17, most: int = 64) -> tuple[int, int]:
    """(tables, bits): the fewest tables in which a share ``recall`` of the neighbours a[i], b[i] meet.

    If ``most`` tables are too few, buckets get larger by one bit less; without bits all rows meet.
    """
    while bits and len(a):
        met = np.logical_or.accumulate(_buckets(a, most, bits, seed) == _buckets(b, most, bits, seed), axis=1).mean(0)
        if met[-1] >= recall:
            return int(np.argmax(met >= recall)) + 1, bits
        bits -= 1
    return 1, 0


def _lsh_plan(vecs: DataFrame, n: int, bits: int | None, recall: float, block_rows: int | None,
              sample: int = 300) -> tuple[int, int]:
    """Tables and bits for a wanted recall, from the exact neighbours of a few rows.

    The sample only sets how many tables there are; every row is hashed.
    """
    from conceptspace.session import checkpoint_root
    checkpoint_root(vecs.sparkSession)
    bits = _lsh_bits(vecs.count(), block_rows) if bits is None else bits
    if not bits:
        return 1, 0
    some = vecs.select("id", "vector").orderBy(F.xxhash64("id")).limit(sample)
    pairs = search(some, vecs, n + 1, query_col="id").where("qid != id and score > 0").select("qid", "id")
    ends = (pairs.join(F.broadcast(some.select(F.col("id").alias("qid"), F.col("vector").alias("a"))), "qid"))
    ends = vecs.select("id", F.col("vector").alias("b")).join(F.broadcast(ends), "id").toPandas()
    if ends.empty:
        return 1, 0
    return choose_tables(np.vstack(ends["a"].to_list()), np.vstack(ends["b"].to_list()), bits, recall)


def approx_top_pairs(vecs: DataFrame, n: int, recall: float = 0.95, bits: int | None = None,
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Approximate most similar pairs: exact scores on pairs that share an LSH bucket.

    If the buckets hold fewer than n pairs, all pairs are compared.
    """
    tables, bits = _lsh_plan(vecs, 10, bits, recall, block_rows)
    tagged = _grouped_self_tasks(lsh_signatures(vecs, tables, bits), block_rows)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _chunked_top(pdf, n, False)

    local = tagged.groupBy("grp", "ta", "tb").applyInPandas(run, PAIR_SCHEMA).dropDuplicates(["id_a", "id_b"])
    order = [rank_key(F.col("score")).desc(), F.col("id_a").asc(), F.col("id_b").asc()]
    top = local.orderBy(*order).limit(n).checkpoint()
    if top.count() < n:
        return top_pairs(vecs, n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id_a", "id_b", "score")


def approx_neighbors(vecs: DataFrame, n: int, recall: float = 0.95, bits: int | None = None,
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Approximate neighbour lists from LSH buckets; zero vectors get the n smallest other ids at 0.0.

    Rows that meet fewer than n others in their buckets are compared with all rows.
    """
    from conceptspace.functions.vectors import norm
    tables, bits = _lsh_plan(vecs, n, bits, recall, block_rows)
    tagged = _grouped_self_tasks(lsh_signatures(vecs, tables, bits), block_rows)

    local = tagged.groupBy("grp", "ta", "tb").applyInPandas(lambda pdf: _task_neighbors(pdf, n), NEIGHBOR_SCHEMA).dropDuplicates(["id", "neighbor_id"])
    found = _rank_neighbors(local, n).drop("rank").checkpoint()
    full = found.groupBy("id").count().where(F.col("count") >= n)
    is_zero = ~(norm(F.col("vector")) > 0)
    short = vecs.where(~is_zero).select("id", "vector").join(full, "id", "left_anti")
    again = search(short, vecs, n + 1, query_col="id").where("qid != id").select(F.col("qid").alias("id"), F.col("id").alias("neighbor_id"), "score")
    # A zero vector scores 0.0 with everything, so its neighbours are the n smallest other ids:
    # the n + 1 smallest ids (a bounded list) cover every such row without a join.
    first_ids = [r[0] for r in vecs.select("id").orderBy("id").limit(n + 1).collect()]
    candidates = F.array(*[F.lit(int(i)) for i in first_ids]).cast("array<bigint>")
    zero_nb = (vecs.where(is_zero)
               .select("id", F.explode(F.slice(F.filter(candidates, lambda x: x != F.col("id")), 1, n))
                       .alias("neighbor_id"))
               .select("id", "neighbor_id", F.lit(0.0).alias("score")))
    return _rank_neighbors(found.join(full, "id", "left_semi").unionByName(again).unionByName(zero_nb), n)


def all_pairs_checked(vecs: DataFrame, id_col: str = "id", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every unordered pair (id_a < id_b) of a vector table with input checks.

    Score is null when either vector is null, holds a null or NaN, or the two
    lengths differ; 0.0 when either vector is all zeros. Tasks pass their pairs on
    a few rows at a time, so blocks can be large and each row is copied to few of them.
    """
    unusable = F.col("vector").isNull() | F.exists("vector", lambda x: x.isNull() | F.isnan(x))
    checked = vecs.withColumn("length", F.when(unusable, -1).otherwise(F.size("vector")))
    tagged, _ = self_tasks(checked, id_col, block_rows or choose_strip_rows(vecs.count(), JOINED_STRIPS), also=("length",))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        ta, tb = rows["ta"][0].as_py(), rows["tb"][0].as_py()
        ids_a, units_a = _units_by_length(rows, ta)
        ids_b, units_b = (ids_a, units_a) if ta == tb else _units_by_length(rows, tb)
        step = rows_at_once(len(ids_b))
        for start in range(0, len(ids_a), step):
            own = ids_a[start:start + step]
            scores = np.full((len(own), len(ids_b)), np.nan)
            for length in units_a.keys() & units_b.keys():
                (at_a, unit_a), (at_b, unit_b) = units_a[length], units_b[length]
                some = slice(*np.searchsorted(at_a, [start, start + step]))
                scores[np.ix_(at_a[some] - start, at_b)] = np.clip(unit_a[some] @ unit_b.T, -1.0, 1.0)
            row, column = np.nonzero(own[:, None] < ids_b if ta == tb else own[:, None] != ids_b)
            x, y = own[row], ids_b[column]
            yield pa.record_batch([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y)), pa.array(scores[row, column], from_pandas=True)],
                                  ["id_a", "id_b", "score"])

    return tagged.groupBy("ta", "tb").applyInArrow(run, PAIR_SCHEMA)


def _units_by_length(rows: pa.Table, block: int) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The ids of a block in ascending order and, per vector length, the places and unit vectors of the rows that have it."""
    own = rows.filter(pc.equal(rows["blk"], block)).sort_by("id")
    lengths, units = own["length"].to_numpy(), {}
    for length in np.unique(lengths[lengths >= 0]).tolist():
        at = np.flatnonzero(lengths == length)
        numbers = own["vector"].take(pa.array(at)).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        units[length] = at, unit_rows(numbers.astype(np.float64).reshape(len(at), length)).reshape(len(at), length)
    return own["id"].to_numpy(), units
