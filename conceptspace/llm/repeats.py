"""Remove passages that repeat across documents, found by a suffix order of the collection.

Two strings of ``match`` bytes are equal if they share a prefix of that length in
the sorted list of all suffixes. Suffixes are sorted by doubling: once they are in order by some number
of symbols, two such ranks give their order by twice as many. Whole documents would take many rounds and
much memory, so they are cut first:

1. Every window of ``match`` bytes is named by the least hash of the short grams in
   it. Equal windows have equal names, and neighbours mostly share theirs.
2. Names found in one document only can't repeat. They are sorted out by name.
3. The stretches of windows that are left, all shorter than a line, go to the task of
   their name. It builds the suffix order of its collection and reads off who had each window first.

Whatever a task already knows of its own documents it settles itself, so a passage with very
many copies sends one of them per task. The stretches at the ends of such a passage share a name
but hold bytes that differ from document to document. So stretches of very common names are sent window
by window, dealt by a hash of the window's own bytes.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conceptspace.llm.common import byte_texts, numbered_columns, prepare

GRAM = 20               # bytes of a gram that may name a window
SHARE = 4 << 20         # bytes of text for each part and each bucket
AT_ONCE = 1 << 16       # bytes of text looked at together
NAMES_AT_ONCE = 1 << 21  # names that a task gathers before it passes them on
COMMON = 1 << 15        # documents with a name from which its stretches would fill a bucket
COUNTED = 1 << 10       # one document of so many is counted to find such names
ORDERED = 1 << 16       # bytes of strings that are put into one suffix order
FACTORS = np.random.default_rng(11).integers(1 << 62, size=(8,), dtype=np.uint64) | np.uint64(1)
BYTE_CODES = np.random.default_rng(12).integers(1 << 62, size=(256,), dtype=np.uint64)


def _doubled(x: np.ndarray, length: int, combine) -> np.ndarray:
    """Combine every ``length`` neighbours of x by doubling; ``combine(a, b, step)`` joins two stretches."""
    done, out, step, width = 0, None, 0, 1
    while True:
        if length & width:
            part = x[done:]
            out = part if out is None else combine(out[:len(part)], part[:len(out)], step)
            done += width
        if 2 * width > length:
            return out
        x, width, step = combine(x[:-width], x[width:], step), 2 * width, step + 1


def _joined(texts: list[bytes], match: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, text, offset, length) of short texts side by side and of long ones in overlapping parts."""
    held, size = [], 0
    for i, t in enumerate(texts):
        for at in range(0, len(t) - match + 1, AT_ONCE):
            held.append((t[at:at + AT_ONCE + match - 1], i, at))
            size += len(held[-1][0])
            if size >= AT_ONCE:
                yield b"".join(h[0] for h in held), *(np.array(x) for x in ([h[1] for h in held], [h[2] for h in held], [len(h[0]) for h in held]))
                held, size = [], 0
    if held:
        yield b"".join(h[0] for h in held), *(np.array(x) for x in ([h[1] for h in held], [h[2] for h in held], [len(h[0]) for h in held]))


def stretches(texts: list[bytes], match: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, name, first window, windows) of runs of neighbouring windows that share a name.

    A run has at most as many windows as there are grams in one.
    """
    found = [[np.zeros(0, k)] for k in (np.int64, np.uint64, np.int64, np.int64)]
    grams = match - GRAM + 1
    half = 1 << (grams.bit_length() - 1)
    for data, text, offset, length in _joined(texts, match):
        h = _doubled(BYTE_CODES[np.frombuffer(data, np.uint8)], GRAM, lambda a, b, s: a * FACTORS[s] + b)
        h ^= h >> np.uint64(29)
        h *= FACTORS[7]
        h ^= h >> np.uint64(32)
        least = _doubled(h, half, lambda a, b, s: np.minimum(a, b))
        least = np.minimum(least[:len(h) - grams + 1], least[grams - half:])
        ends = np.cumsum(length)
        edge = np.append(True, least[1:] != least[:-1])
        edge[ends[:-1]] = True                # a text begins
        edge[(ends - match + 1)[:-1]] = True  # windows that reach into the next text
        first = np.flatnonzero(edge)
        n = np.diff(first, append=len(least))
        own = np.searchsorted(ends, first, "right")
        inside = first <= ends[own] - match
        first, n, own = first[inside], n[inside], own[inside]
        if n.max() > grams:
            parts = -(-n // grams)
            k = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            first, n, own = np.repeat(first, parts) + k * grams, np.minimum(np.repeat(n, parts) - k * grams, grams), np.repeat(own, parts)
        for column, value in zip(found, (text[own], least[first], first - (ends - length)[own] + offset[own], n)):
            column.append(value)
    return tuple(np.concatenate(c) for c in found)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress arrays of equal length into one value."""
    return zstandard.compress(b"".join(a.tobytes() for a in arrays), 1)


def unpack_arrays(blobs: list[bytes], *kinds: str) -> list[np.ndarray]:
    """The arrays of several packed values, joined."""
    width, columns = sum(np.dtype(k).itemsize for k in kinds), [[np.zeros(0, k)] for k in kinds]
    for blob in blobs:
        raw = zstandard.decompress(blob)
        n, at = len(raw) // width, 0
        for column, kind in zip(columns, kinds):
            column.append(np.frombuffer(raw, kind, n, at))
            at += n * np.dtype(kind).itemsize
    return [np.concatenate(c) for c in columns]


def split_by(keys: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple]:
    """(key, arrays of its rows) for each key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    edges = np.concatenate([np.flatnonzero(np.diff(keys, prepend=-1)), [len(keys)]])
    arrays = [a[order] for a in arrays]
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(keys[a]), *[x[a:b] for x in arrays]


def pair_order(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Places of two lists of numbers sorted by the first, then the second, then the place.

    A number and a place must fit into 64 bits together: sorting plain numbers is many times faster than sorting places.
    """
    bits = np.uint64(len(first).bit_length())
    place, low = np.arange(len(first), dtype=np.uint64), (np.uint64(1) << bits) - np.uint64(1)
    order = (np.sort(second.astype(np.uint64) << bits | place) & low).astype(np.int64)
    return order[(np.sort(first[order].astype(np.uint64) << bits | place) & low).astype(np.int64)]


def suffix_order(strings: list[bytes], folder: Path) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform and common prefixes of all suffixes of some short strings.

    Symbols are bytes plus 1, 0 stands before a string's start (valid UTF-8 has no byte 255). The first
    ``len(strings)`` suffixes are the empty ones, in the order of the strings. Suffixes are sorted by a few symbols first,
    then by twice as many each time. ``folder`` keeps their ranks at each of these depths until the common prefixes are read.
    """
    lengths = np.array([len(s) for s in strings])
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)  # each string ends with a 0
    end = np.repeat(np.cumsum(lengths + 1) - 1, lengths + 1).astype(np.int32)
    place = np.arange(len(text), dtype=np.int32)
    width = (64 - len(text).bit_length()) // 8  # symbols sorted as one number
    word = np.zeros(len(text), np.uint64)
    for k in range(width):
        word = word << np.uint64(8) | text[np.minimum(place + k, end)]
    first, depth, depths = word, width, []
    while True:
        second = first[np.minimum(place + depth, end)]
        order = pair_order(first, second)
        depth *= 2
        if depth >= lengths.max():
            break
        a, b = first[order], second[order]
        rank = np.zeros(len(text), np.int32)
        rank[order[1:]] = np.cumsum((a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        rank.tofile(folder / str(depth))
        depths.append(depth)
        first = rank
    order = order.astype(np.int32)
    stop = end[order]
    low, high = order[:-1].copy(), order[1:].copy()
    for depth in reversed(depths):
        rank = np.fromfile(folder / str(depth), np.int32)
        for _ in range(2 if depth == depths[-1] else 1):
            same = np.int32(depth) * (rank[low] == rank[high])
            low, high = np.minimum(low + same, stop[:-1]), np.minimum(high + same, stop[1:])
    for _ in range(2):
        other = word[low] ^ word[high]
        same = sum((other >> np.uint64(8 * k) == 0).astype(np.int32) for k in range(width))
        low, high = np.minimum(low + same, stop[:-1]), np.minimum(high + same, stop[1:])
    common = np.append(0, np.minimum(low - order[:-1], high - order[1:]))
    return text[order - 1], common.astype(np.uint8)


def first_owners(strings: list[bytes], owners: np.ndarray, match: int) -> np.ndarray:
    """For every window of ``match`` bytes, string by string, the smallest owner of a string that holds it.

    The windows of a string must share a name. Equal windows do, so strings are ordered in groups of names, small enough
    for a processor's cache.
    """
    lengths = np.array([len(s) for s in strings])
    windows = lengths - match + 1
    begin = np.cumsum(windows) - windows
    out = np.zeros(windows.sum(), np.int64)
    which, name, _, _ = stretches(strings, match)
    groups = np.uint64(-(-int(lengths.sum()) // ORDERED))
    mixed = (name * FACTORS[0]) >> np.uint64(32)
    with tempfile.TemporaryDirectory() as folder:
        for _, own in split_by((mixed % groups).astype(np.int64), which):
            transform, common = suffix_order([strings[i] for i in own], Path(folder))
            step = np.empty(len(transform), np.int64)  # from a suffix to the one with its symbol in front
            order = np.argsort(transform, kind="stable")
            step[order] = np.arange(len(order)) - np.count_nonzero(transform == 0) + len(own)
            alike = np.cumsum(common < match)
            first = np.full(alike[-1] + 1, np.iinfo(np.int64).max)
            live, rank, seen = own, np.arange(len(own)), []
            for size in range(1, int(lengths[own].max()) + 1):
                more = lengths[live] >= size
                live, rank = live[more], step[rank[more]]
                if size >= match:
                    seen.append((begin[live] + lengths[live] - size, alike[rank], owners[live]))
            at, group, owner = (np.concatenate(x) for x in zip(*seen))
            np.minimum.at(first, group, owner)
            out[at] = first[group]
    return out


def common_names(keyed: DataFrame, text: str, match: int) -> np.ndarray:
    """Names that about ``COMMON`` documents or more have, counted in a part of the documents.

    The choice decides only where stretches are compared, not what is found.
    """
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, name, _, _ = stretches(byte_texts(batch.column(0)), match)
            order = np.lexsort((name, number))
            number, name = number[order], name[order]
            once = np.append(True, (number[1:] != number[:-1]) | (name[1:] != name[:-1]))[:len(name)]
            yield pa.RecordBatch.from_arrays([pa.array(name[once].view(np.int64))], ["name"])

    some = keyed.where(F.pmod(F.shiftrightunsigned("_key", 32), F.lit(COUNTED)) == 0).select(F.col(f"`{text}`"))
    counts = some.mapInArrow(names, "name long").groupBy("name").count().where(F.col("count") >= max(1, COMMON // COUNTED))
    return counts.select("name").toPandas()["name"].to_numpy(np.int64).view(np.uint64)


def _rows(rows: list[tuple], **kinds: pa.DataType) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in kinds]
    return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns)})


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", match: int = 50) -> DataFrame:
    """``docs`` with ``kept`` (binary) and ``removed`` (array of [from, to) byte ranges, ascending).

    Each byte goes that lies in a string of ``match`` bytes which also starts in a document with a smaller
    doc_id; texts are compared as UTF-8 bytes and as they came in. Null texts are empty. A null doc_id
    counts as larger than all others. Rows that share a doc_id don't remove from each other. Columns named
    kept or removed are replaced; all others stay.
    """
    spark = docs.sparkSession
    prepare(spark)
    columns = [c for c in docs.columns if c not in ("kept", "removed")]
    doc_id, text = f"c{columns.index(doc_id)}", f"c{columns.index(text)}"
    docs = numbered_columns(docs.select(*[F.col(f"`{c}`") for c in columns]))
    names_after, columns = [*columns, "kept", "removed"], docs.columns
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    parts = buckets = max(1, -(-size // SHARE))
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    owner = F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(2**63 - 1))
    keyed = docs.select(*[F.col(f"`{c}`") for c in columns], owner.alias("_owner"), F.xxhash64(owner, body).alias("_key"))
    low = F.col("_key").bitwiseAND(F.lit(0xFFFFFFFF))
    keyed = keyed.withColumn("_part", (low % parts).cast("int"))
    common = common_names(keyed, text, match) if size > COMMON * match else np.zeros(0, np.uint64)

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each name once per task, with one document that has it; 'known' if several do, who then have their answer."""
        held, n = [], 0

        def passed_on() -> pa.RecordBatch:
            name, key = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(name, kind="stable")
            name, key = name[order], key[order]
            first = np.flatnonzero(np.diff(name, prepend=~name[:1]))
            count = np.diff(first, append=len(name))
            known = key[first] != key[first + count - 1]
            short = (name >> np.uint64(32)).astype(np.uint32)
            rows = [(b, k, pack_arrays(h, o)) for flag in (False, True)
                    for b, h, o in split_by((name[first] % np.uint64(buckets)).astype(np.int64)[known == flag],
                                            short[first][known == flag], key[first][known == flag]) for k in (int(flag),)]
            told = np.repeat(known, count)
            rows += [(p % buckets, 2, pack_arrays(h, o)) for p, h, o in split_by(key[told].astype(np.int64) % parts, short[told], key[told])]
            return _rows(rows, bucket=pa.int32(), kind=pa.int32(), found=pa.binary()).combine_chunks().to_batches()[0]

        for batch in batches:
            number, name, _, _ = stretches(byte_texts(batch.column(text)), match)
            if len(name):
                held.append((name, (batch.column("_key").to_numpy() & 0xFFFFFFFF).astype(np.uint32)[number]))
                n += len(name)
            if n >= NAMES_AT_ONCE:
                yield passed_on()
                held, n = [], 0
        if held:
            yield passed_on()

    def repeated(table: pa.Table) -> pa.Table:
        """The names of a bucket that several documents have, sent to the parts of those documents."""
        kind, blobs = table.column("kind").to_numpy(), table.column("found").to_pylist()
        of = lambda k: unpack_arrays([b for b, x in zip(blobs, kind) if x == k], "u4", "u4")
        (new, new_key), (known, known_key), (told, told_key) = of(0), of(1), of(2)
        name, key = np.concatenate([new, known]), np.concatenate([new_key, known_key])
        asks = np.arange(len(name)) < len(new)
        order = np.argsort(name, kind="stable")
        name, key, asks = name[order], key[order], asks[order]
        same = name[1:] == name[:-1]
        yes = asks & (np.append(same, False) | np.append(False, same)[:len(name)])
        name, key = np.concatenate([name[yes], told]), np.concatenate([key[yes], told_key])
        return _rows([(p, pack_arrays(h, o)) for p, h, o in split_by(key.astype(np.int64) % parts, name, key)],
                     _part=pa.int32(), found=pa.binary())

    def candidates(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Stretches that may repeat, to the bucket of their name; those seen in a smaller document of this part are settled."""
        name, key = unpack_arrays(answers.column("found").to_pylist(), "u4", "u4")
        wanted = {k: h for k, h in split_by(key.astype(np.int64), name)}
        documents = sorted(zip(texts.column("_owner").to_pylist(), texts.column("_key").to_pylist(), byte_texts(texts.column(text).combine_chunks())))
        seen: dict[bytes, int] = {}
        sent: list[list] = [[] for _ in range(5)]
        settled: list[tuple] = []
        documents = [d for d in documents if (d[1] & 0xFFFFFFFF) in wanted]
        which, name, first, count = stretches([d[2] for d in documents], match)
        starts = np.searchsorted(which, np.arange(len(documents) + 1))
        short, bucket = (name >> np.uint64(32)).astype(np.uint32), (name % np.uint64(buckets)).astype(np.int64)
        single = np.isin(name, common)

        def send(b: int, string: bytes, own: int, own_key: int, at: int) -> None:
            for column, value in zip(sent, (b, string, own, own_key, at)):
                column.append(value)

        for (own, own_key, data), low, high in zip(documents, starts, starts[1:]):
            hit = low + np.flatnonzero(np.isin(short[low:high], wanted[own_key & 0xFFFFFFFF]))
            for b, a, n, windows in zip(bucket[hit].tolist(), first[hit].tolist(), count[hit].tolist(), single[hit].tolist()):
                string = data[a:a + n + match - 1]
                if seen.setdefault(string, own) < own:
                    settled.append((own_key, a, a + n + match - 1))
                elif not windows:
                    send(b, string, own, own_key, a)
                else:
                    for at in range(a, a + n):
                        window = data[at:at + match]
                        if seen.setdefault(window, own) == own:
                            send(buckets + zlib.crc32(window) % buckets, window, own, own_key, at)
                        elif settled and settled[-1][0] == own_key and settled[-1][1] <= at <= settled[-1][2]:
                            settled[-1] = (own_key, settled[-1][1], max(settled[-1][2], at + match))
                        else:
                            settled.append((own_key, at, at + match))
        rows = []
        if sent[0]:
            numbers = np.arange(len(sent[0]))
            own, keys, at = (np.array(x, np.int64) for x in sent[2:])
            for b, i in split_by(np.array(sent[0], np.int64), numbers):
                strings = [sent[1][k] for k in i]
                rows.append((b, pack_arrays(own[i], keys[i], at[i], np.array([len(s) for s in strings], np.int64)),
                             zstandard.compress(b"".join(strings), 1)))
        if settled:
            part = texts.column("_part")[0].as_py()
            rows.append((part % buckets, pack_arrays(*np.array(settled, np.int64).T), None))
        return _rows(rows, bucket=pa.int32(), found=pa.binary(), strings=pa.binary())

    def compare(table: pa.Table) -> pa.Table:
        """Byte ranges to remove, by the suffix order of the bucket's strings."""
        blobs, joined = table.column("found").to_pylist(), table.column("strings").to_pylist()
        key, low, high = unpack_arrays([b for b, s in zip(blobs, joined) if s is None], "i8", "i8", "i8")
        own, own_key, at, length = unpack_arrays([b for b, s in zip(blobs, joined) if s is not None], "i8", "i8", "i8", "i8")
        if len(own):
            data, ends = b"".join(zstandard.decompress(s) for s in joined if s is not None), np.cumsum(length)
            number: dict[bytes, int] = {}
            which = np.array([number.setdefault(data[e - n:e], len(number)) for e, n in zip(ends.tolist(), length.tolist())])
            smallest = np.full(len(number), np.iinfo(np.int64).max)
            np.minimum.at(smallest, which, own)
            # Different strings of one window each have nothing in common
            flat = first_owners(list(number), smallest, match) if length.max() > match else smallest
            begin = np.cumsum([0, *(len(s) - match + 1 for s in number)])
            n = length - match + 1
            row = np.repeat(np.arange(len(own)), n)
            window = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            gone = flat[begin[which[row]] + window] < own[row]
            edge = np.flatnonzero(gone & ~(np.append(False, gone[:-1]) & (window > 0)))
            stop = np.flatnonzero(gone & ~(np.append(gone[1:], False) & np.append(window[1:] > 0, False)))
            key = np.concatenate([key, own_key[row[edge]]])
            low = np.concatenate([low, at[row[edge]] + window[edge]])
            high = np.concatenate([high, at[row[stop]] + window[stop] + match])
        return _rows([(p, pack_arrays(k, a, b)) for p, k, a, b in split_by((key & 0xFFFFFFFF) % parts, key, low, high)],
                     _part=pa.int32(), ranges=pa.binary())

    def take_out(texts: pa.Table, found: pa.Table) -> pa.Table:
        """Each document without its ranges."""
        key, low, high = unpack_arrays(found.column("ranges").to_pylist(), "i8", "i8", "i8")
        ranges = {k: (a, b) for k, a, b in split_by_any(key, low, high)}
        kept, removed = [], []
        for own_key, data in zip(texts.column("_key").to_pylist(), byte_texts(texts.column(text).combine_chunks())):
            runs: list[list[int]] = []
            if own_key in ranges:
                for a, b in sorted(zip(*(x.tolist() for x in ranges[own_key]))):
                    if runs and a <= runs[-1][1]:
                        runs[-1][1] = max(b, runs[-1][1])
                    else:
                        runs.append([a, b])
            cuts = [0, *[x for run in runs for x in run], len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            removed.append(runs)
        out = texts.select(columns)
        return out.append_column("kept", pa.array(kept, pa.binary())).append_column("removed", pa.array(removed, pa.list_(pa.list_(pa.int64()))))

    found = keyed.select(text, "_key").mapInArrow(names, "bucket int, kind int, found binary")
    answers = found.groupBy("bucket").applyInArrow(repeated, "_part int, found binary")
    by_part = keyed.groupBy("_part")
    strings = by_part.cogroup(answers.groupBy("_part")).applyInArrow(candidates, "bucket int, found binary, strings binary")
    ranges = strings.groupBy("bucket").applyInArrow(compare, "_part int, ranges binary")
    schema = keyed.select(*[F.col(f"`{c}`") for c in columns], F.lit(b"").alias("kept"),
                          F.lit(None).cast("array<array<bigint>>").alias("removed")).schema
    return by_part.cogroup(ranges.groupBy("_part")).applyInArrow(take_out, schema).toDF(*names_after)


def split_by_any(keys: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple]:
    """``split_by`` for keys of any sign."""
    values, number = np.unique(keys, return_inverse=True)
    for i, *rest in split_by(number, *arrays):
        yield int(values[i]), *rest


def kept_text(kept: str = "kept") -> Column:
    """The remaining bytes as text. Parts of a character whose other bytes went go too."""
    def decode(values: pa.Array) -> pa.Array:
        return pa.array([v.decode("utf-8", "ignore") for v in values.to_pylist()], pa.string())
    return F.arrow_udf(decode, "string")(F.col(f"`{kept}`"))
