"""Which tokens of two tokenizers stand for the same text, counted over all documents.

Both token sequences of a text are cut where tokens of both end, and within such a group every token of one is
linked to every token of the other. An inverted index holds a compressed bitmap of documents for each linked
pair of ids: the 64-bit words that have a bit, with further planes for how often a document repeats the link.
Tasks merge the bitmaps of their documents by OR. Their bits are counted per pair over the whole
corpus, and the postings carry the counts back to the documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conceptspace.llm.common import prepare
from conceptspace.llm.packing import TokenBytes, byte_vocabulary
from conceptspace.llm.repeats import pack_arrays, unpack_arrays

UNIT = re.compile(r"(?<=\S) (?=\S)")   # both tokenizers begin a token at such a space
ODD_SPACE = re.compile(r" \s|\s |^ | $")
PLACE_BITS = 20          # of a document's place in its block; the rest of a key is the pair
BLOCK_CHARS = 12 << 20   # characters of the documents that share one set of bitmaps
CHARS_AT_ONCE = 2 << 20  # characters of the documents that are aligned together
KNOWN_UNITS = 400_000    # aligned words that a task remembers
JOINED_UNITS = 1000      # words that are encoded in one go
MANY_LINKS = 256         # of a group, from which repeated ids are counted first
MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def units(text: str) -> list[str]:
    """The words of a text, each without the space before it; white space that is not a single space stays inside."""
    return UNIT.split(text) if ODD_SPACE.search(text) else text.split(" ")


class Aligner(dict):
    """Numbers words as they are looked up; ``learn`` then aligns those that are new, all together.

    By number of the word, ``groups`` holds its groups as text, ``sizes`` its measures and ``valid`` whether both
    tokenizers give its text back. Its links are ``pairs`` and ``times`` from ``starts`` of it to ``starts`` of the next.
    """

    def __init__(self, byte_vocab: dict[bytes, int], piece_model: bytes):
        self.coder = TokenBytes(byte_vocab, {})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.width = self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(i) for i in range(self.width)]
        by_id = {i: token for token, i in byte_vocab.items()}
        self.a_bytes = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.b_bytes = [b"" if self.pieces.is_control(i) or self.pieces.is_unknown(i) else bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i)
                        else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.a_size, self.b_size = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        numbers = [str(i) for i in range(max(len(by_id) + 1, len(self.a_bytes), self.width))]
        self.written = np.array([n + mark for mark in ",|;" for n in numbers], object)
        self.written_size = np.array(list(map(len, self.written)))
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.groups: list[str] = []
        self.valid, self.sizes = np.zeros(0, bool), np.zeros((0, 4), np.int64)
        self.pairs, self.times, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def __missing__(self, unit: str) -> int:
        self[unit] = number = len(self)
        self.new.append(unit)
        return number

    def encode(self, words: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """(words, ids of one tokenizer, ids of the other) of runs of words; no ids for a word that isn't given back."""
        text = " " + " ".join(words)
        a, b = np.frombuffer(self.coder.ids(text), "<u4").astype(np.int64), self.pieces.encode(text[1:])
        data = text.encode("utf-8", "surrogatepass")
        if b"".join(map(self.b_bytes.__getitem__, b)) == data == b"".join(map(self.a_bytes.__getitem__, a.tolist())):
            yield words, a, np.array(b, np.int64)
        elif len(words) == 1:
            yield words, np.zeros(0, np.int64), np.zeros(0, np.int64)
        else:
            yield from self.encode(words[:len(words) // 2])
            yield from self.encode(words[len(words) // 2:])

    def learn(self) -> None:
        """Align the new words. Joined by spaces they are encoded as if alone, unless white space ends one."""
        batches, joined = [], []
        for unit in self.new:
            if not unit or unit[-1].isspace():
                batches += [joined, [unit]]
                joined = []
            else:
                joined.append(unit)
            if len(joined) == JOINED_UNITS:
                batches.append(joined)
                joined = []
        self.new = []
        parts = [part for batch in [*batches, joined] if batch for part in self.encode(batch)]
        if not parts:
            return
        a, b = (np.concatenate([p[k] for p in parts]) for k in (1, 2))
        valid = np.concatenate([np.full(len(p[0]), len(p[1]) > 0) for p in parts])
        size = np.array([len(u.encode("utf-8", "surrogatepass")) + 1 for p in parts for u in p[0]]) * valid
        ends = np.cumsum(size)  # of the words, in bytes
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_cut, b_cut = np.isin(a_end, b_end, assume_unique=True), np.isin(b_end, a_end, assume_unique=True)
        a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
        unit = np.searchsorted(ends, a_end[a_cut])  # of each group
        n_a, n_b = np.bincount(a_group, minlength=len(unit)), np.bincount(b_group, minlength=len(unit))
        a_first, b_first = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        # Every token of a group with every token of the other side
        few = (n_a * n_b < MANY_LINKS)[a_group]
        n = n_b[a_group[few]]
        other = np.repeat(b_first[a_group[few]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        links = [(np.repeat(unit[a_group[few]], n), np.repeat(a[few], n) * self.width + b[other], np.ones(len(other), np.int64))]
        for g in np.flatnonzero(n_a * n_b >= MANY_LINKS):
            (x, n), (y, m) = (np.unique(ids[first[g]:first[g] + size[g]], return_counts=True) for ids, first, size in ((a, a_first, n_a), (b, b_first, n_b)))
            links.append((np.full(len(x) * len(y), unit[g]), np.add.outer(x * self.width, y).ravel(), np.outer(n, m).ravel()))
        owner, pairs, times = (np.concatenate(x) for x in zip(*links))
        order = np.argsort(owner, kind="stable")
        per_unit = lambda of, by=None: np.bincount(of, by, minlength=len(valid)).astype(np.int64)
        self.pairs, self.times = np.append(self.pairs, pairs[order]), np.append(self.times, times[order])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(per_unit(owner)))
        self.sizes = np.concatenate([self.sizes, np.stack([per_unit(unit, n_a), per_unit(unit, n_b), per_unit(unit), per_unit(unit, n_a * n_b)], 1)])
        self.valid = np.append(self.valid, valid)
        # A group is written as a,a|b,b and ends with a semicolon
        third = len(self.written) // 3
        tokens = np.concatenate([a + third * is_last(a_group), b + 2 * third * is_last(b_group)])[np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")]
        text = "".join(self.written[tokens].tolist())
        length = np.cumsum(np.append(0, self.written_size[tokens]))[np.append(0, np.cumsum(per_unit(unit, n_a + n_b)))].tolist()
        self.groups += [text[i:max(i, j - 1)] for i, j in zip(length, length[1:])]


def is_last(group: np.ndarray) -> np.ndarray:
    """Whether each token is the last of its group."""
    return np.append(group[1:] != group[:-1], True)[:len(group)]


Bitmaps = tuple[np.ndarray, np.ndarray, np.ndarray]  # plane, word and bits of each word that has any


def merge(planes: np.ndarray, words: np.ndarray, bits: np.ndarray) -> Bitmaps:
    """Bitmaps with each word once, ordered by plane and word; equal words are merged by OR."""
    order = np.lexsort((words, planes))
    planes, words, bits = planes[order], words[order], bits[order]
    first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (planes[1:] != planes[:-1]))[:len(words)])
    return planes[first], words[first], np.bitwise_or.reduceat(bits, first) if len(first) else bits


def to_bitmaps(places: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> Bitmaps:
    """Bitmaps of documents per pair. Plane 0 holds who has the pair, plane k the bit k - 1 of how often it is repeated.

    A word's number is the pair and which 64 documents it is about.
    """
    keys = pairs << PLACE_BITS | places
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    keys, again = keys[order][first], np.add.reduceat(times[order], first) - 1 if len(first) else times
    found, plane = [(np.zeros(len(keys), np.uint8), keys)], 1
    while again.any():
        found.append((np.full(np.count_nonzero(again & 1), plane, np.uint8), keys[again & 1 == 1]))
        keys, again, plane = keys[again > 1], again[again > 1] >> 1, plane + 1
    planes, keys = (np.concatenate(x) for x in zip(*found))
    return merge(planes, keys >> 6, np.uint64(1) << (keys & 63).astype(np.uint64))


def count_bits(planes: np.ndarray, words: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pairs, documents, links): each pair of the bitmaps with how many documents and links it has."""
    pairs, at = np.unique(words >> PLACE_BITS - 6, return_inverse=True)
    n = np.bitwise_count(bits).astype(np.int64)
    documents, links = np.zeros((2, len(pairs)), np.int64)
    np.add.at(documents, at[planes == 0], n[planes == 0])
    np.add.at(links, at, n << np.maximum(planes.astype(np.int64) - 1, 0))
    return pairs, documents, links


def carry_back(bitmaps: Bitmaps, *values: np.ndarray) -> list[np.ndarray]:
    """For each value per pair (in the order of ``count_bits``), its sum over the links of each document."""
    planes, words, bits = bitmaps
    at = np.unique(words >> PLACE_BITS - 6, return_inverse=True)[1]
    shift = np.maximum(planes.astype(np.int64) - 1, 0)
    base = (words & (1 << PLACE_BITS - 6) - 1) << 6
    totals = [np.zeros(int(base.max(initial=-64)) + 64, np.int64) for _ in values]
    each = [value[at] << shift for value in values]
    while len(bits):
        lowest = bits & (~bits + np.uint64(1))
        place = base + np.bitwise_count(lowest - np.uint64(1))
        for total, value in zip(totals, each):
            np.add.at(total, place, value)
        bits = bits ^ lowest
        more = bits != 0
        bits, base, each = bits[more], base[more], [value[more] for value in each]
    return totals


def index_documents(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """Documents (doc_id, text) with their measures, and one more row per block of documents with its bitmaps."""
    sent = docs.sparkSession.sparkContext.broadcast((byte_vocabulary(byte_tokenizer), piece_model))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["block", "place", "doc_id", *MEASURES, "groups_sha256", "bitmaps"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        known, block, place, chars = Aligner(*sent.value), TaskContext.get().partitionId() << 32, 0, 0
        held: list[Bitmaps] = []

        def measure(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
            """Rows of some documents; their bitmaps are held."""
            words = [[known[u] for u in units(t)] if t else [] for t in texts]
            known.learn()
            doc = np.repeat(np.arange(len(texts)), list(map(len, words)))
            word = np.array([w for own in words for w in own], np.int64)
            fine = np.bincount(doc, ~known.valid[word], minlength=len(texts)) == 0
            doc, word = doc[fine[doc]], word[fine[doc]]
            sizes = np.zeros((len(texts), 4), np.int64)
            np.add.at(sizes, doc, known.sizes[word])
            written = [hashlib.sha256(";".join([known.groups[w] for w in own]).encode()).hexdigest() if own and ok else "" for own, ok in zip(words, fine.tolist())]
            if len(word):
                n = known.starts[word + 1] - known.starts[word]
                at = np.repeat(known.starts[word] - np.cumsum(n) + n, n) + np.arange(n.sum())
                held.append(to_bitmaps(np.repeat(place + doc, n), known.pairs[at], known.times[at]))
            if len(known) > KNOWN_UNITS:
                known.forget()
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(texts), block)), pa.array(place + np.arange(len(texts), dtype=np.int32)), ids,
                                               *map(pa.array, sizes.T.copy()), pa.array(written), pa.nulls(len(texts), pa.binary())], names)

        def finished(id_type: pa.DataType) -> pa.RecordBatch:
            """One row with the merged bitmaps of the block."""
            blob = pack_arrays(*merge(*(np.concatenate(x) for x in zip(*held)))) if held else None
            held.clear()
            kinds = [pa.int64(), pa.int32(), id_type, *[pa.int64()] * 4, pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip([block, *[None] * 7, blob], kinds)], names)

        for batch in batches:
            ids, texts = batch.column("doc_id"), [t or "" for t in batch.column("text").to_pylist()]
            begin = waiting = 0
            for end, text in enumerate(texts, 1):
                waiting += len(text)
                if waiting < CHARS_AT_ONCE and end < len(texts) and place + end - begin < 1 << PLACE_BITS:
                    continue
                yield measure(ids.slice(begin, end - begin), texts[begin:end])
                place, chars, begin, waiting = place + end - begin, chars + waiting, end, 0
                if chars >= BLOCK_CHARS or place == 1 << PLACE_BITS:
                    yield finished(ids.type)
                    block, place, chars = block + 1, 0, 0
        if place:
            yield finished(ids.type)

    return docs.mapInArrow(index, f"block long, place int, doc_id {kind}, {', '.join(f'{m} long' for m in MEASURES)}, groups_sha256 string, bitmaps binary")


def listed_pairs(blocks: DataFrame, width: int) -> DataFrame:
    """(block, at, a, b, documents, links): the pairs of each block with their counts in it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, blob in zip(batch.column("block").to_pylist(), batch.column("bitmaps").to_pylist()):
                pairs, documents, links = count_bits(*unpack_arrays([blob], "u1", "i8", "u8"))
                columns = (np.full(len(pairs), block), np.arange(len(pairs), dtype=np.int32), (pairs // width).astype(np.int32),
                           (pairs % width).astype(np.int32), documents, links)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "at", "a", "b", "documents", "links"])
    return blocks.select("block", "bitmaps").mapInArrow(count, "block long, at int, a int, b int, documents long, links long")


def pair_counts(listed: DataFrame) -> DataFrame:
    """(a, b, documents, links): how many documents link each pair of ids, and how often."""
    return listed.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))


def align(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over all documents; returns (documents, pairs).

    documents: one row per row of ``docs`` with doc_id, the numbers of tokens (n_a, n_b), groups and links, n_best: links
    to an id that shares most documents with the first id, count_sum: documents of the pair, summed over links, and
    groups_sha256. pairs: (a, b, documents, links), which ids stand for the same text, and how widely.

    ``byte_tokenizer`` is the content of a byte-level BPE file, ``piece_model`` of a SentencePiece model that
    splits at spaces. Special tokens in a text are plain text. Null and empty texts, and those that a tokenizer doesn't give back
    byte for byte, have no tokens. Rows count as documents each, also if they are equal or share a doc_id.
    """
    spark = docs.sparkSession
    prepare(spark)
    width = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    narrow = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    indexed = index_documents(narrow, byte_tokenizer, piece_model).checkpoint()
    blocks = indexed.where("bitmaps is not null").select("block", "bitmaps")
    listed = listed_pairs(blocks, width)
    pairs = pair_counts(listed)
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    known = pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))
    answers = listed.select("block", "at", "a", "b").join(known, ["a", "b"]).select("block", "at", "documents", "best")

    def score(bitmaps: pa.Table, answers: pa.Table) -> pa.Table:
        documents, best = np.zeros((2, len(answers)), np.int64)
        at = answers.column("at").to_numpy()
        documents[at], best[at] = answers.column("documents").to_numpy(), answers.column("best").to_numpy()
        blob = unpack_arrays(bitmaps.column("bitmaps").to_pylist(), "u1", "i8", "u8")
        count_sum, n_best = carry_back(tuple(blob), documents, best)
        held = np.flatnonzero(count_sum)
        block = bitmaps.column("block")[0].as_py() if len(bitmaps) else 0
        return pa.table({"block": np.full(len(held), block, np.int64), "place": held.astype(np.int32), "n_best": n_best[held], "count_sum": count_sum[held]})

    scores = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "block long, place int, n_best long, count_sum long")
    measured = indexed.where("place is not null").drop("bitmaps").join(scores, ["block", "place"], "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return measured.select("doc_id", *MEASURES, zero("n_best"), zero("count_sum"), "groups_sha256"), pairs
