"""Pack tokenized documents into sequences of bounded length by hierarchical best fit.

Tasks pack their share of the pieces best-fit. Nearly full sequences are done;
the others become items of the next round, in which fewer tasks merge them, until one
task holds what is left or a round no longer helps.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conceptspace.llm.common import prepare

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern means it, in runs so long that its look-ahead would overflow the stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")
PIECES_AT_ONCE = 200_000  # pieces that one task packs
CACHED_WORDS = 300_000    # encoded words that a task remembers
PIECE = "doc_id {0}, piece int, start long, length long, ids_crc32 long"


def byte_vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes to ids of a byte-level BPE tokenizer file.

    Such files write a byte that isn't printable as the next free character from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in json.loads(tokenizer_json)["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in json.loads(tokenizer_json)["model"]["vocab"].items()
            if token not in special}


def added_tokens(tokenizer_json: str) -> dict[str, int]:
    """Tokens that a tokenizer file finds in a text before it splits words, such as the end of a text, with their ids."""
    tokens = json.loads(tokenizer_json)["added_tokens"]
    for t in tokens:
        if t["single_word"] or t["lstrip"] or t["rstrip"]:
            raise ValueError(f"added token {t['content']!r} depends on the text around it, which isn't supported")
    return {t["content"]: t["id"] for t in tokens}


class TokenBytes(dict):
    """Maps a word to the little-endian 32-bit ids of the word with a space before it, and remembers them."""

    def __init__(self, vocabulary: dict[bytes, int], added: dict[str, int]):
        self.added = {token: np.array([i], "<u4").tobytes() for token, i in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        self.coder = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})

    def ids(self, text: str) -> bytes:
        """Ids of any text. A white-space run is one piece, but for its last character where a word follows."""
        found, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            found += self.coder.encode_ordinary(text[at:run.start()])
            found += self.coder._encode_single_piece(text[run.start():end])
            at = end
        return np.array(found + self.coder.encode_ordinary(text[at:]), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = self.ids(" " + word)
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text; added tokens have their own, and what lies between them is encoded by itself."""
        if not self.marks:
            return self.encode_words(text)
        return b"".join(self.added[part] if k % 2 else self.encode_words(part) for k, part in enumerate(self.marks.split(text)))

    def encode_words(self, text: str) -> bytes:
        """Ids of a text without added tokens. A single space between words always begins a token, so words can be looked up one by one."""
        if re.search(r" \s|\s |^ | $", text):
            return self.ids(text)
        first, *rest = text.split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, rest))


def cut(total: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, the remainder first."""
    starts = [0, *range(total % most or most, total, most)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], total])]


def best_fit(lengths: np.ndarray, room: int) -> np.ndarray:
    """Sequence number of each item, longest first into the sequence that it fills best."""
    open_by_room: list[list[int]] = [[] for _ in range(room + 1)]
    mask, opened, out = 0, 0, np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = mask >> n
        if fits:
            left = n + (fits & -fits).bit_length() - 1
            at = open_by_room[left].pop()
            if not open_by_room[left]:
                mask ^= 1 << left
        else:
            left, at, opened = room, opened, opened + 1
        out[i] = at
        if left > n:
            open_by_room[left - n].append(at)
            mask |= 1 << left - n
    return out


def tokenize_pieces(docs: DataFrame, tokenizer_json: str, most: int, end_id: int, with_ids: bool) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of documents (doc_id, text); ``end_id`` ends each document."""
    vocabulary = docs.sparkSession.sparkContext.broadcast((byte_vocabulary(tokenizer_json), added_tokens(tokenizer_json)))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema["doc_id"].dataType

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TokenBytes(*vocabulary.value)
        for batch in batches:
            rows: list[list] = [[] for _ in names]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = (coder.encode(text.as_py()) if text.is_valid else b"") + end
                for k, (start, length) in enumerate(cut(len(ids) // 4, most)):
                    part = ids[4 * start:4 * (start + length)]
                    for column, value in zip(rows, (doc_id, k, start, length, zlib.crc32(part), part)):
                        column.append(value)
            kinds = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)], names)

    return docs.mapInArrow(pieces, PIECE.format(id_type.simpleString()) + ", ids binary" * with_ids)


def pack(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text", most: int = 1024,
         end_id: int = 2, nearly_full: float = 0.995, with_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``most`` tokens; one row per piece.

    Returns doc_id, piece, start (tokens of the document before the piece), length, ids_crc32, sequence_id, offset
    (place in the sequence, without gaps) and, with ``with_ids``, ids: little-endian 32-bit token ids.
    Only documents longer than a sequence are cut, into full pieces after a first one with the remainder. A null or
    empty text is just its end token. Repeated rows are packed each. ``tokenizer_json`` is the content of a
    byte-level BPE tokenizer file; its added tokens, such as <|endoftext|>, keep their ids where a text holds them.
    """
    spark = docs.sparkSession
    prepare(spark)
    narrow = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    pieces = (tokenize_pieces(narrow, tokenizer_json, most, end_id, with_ids)
              .withColumn("item", F.monotonically_increasing_id()).checkpoint())
    # item: the piece; sequence: what it has been merged into; filled: tokens of that
    waiting = pieces.select("item", "length", F.col("item").alias("sequence"), F.col("length").alias("filled"))
    done = waiting.where(F.col("filled") == most)
    waiting = waiting.where(F.col("filled") < most)
    limit = int(nearly_full * most)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        sequence, filled = table.column("sequence").to_numpy(), table.column("filled").to_numpy()
        ids, first, item_of = np.unique(sequence, return_index=True, return_inverse=True)
        at = best_fit(filled[first], most)
        total = np.bincount(at, filled[first]).astype(np.int64)
        name = np.zeros(len(total), np.int64)
        name[at[::-1]] = ids[::-1]  # the smallest name of the merged ones
        out = table.set_column(2, "sequence", pa.array(name[at][item_of])).set_column(3, "filled", pa.array(total[at][item_of]))
        yield from out.combine_chunks().to_batches()

    left, bins = waiting.agg(F.count(F.lit(1)), F.countDistinct("sequence")).first()
    tasks = 0
    while left and tasks != 1:
        tasks = -(-left // PIECES_AT_ONCE)
        merged = waiting.repartition(tasks, F.xxhash64("sequence", F.lit(tasks))).mapInArrow(merge, waiting.schema).checkpoint()
        done = done.union(merged.where(F.col("filled") >= limit))
        waiting = merged.where(F.col("filled") < limit)
        before = bins
        left, bins = waiting.agg(F.count(F.lit(1)), F.countDistinct("sequence")).first()
        if bins > 0.99 * before:
            break
    placed = done.union(waiting)
    before_it = Window.partitionBy("sequence").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    places = placed.select("item", F.col("sequence").alias("sequence_id"),
                           F.coalesce(F.sum("length").over(before_it), F.lit(0)).alias("offset"))
    return pieces.join(places, "item").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset",
                                              *["ids"] * with_ids)
