"""Group spelling variants of the words of a collection.

The nodes of two tries are numbered, one over the words and one over the reversed words, so each way to cut a word is
a pair of integers (prefix node, suffix node). Words that differ in one replaced letter share the pair around it. Where
one word has a letter more, the pair around that letter equals the pair that cuts the shorter word there. So a join of
integer pairs gives all words at distance one, exactly. Every pair of nodes belongs to few words, at most one per
letter of the alphabet and one more.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conceptspace.llm.common import partitions_for, prepare
from conceptspace.operators.numbering import dense_number

CUTS_AT_ONCE = 2_000_000   # pairs of nodes that one task compares
WORDS_AT_ONCE = 200_000    # words whose trie nodes one task numbers
NONE = np.iinfo(np.int64).max


def latin_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word): every run of A-Z, a-z and U+00C0 to U+00FF (so × and ÷ too) in the texts, A-Z in lower case. Null texts have none."""
    lower = F.translate(F.col(f"`{text}`"), ascii_uppercase, ascii_lowercase)
    return docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.explode(F.regexp_extract_all(lower, F.lit("([a-z\\u00C0-\\u00FF]+)"))).alias("word"))


def word_counts(words: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """(word, n) of the words (a column ``word``) with enough letters and occurrences."""
    return (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest))


def _shared(a: str, b: str) -> int:
    return len(commonprefix((a, b)))


def edge_names(edges: list[tuple[int, str, str]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Numbers of the trie nodes that several tasks have, from the first and last word of each in order.

    Each task gets those of its first word's prefixes and those of its last word's, from the empty one on.
    """
    names = [np.zeros(0, np.int64)]
    for k, ((_, first, last), (_, following, _)) in enumerate(zip(edges, edges[1:]), 1):
        own = 1 << 62 | k << 32 | np.arange(_shared(last, following) + 1)
        same = min(len(own), len(names[-1]), _shared(first, last) + 1)
        own[:same] = names[-1][:same]
        names.append(own)
    names.append(np.zeros(0, np.int64))
    return {part: (head, tail) for (part, _, _), head, tail in zip(edges, names, names[1:])}


def number_nodes(words: list[str], part: int, head: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, offsets): the trie node of every prefix of the sorted ``words``, from the empty prefix to the whole word."""
    size = np.array([len(w) + 1 for w in words])
    offsets = np.concatenate([[0], np.cumsum(size)])
    common = np.array([-1, *map(_shared, words, words[1:])])
    word = np.repeat(np.arange(len(words)), size)
    depth = np.arange(offsets[-1]) - offsets[word]
    order = np.argsort(depth, kind="stable")
    begins = common[word[order]] < depth[order]  # else the word before has the same prefix
    node = np.empty(len(order), np.int64)
    node[order] = np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))
    number = part << 40 | np.arange(len(order))
    number[node[:len(head)]] = head
    number[node[offsets[-2]:offsets[-2] + len(tail)]] = tail
    return number[node], offsets


def trie_nodes(words: DataFrame, key: Column, parts: int) -> DataFrame:
    """(id, nodes): the numbers of all trie nodes on the way to ``key``, for the rows (id, word)."""
    ordered = words.select("id", key.alias("key")).repartitionByRange(parts, "key").sortWithinPartitions("key").checkpoint()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first, last = first or batch.column("key")[0].as_py(), batch.column("key")[-1].as_py()
        if first:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([first]), pa.array([last])], ["part", "first", "last"])

    edges = sorted(map(tuple, ordered.mapInArrow(ends, "part long, first string, last string").collect()))  # one row per task
    names = words.sparkSession.sparkContext.broadcast(edge_names(edges))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if table:
            part, keys = TaskContext.get().partitionId(), pa.Table.from_batches(table)
            nodes, offsets = number_nodes(keys.column("key").to_pylist(), part, *names.value[part])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(nodes))
            yield pa.RecordBatch.from_arrays([keys.column("id").combine_chunks(), lists], ["id", "nodes"])

    return ordered.mapInArrow(number, "id long, nodes array<long>")


def cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(prefix, suffix, id, kind): every cut of each word. Kind 0 takes nothing out, 1 a letter, 2 one that differs from the next.

    Taking out any letter of a run gives the same word, so only the last one counts where words differ in length.
    """
    for batch in batches:
        letters = [np.frombuffer(w.encode("utf-32-le"), "<u4") for w in batch.column("word").to_pylist()]
        if not letters:
            continue
        prefix, suffix = (batch.column(c).flatten().to_numpy() for c in ("prefixes", "suffixes"))
        ids, size = batch.column("id").to_numpy(), np.array([len(w) for w in letters])
        flat = np.concatenate(letters)
        start = np.cumsum(size + 1) - size - 1  # of the word's nodes
        word = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(flat)) - (np.cumsum(size) - size)[word]
        last = (at == size[word] - 1) | (flat != np.append(flat[1:], 0))
        whole = np.repeat(np.arange(len(size)), size + 1)
        place = np.arange(len(whole)) - start[whole]
        columns = (np.concatenate([prefix[start[word] + at], prefix]), np.concatenate([suffix[start[word] + size[word] - 1 - at], suffix[start[whole] + size[whole] - place]]),
                   np.concatenate([ids[word], ids[whole]]), np.concatenate([1 + last, np.zeros(len(whole), np.int64)]).astype(np.int8))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["prefix", "suffix", "id", "kind"])


def match_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n_near, best): of each word how many others its cuts in this task meet, and the smallest id of those."""
    table = [b for b in batches if b.num_rows]
    if not table:
        return
    prefix, suffix, ids, kind = (np.concatenate([b.column(c).to_numpy() for b in table]) for c in ("prefix", "suffix", "id", "kind"))
    order = np.lexsort((suffix, prefix))
    new = np.append(True, (np.diff(prefix[order]) != 0) | (np.diff(suffix[order]) != 0))
    ids, kind, group = ids[order], kind[order], np.cumsum(new) - 1
    first = np.flatnonzero(new)
    total = lambda mask: np.add.reduceat(mask.astype(np.int64), first)[group]
    smallest = lambda mask: np.minimum.reduceat(np.where(mask, ids, NONE), first)[group]
    skips, drops, whole = kind > 0, kind == 2, kind == 0
    best = smallest(skips)
    others = np.where(ids == best, smallest(skips & (ids != best)), best)
    near = np.where(whole, total(drops), total(skips) - 1 + drops * total(whole))
    best = np.where(whole, smallest(drops), np.where(drops, np.minimum(others, smallest(whole)), others))
    found = near > 0
    yield pa.RecordBatch.from_arrays([pa.array(c[found]) for c in (ids, near, best)], ["id", "n_near", "best"])


def follow(links: DataFrame) -> DataFrame:
    """(id, last): where the links (id, form) lead in the end. Each round doubles the steps taken."""
    up = links.select("id", F.col("form").alias("last")).checkpoint()
    while True:
        above = up.select(F.col("id").alias("last"), F.col("last").alias("next"))
        step = up.join(above, "last", "left").select("id", F.coalesce("next", "last").alias("last"), F.col("next").isNotNull().alias("moved")).checkpoint()
        up = step.drop("moved")
        if not step.where("moved").limit(1).count():
            return up


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of distinct words (word, n).

    Two words are near if one inserted, deleted or replaced character turns one into the other. A word's form is the near
    word with the largest n, ties by code point, if that is at least ``times`` its own n; else null. root follows the forms to
    the last one and is the word itself if it has none. n_near counts near words.
    """
    spark = counts.sparkSession
    prepare(spark)
    # The smaller of two ids is the better form
    words = dense_number(counts.select("word", "n"), [F.desc("n"), F.asc("word")], "id").checkpoint()
    n, letters = words.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("word")), F.lit(0))).first()
    parts = partitions_for(spark, n, WORDS_AT_ONCE)
    prefixes = trie_nodes(words, F.col("word"), parts).withColumnRenamed("nodes", "prefixes")
    suffixes = trie_nodes(words, F.reverse("word"), parts).withColumnRenamed("nodes", "suffixes")
    cuts = words.select("id", "word").join(prefixes, "id").join(suffixes, "id").mapInArrow(cut_words, "prefix long, suffix long, id long, kind byte")
    met = (cuts.repartition(partitions_for(spark, 2 * letters + n, CUTS_AT_ONCE), "prefix", "suffix")
           .mapInArrow(match_cuts, "id long, n_near long, best long"))
    near = met.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    named = words.select(F.col("id").alias("best"), F.col("n").alias("best_n"))
    found = words.join(near, "id", "left").join(named, "best", "left")
    found = found.withColumn("form", F.when(F.col("best_n") >= times * F.col("n"), F.col("best"))).checkpoint()
    roots = follow(found.where("form is not null"))
    name = lambda column: words.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word"))
    return (found.join(roots, "id", "left").join(name("form"), "form", "left").join(name("last"), "last", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("last_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("form").isNotNull(), F.col("best_n")).alias("form_n")))
