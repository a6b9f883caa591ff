"""Spelling variants against all pairs of made-up words."""

import random

import pytest

from conceptspace.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def direct(counts, times):
    out, form = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= times * n else None
        out[w] = (n, len(others), counts.get(form[w]))
    def root(w):
        return w if form[w] is None else root(form[w])
    return {(w, form[w], root(w), *rest) for w, rest in out.items()}


@pytest.mark.parametrize("letters, size", [("ab", 6), ("abcé", 5), ("xyÿ", 9)])
def test_variants_match_all_pairs(spark, letters, size):
    rng = random.Random(size)
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(1, size))) for _ in range(300)} | {"a" * 2000, "a" * 2001, "a" * 1999 + "b"}
    counts = {w: rng.choice([1, 2, 2, 5, 10, 20, 50, 1000]) for w in words}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), times=2)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, found.collect())) == direct(counts, 2)


def test_nodes_are_numbered_alike_in_all_tasks():
    rng = random.Random(1)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(1, 8))) for _ in range(150)})
    shares = [words[i:i + k] for i, k in zip(range(0, len(words), 7), [7] * 99)]
    names = spelling.edge_names([(3 * k, s[0], s[-1]) for k, s in enumerate(shares)])
    node_of = {}
    for k, share in enumerate(shares):
        nodes, offsets = spelling.number_nodes(share, 3 * k, *names[3 * k])
        for w, start in zip(share, offsets):
            for i in range(len(w) + 1):
                assert node_of.setdefault(w[:i], nodes[start + i]) == nodes[start + i]
    assert len(set(node_of.values())) == len(node_of)


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_documents(spark):
    rows = [(0, "Überraschung Wonderful-thing Øresund", 1), (1, None, 1), (2, "", 1), (3, "ABCdef abcdef ÀÉÎab×÷ a1b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    found = spelling.latin_words(docs)
    assert sorted(map(tuple, found.collect())) == sorted([(0, "Überraschung"), (0, "wonderful"), (0, "thing"), (0, "Øresund"), (3, "abcdef"), (3, "abcdef"), (3, "ÀÉÎab×÷"), (3, "a"), (3, "b")])
    assert list(map(tuple, spelling.word_counts(found, 6, 2).collect())) == [("abcdef", 2)]
