"""Alignment of two tokenizers against a direct count over made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from conceptspace.llm import alignment

TEXTS = ["Hello world", "hello  world\n\nagain and again", None, "", " ", "a▁b", "naïve café 東京 🙂🙂", "<s> x</s> <|endoftext|>", "Hello world",
         "it's 12,345.67!?", "\x00\x01 \x1c a", "x" * 3001, "a" + " " * 300 + "b", "ab " * 700, "  　a", "é ﬁ"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def direct(texts, files):
    """Tokens of the libraries, whole texts at a time; every token pair of a group is written out."""
    import sentencepiece
    from tokenizers import Tokenizer
    a_coder, b_coder = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a_coder.encode_special_tokens = True
    a_bytes = {i: t for t, i in alignment.byte_vocabulary(files[0]).items()}
    b_bytes = lambda i: bytes([int(b_coder.id_to_piece(i)[3:5], 16)]) if b_coder.is_byte(i) else b_coder.id_to_piece(i).replace("▁", " ").encode()
    rows, holders = [], defaultdict(set)
    for k, text in enumerate(texts):
        a = a_coder.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_coder.encode(text) if text else []
        a_parts, b_parts = [a_bytes[i] for i in a], [b_bytes(i) for i in b]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            rows.append(([], [], Counter(), ""))
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_parts]), np.cumsum([len(x) for x in b_parts])
        cuts = sorted(set(a_ends.tolist()) & set(b_ends.tolist()))
        groups = [([], []) for _ in cuts]
        for side, (ids, ends) in enumerate(((a, a_ends), (b, b_ends))):
            for i, g in zip(ids, np.searchsorted(cuts, ends)):
                groups[g][side].append(i)
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        for pair in links:
            holders[pair].add(k)
        rows.append((a, b, links, ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)))
    most = defaultdict(int)
    for (x, _), who in holders.items():
        most[x] = max(most[x], len(who))
    measured = [(len(a), len(b), s.count(";") + bool(s), links.total(), sum(n for p, n in links.items() if len(holders[p]) == most[p[0]]),
                 sum(n * len(holders[p]) for p, n in links.items()), hashlib.sha256(s.encode()).hexdigest() if s else "") for a, b, links, s in rows]
    totals = sum((links for _, _, links, _ in rows), Counter())
    return measured, {p: (len(who), totals[p]) for p, who in holders.items()}


@pytest.mark.parametrize("limits", [{}, {"BLOCK_CHARS": 3000, "CHARS_AT_ONCE": 400, "KNOWN_UNITS": 30, "MANY_LINKS": 2, "JOINED_UNITS": 5}, {"PLACE_BITS": 6}])
def test_alignment_matches_direct_count(spark, files, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(alignment, name, value)
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "The", "ing", "über", "x1", "foo-bar", "...", "don't", "été"]) * rng.randint(1, 2)
    texts = TEXTS + [" ".join(word() for _ in range(rng.randint(1, 150))) for _ in range(90)]
    measured, counts = direct(texts, files)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    found, pairs = alignment.align(docs, *files)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == dict(enumerate(measured))
    assert {(r.a, r.b): (r.documents, r.links) for r in pairs.collect()} == counts


def test_empty_table(spark, files):
    found, pairs = alignment.align(spark.createDataFrame([], "doc_id string, text string"), *files)
    assert found.count() == 0 and pairs.count() == 0
