"""Score documents for toxicity from the character n-grams of their words.

A word is the average of its n-grams' vectors, a passage the average of its words,
and a linear softmax on top tells toxic passages from others. Vectors and softmax are
trained together. A misspelt word shares most of its n-grams with the right one. A text
counts as toxic as its worst passage, so one insult in a long text is not averaged away.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conceptspace.llm.common import byte_texts, prepare

MOST_ROWS = 1_000        # labelled toxic rows to learn from, and twice as many clean ones
BUCKETS = 1 << 17        # n-gram vectors; n-grams are hashed into them
PASSAGE = 6              # words that are averaged
CACHED_WORDS = 300_000   # word scores that a task remembers
TEXTS_AT_ONCE = 200      # texts whose new words are looked up together


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of every n-gram of 3 to 7 bytes of lower-case words with marked ends, ordered by word."""
    marked = [b"<" + w + b">" for w in words]
    lengths = np.array([len(w) for w in marked], np.int64)
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    word, left = np.repeat(np.arange(len(words)), lengths), np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))
    code, owners, buckets = np.zeros(len(data), np.uint64), [word[:0]], [word[:0]]
    for n in range(1, 8):
        code = code[:len(data) - n + 1] * np.uint64(0x100000001B3) + data[n - 1:] + np.uint64(1)
        if n >= 3:
            whole = left[:len(code)] >= n
            owners.append(word[:len(code)][whole])
            mixed = code[whole] * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(40)).astype(np.int64) % BUCKETS)
    owner, bucket = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owner, kind="stable")
    return owner[order], bucket[order]


@dataclass
class WordScores:
    """``weight`` is what a bucket adds to the score of toxic over that of clean; ``base`` is the score of nothing."""

    weight: np.ndarray
    base: float

    def words(self, words: list[bytes]) -> list[float]:
        owner, bucket = subwords(words)
        return (np.bincount(owner, self.weight[bucket], len(words)) / np.bincount(owner, minlength=len(words))).tolist()


def worst_passage(scores: np.ndarray) -> tuple[int, float]:
    """Start and mean of the passage with the highest mean."""
    if len(scores) <= PASSAGE:
        return 0, float(scores.sum() / PASSAGE)
    total = np.concatenate([[0], np.cumsum(scores)])
    means = (total[PASSAGE:] - total[:-PASSAGE]) / PASSAGE
    return int(means.argmax()), float(means.max())


def train(texts: list[bytes], toxic: np.ndarray, size: int = 8, rounds: int = 8, rate: float = 0.5, seed: int = 5) -> WordScores:
    """Train n-gram vectors and the softmax together, with numpy.

    Labels are of texts, not of passages. The first round takes all passages of toxic texts as toxic and random ones of
    clean texts; later rounds take the worst passage of each text, and a few random ones of clean texts.
    """
    if not len(texts):
        return WordScores(np.zeros(BUCKETS, np.float32), 0.0)
    rng, number, stream, edges = np.random.default_rng(seed), {}, array("i"), [0]
    for t in texts:  # all texts in one row of word numbers, each followed by fillers (-1) for a short passage
        stream.extend([number.setdefault(w, len(number)) for w in t.lower().split()])
        stream.extend([-1] * PASSAGE)
        edges.append(len(stream))
    names, flat, lengths = list(number), np.zeros(0, np.int32), np.zeros(0, np.int32)
    found = []
    for at in range(0, len(names), 20_000):  # a few words at a time, since this runs where memory is scarce
        owner, bucket = subwords(names[at:at + 20_000])
        found.append((bucket.astype(np.int32), np.bincount(owner).astype(np.int32)))
    if found:
        flat, lengths = (np.concatenate(x) for x in zip(*found))
    del names, found
    filler = len(number)
    flat, lengths = np.append(flat, np.int32(BUCKETS)), np.append(lengths, np.int32(1))
    begin, words_of = np.cumsum(lengths) - lengths, np.array(stream)
    words_of[words_of < 0] = filler
    del number, stream
    vectors = rng.normal(0, 0.1, (BUCKETS + 1, size))
    vectors[-1] = 0
    top, bias = rng.normal(0, 0.3, (size, 2)), np.zeros(2)
    speed_v, speed_t = np.full(BUCKETS + 1, 1e-6), 1e-6

    for turn in range(rounds):
        starts, labels = [], []
        word_score = np.add.reduceat((vectors @ (top[:, 1] - top[:, 0]))[flat], begin) / lengths
        for first, end, label in zip(edges, edges[1:], toxic.tolist()):
            n = end - first - PASSAGE
            worst = first + worst_passage(word_score[words_of[first:first + n]])[0]
            if turn == 0 and label:
                chosen = range(first, first + max(1, n), PASSAGE)
            elif label:
                chosen = [worst] * 3
            else:
                chosen = [worst, *(first + rng.integers(0, max(1, n), 20 if turn == 0 else 3))]
            starts += chosen
            labels += [int(label)] * len(chosen)
        words, y = np.array(starts), np.array(labels)
        for batch in np.array_split(rng.permutation(len(words)), max(1, len(words) // 256)):
            w = words_of[words[batch][:, None] + np.arange(PASSAGE)].ravel()
            n = lengths[w]
            row = np.repeat(np.arange(len(w)) // PASSAGE, n)
            gram = flat[np.repeat(begin[w], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
            share = np.repeat(1 / (n * PASSAGE), n)
            mean = np.stack([np.bincount(row, vectors[gram, k] * share, len(batch)) for k in range(size)], 1)
            z = mean @ top + bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            error = p
            error[np.arange(len(batch)), y[batch]] -= 1
            back = error @ top.T
            used, place = np.unique(gram, return_inverse=True)
            step = np.stack([np.bincount(place, back[row, k] * share, len(used)) for k in range(size)], 1)
            speed_v[used] += (step**2).mean(1)
            vectors[used] -= rate * step / np.sqrt(speed_v[used])[:, None]
            vectors[-1] = 0
            slope = mean.T @ error / len(batch)
            speed_t += (slope**2).mean()
            top -= 0.2 * rate * slope / np.sqrt(speed_t)
            bias -= rate * error.mean(0)
    return WordScores((vectors[:-1] @ (top[:, 1] - top[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "label", most_rows: int = MOST_ROWS) -> WordScores:
    """Fit on (text, label 0 or 1): at most ``most_rows`` toxic texts and twice as many clean ones, those with the smallest hash. Copies count once."""
    prepare(labelled.sparkSession)
    toxic, clean = (labelled.where(F.col(label) == k).select(F.coalesce(text, F.lit("")).alias("text"), F.lit(k).alias("label"))
                    .distinct().orderBy(F.xxhash64("text")).limit(most_rows * (2 - k)).toPandas() for k in (1, 0))
    texts = [t.encode() for t in [*toxic.text, *clean.text]]
    return train(texts, np.array([*toxic.label, *clean.label], int))


def toxicity_score(model: WordScores, text: str = "text") -> Column:
    """Score from 0 to 1 of each text, higher for likelier toxic. Texts without words, null ones too, score 0."""
    def score(texts: pa.Array) -> pa.Array:
        known, out, all_texts = {}, [], byte_texts(texts)
        for at in range(0, len(all_texts), TEXTS_AT_ONCE):
            split = [t.lower().split() for t in all_texts[at:at + TEXTS_AT_ONCE]]
            new = list({w for words in split for w in words if w not in known})
            known.update(zip(new, model.words(new)))
            out += [worst_passage(np.array([known[w] for w in words]))[1] + model.base if words else -np.inf for words in split]
            if len(known) > CACHED_WORDS:
                known.clear()
        return pa.array(np.exp(-np.logaddexp(0, -np.array(out, float))), pa.float64())
    return F.arrow_udf(score, "double")(F.col(f"`{text}`"))
