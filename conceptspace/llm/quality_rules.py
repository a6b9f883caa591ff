"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured
and one bit per failed rule; policies are sets of rules with a version name, so
a new policy, or the question what a rule changes, needs no second look at the texts.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conceptspace.llm.common import byte_texts

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Rule names in bit order; new rules go to the end, so that stored ledgers stay valid.
RULES = ("few_words", "repeated_phrases", "symbols", "word_length", "repeated_lines")

# Policy versions: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "prose": ("few_words", "repeated_phrases", "symbols", "word_length"),
    "strict": ("few_words", "repeated_phrases", "symbols", "word_length", "repeated_lines"),
}


def _repeat_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts: dict = {}
    for w in windows:
        counts[w] = counts.get(w, 0) + 1
    total, end = 0, 0  # end: first word not counted yet
    for i, w in enumerate(windows):
        if counts[w] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def measure_text(text: bytes) -> tuple[int, ...]:
    """The ``MEASURES`` of one text. Words are runs of anything but ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    joined = b"".join(words)
    return (len(words), len(joined.decode("utf-8", "replace")), sum(map(joined.count, b"#*$%&|<>")),
            len(lines) - len(set(lines)), _repeat_words(words), len(lines))


def _measure(texts: pa.Array) -> pa.Array:
    rows = [measure_text(t) for t in byte_texts(texts)]
    columns = zip(*rows) if rows else [[] for _ in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def _failures(m: Column) -> dict[str, Column]:
    """When each rule fails, from the measurements ``m``. A text without words fails ``few_words`` only."""
    return {
        "few_words": m.n_words < 50,
        "repeated_phrases": 100 * m.n_repeat_words > 50 * m.n_words,
        "symbols": 10 * m.n_symbols > m.n_words,
        "word_length": (m.word_chars < 3 * m.n_words) | (m.word_chars > 12 * m.n_words),
        "repeated_lines": 100 * m.n_dup_lines > 30 * m.n_lines,
    }


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << RULES.index(r) for r in rules)


def rule_ledger(docs: DataFrame, text: str = "text", ledger: str = "ledger") -> DataFrame:
    """Add a struct column ``ledger``: every measurement and ``failed``, one bit per failed rule.

    All rows and columns of ``docs`` stay (a column named like ``ledger`` is
    replaced). A null or empty text has no words and fails ``few_words``. Equal
    texts get equal ledgers; an empty table stays empty.
    """
    measure = F.arrow_udf(_measure, ", ".join(f"{m} long" for m in MEASURES))
    measured = docs.withColumn(ledger, measure(F.col(f"`{text}`")))
    m = F.col(f"`{ledger}`")
    bits = [F.when(fails, F.lit(1 << RULES.index(r))).otherwise(F.lit(0)) for r, fails in _failures(m).items()]
    return measured.withColumn(ledger, m.withField("failed", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long")))


def passes(policy: str, ledger: str = "ledger") -> Column:
    """Whether a document passes a policy of ``POLICIES``."""
    return F.col(f"`{ledger}`.failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledgers: DataFrame, policy: str, ledger: str = "ledger") -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that only it rejects.

    Documents are first counted per set of failure bits (at most 2 to the
    number of rules), so the rules compare a handful of rows. The bits that all
    rejected documents share are in ``common_bits``, any bits beside the rule in ``any_bits``.
    """
    bits = (ledgers.select(F.col(f"`{ledger}`.failed").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits"))
            .groupBy("bits").agg(F.count(F.lit(1)).alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit"))
                                for r in POLICIES[policy]]))
    per_rule = bits.select("bits", "n", rules.alias("r")).where(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)
    return (per_rule.groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum("n").alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
                 F.bit_and("bits").alias("common_bits"), F.bit_or("bits").alias("any_bits")))
