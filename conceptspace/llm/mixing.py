"""Mix sources of documents to target weights.

The words of each source form one stream, cut into blocks of fixed length. A
source's target says how many blocks the mix takes from it: whole passes over
the stream first, then a part of one more. Every pass visits the blocks in a
pseudorandom order of its own. All steps are DataFrame functions; texts are not moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conceptspace.llm.common import numbered_columns, prepare, row_hash
from conceptspace.operators.numbering import dense_number

WORD = r"[^\x20\x09-\x0D]+"
ROWS_AT_ONCE = 50_000  # documents that one running sum goes over
SLOTS_AT_ONCE = 4096   # slots made from one row


def shuffled_index(x: Column, n: Column, key: Column, rounds: int = 32) -> Column:
    """Place ``x`` takes in a pseudorandom permutation of 0..n-1 (the swap-or-not shuffle).

    Each round pairs the indices around a keyed sum and swaps a pair on a keyed bit,
    so the map is one-to-one for every n and needs no table.
    """
    size = F.greatest(n, F.lit(1))

    def swap(at: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), size) - at, size)
        return F.when(F.xxhash64(F.greatest(at, partner), key, r) % 2 == 0, partner).otherwise(at)
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), x.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """(source, source_no, source_size, target) from rows of (source, size).

    Sources are ordered by code point, null last, and take ``weights`` in turn. The
    targets add up to all words. None is above ``max_repeats`` times its source's
    size; what is cut off goes to the others by weight, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = dense_number(totals, [F.col("source").isNull().cast("int"), F.col("source")], "source_no")
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = numbered.withColumn("weight", w).checkpoint()
    most, share = max_repeats * F.col("source_size"), 0.0
    while True:
        over = most <= share * F.col("weight")
        fixed, open_weight, words = sources.agg(
            F.sum(F.when(over, most).otherwise(0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight"))),
            F.sum("source_size")).first()
        grown = (words - fixed) / open_weight if open_weight else share
        if grown <= share:
            break
        share = grown
    return sources.select("source", "source_no", "source_size",
                          F.least(most.cast("double"), share * F.col("weight")).alias("target"))


def place_documents(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add source_no, the source's size and target, and ``first``: the document's first word in its source's stream.

    Running sums go over small groups of documents; the groups' totals give their offsets, so a
    source with most of the documents isn't one task.
    """
    groups = max(1, sizes.count() // ROWS_AT_ONCE)
    rows = (sizes.join(F.broadcast(sources) if sources.count() < 10_000 else sources,
                       sizes.source.eqNullSafe(sources.source)).drop(sources.source)
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(groups))))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    offset = F.coalesce(F.sum("words").over(before.partitionBy("source_no").orderBy("part")), F.lit(0))
    inner = F.coalesce(F.sum("size").over(before.partitionBy("source_no", "part").orderBy("doc_id", "size")), F.lit(0))
    return (rows.withColumn("inner", inner)
            .join(parts.select("source_no", "part", offset.alias("offset")), ["source_no", "part"])
            .withColumn("first", F.col("offset") + F.col("inner")).drop("part", "offset", "inner"))


def draw_slots(sources: DataFrame, block: int, shard_words: int, seed: int) -> DataFrame:
    """(source_no, pass, shard, block, words): each block that the mix takes, once for each time.

    Every slot is thrown at an output shard by a keyed hash. So the counts of the
    sources in a shard are a multinomial draw at the target weights, and the sums over
    all shards meet the targets exactly. The last slot of a source may take part of its block.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    shards = max(1, -(-total // shard_words))
    take, size, whole = F.round("target").cast("long"), F.greatest("source_size", F.lit(1)), F.col("source_size")
    s = (sources.where("source_size > 0").withColumn("rest", take % size).withColumn("passes", F.floor(take / size))
         .withColumn("full", F.floor(whole / block)).withColumn("blocks", F.ceil(whole / block))
         .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block)).where("slots > 0"))
    chunks = s.withColumn("lo", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOTS_AT_ONCE).cast("long"))))
    slots = (chunks.repartition("source_no", "lo")
             .withColumn("slot", F.explode(F.sequence("lo", F.least(F.col("lo") + SLOTS_AT_ONCE, F.col("slots")) - 1)))
             .withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))).withColumn("at", F.col("slot") % F.col("blocks")))
    key = F.xxhash64(F.lit(seed), "source_no", "pass")
    left = F.when(F.col("pass") < F.col("passes"), F.lit(block)).otherwise(F.col("rest") - F.col("at") * block)
    return slots.select(
        "source_no", "pass", F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.lit(shards)).alias("shard"),
        F.when(F.col("at") < F.col("full"), shuffled_index(F.col("at"), F.col("full"), key))
        .otherwise(F.col("at")).alias("block"),  # a short last block keeps its place, so all before it are full
        F.least(left, F.lit(block)).alias("words"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, block: int = 1024,
        shard_words: int = 1 << 20, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Mix all documents to target weights; returns (documents, segments).

    documents: one row per row of ``docs`` with doc_id, size (words of the text), source_no,
    source_size, target and ``first``, its first word in the source's stream.
    segments: (source_no, first, pass, shard, block, from_word, words), a run of a document's words that the mix takes;
    words are counted from 0 in the document. A word is taken once per pass at most.

    Null and empty texts have size 0 and no segments. Null is a source of its own, the last one.
    Rows that share a doc_id count as documents of their own. Two runs over the same rows agree.
    """
    prepare(docs.sparkSession)
    sizes = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").cast("string").alias("source"),
                        F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")
                        ).checkpoint()
    sources = source_targets(sizes, weights, max_repeats).checkpoint()
    placed = place_documents(sizes, sources).checkpoint()
    parts = placed.where("size > 0").select(
        "source_no", "first", "size",
        F.explode(F.sequence(F.floor(F.col("first") / block), F.floor((F.col("first") + F.col("size") - 1) / block))).alias("block"))
    begins = F.greatest(F.col("first"), F.col("block") * block)
    ends = F.least(F.col("first") + F.col("size"), F.col("block") * block + F.col("words"))
    segments = (parts.join(draw_slots(sources, block, shard_words, seed), ["source_no", "block"]).where(ends > begins)
                .select("source_no", "first", "pass", "shard", "block", (begins - F.col("first")).alias("from_word"),
                        (ends - begins).alias("words")))
    return placed, segments


def words_taken(placed: DataFrame, segments: DataFrame) -> DataFrame:
    """The documents of ``mix`` with ``taken``: how many words the mix takes of each, repeats counted, and n_shards: to how many output shards."""
    taken = (segments.groupBy("source_no", F.col("first").alias("at"))
             .agg(F.sum("words").alias("words"), F.size(F.collect_set("shard")).cast("long").alias("n_shards")))
    held = placed.size > 0  # an empty document starts where the next one does
    return (placed.join(taken, held & (placed.source_no == taken.source_no) & (placed["first"] == taken["at"]), "left")
            .select(placed["*"], F.coalesce("words", F.lit(0)).alias("taken"), F.coalesce("n_shards", F.lit(0)).alias("n_shards")))


def mixed_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                into: str | None = None, **options) -> DataFrame:
    """``docs`` as the mix holds them: one row per document and pass, its text cut to the words taken.

    With ``into``, the output shard that each block was drawn for is added under that name, and a document has a row for each.

    Other columns stay. A document taken whole keeps its text as it is; of one taken in part, the
    words of neighbouring blocks stay together with the white space behind them. Documents that
    the mix doesn't take are absent. Rows whose id is null or shared count as documents of their own.
    """
    rows = numbered_columns(docs)
    doc_id, text, source = (f"c{docs.columns.index(c)}" for c in (doc_id, text, source))
    rows = rows.withColumn("_row", row_hash(rows))
    named = rows.withColumn("_name", F.struct(F.col(doc_id).alias("id"), F.col("_row").alias("row")))
    placed, segments = mix(named, "_name", text, source, **options)
    shard = ["shard"] if into else []
    runs = (segments.groupBy("source_no", "first", "pass", *shard)
            .agg(F.sum("words").alias("_words"), F.sort_array(F.collect_list(F.struct("from_word", "words"))).alias("_runs"))
            .join(placed.select("source_no", "first", "size", F.col("doc_id.row").alias("_row")).where("size > 0"), ["source_no", "first"])
            .select("_row", "_words", "_runs", F.col("size").alias("_size"), *shard))
    words = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), F.lit(1))
    pieces = F.transform("_runs", lambda r: F.array_join(F.slice(words, (r.from_word + 1).cast("int"), r["words"].cast("int")), ""))
    cut = F.when(F.col("_words") == F.col("_size"), F.col(f"`{text}`")).otherwise(F.array_join(pieces, ""))
    # Equal rows have runs of their own, so one copy of the text serves them all
    return rows.dropDuplicates(["_row"]).join(runs, "_row").withColumn(text, cut).select(*[f"c{i}" for i in range(len(docs.columns))], *shard).toDF(*docs.columns, *[into] * len(shard))


def write_mix(docs: DataFrame, path: str, **options) -> None:
    """Write the mix of ``docs`` with one folder per output shard, whose sources are a multinomial draw at their target weights."""
    mixed = mixed_texts(docs, into="shard", **options)
    mixed.repartition("shard", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]) % 8).write.partitionBy("shard").parquet(path)
