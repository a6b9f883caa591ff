"""Turn mail-like messages with quoted replies into conversations without quotes.

Lines that begin with '>' quote earlier messages, one level for each mark. Quoted lines
are hashed in a normal form and joined to the message that first wrote them. The latest
message quoted at the first level is what a message replies to. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conceptspace.llm.common import numbered_columns, prepare

MARKS = r"^((?:[ \t]*>)*)"


def quote_level(line: Column) -> Column:
    """How many quote marks a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", ""))


def passage_hash(line: Column) -> Column:
    """Hash of a line without quote marks, case, and extra white space; null for a line without text."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def without_quotes(text: Column) -> Column:
    """The text's own lines; blank lines at its ends go too."""
    own = F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0)
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def link_replies(messages: DataFrame, conversation: str = "conv_id", position: str = "turn", text: str = "text") -> DataFrame:
    """``messages`` without quotes, with reply_to, thread, n_quoted and n_linked.

    reply_to is the position of the message that a message answers, null if it quotes none that is known. thread
    is the position of the message that its chain of replies starts from; ordered by (conversation, thread,
    position), every message follows what it answers. n_quoted counts quoted lines with text, n_linked those
    found in an earlier message, at any level.

    A quoted line belongs to the earliest message of the conversation that wrote it. Null texts are empty. Null
    conversations or positions are never linked. Rows that share both count as one message when others quote it, and each stays.
    """
    spark = messages.sparkSession
    prepare(spark)
    kept = [c for c in messages.columns if c not in ("reply_to", "thread", "n_quoted", "n_linked")]
    conversation, position, text = (f"c{kept.index(c)}" for c in (conversation, position, text))
    messages = numbered_columns(messages.select(*[F.col(f"`{c}`") for c in kept]))
    text_hash = F.xxhash64(text)  # tells rows at one position apart; equal ones have equal links
    rows = messages.select(F.col(f"`{conversation}`").alias("c"), F.col(f"`{position}`").alias("p"), text_hash.alias("k"),
                           F.col(f"`{text}`").alias("t")).where("t is not null")
    lines = (rows.select("c", "p", "k", F.posexplode(F.split("t", "\n")).alias("i", "line"))
             .select("c", "p", "k", (F.col("i") == 0).alias("begins"), quote_level(F.col("line")).alias("level"), passage_hash(F.col("line")).alias("h")))
    writers = lines.where("level = 0 and h is not null").groupBy("c", "h").agg(F.min("p").alias("writer"))
    # The first lines stay too: they count how many equal rows the quoted lines come from
    quoted = (lines.withColumn("level", F.when(F.col("h").isNotNull() & (F.col("level") > 0), F.col("level")))
              .where("begins or level is not null").groupBy("c", "p", "k", "h")
              .agg(F.min("level").alias("level"), F.count("level").alias("n"), F.count_if("begins").alias("copies")))
    known = F.col("writer") < F.col("p")
    links = (quoted.join(writers, ["c", "h"], "left").groupBy("c", "p", "k")
             .agg(F.max(F.when(known & (F.col("level") == 1), F.col("writer"))).alias("reply_to"), F.sum("copies").alias("copies"),
                  F.sum("n").alias("n"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("n_known")).where("n > 0")
             .select("c", "p", "k", "reply_to", F.expr("n div copies").alias("n_quoted"), F.expr("n_known div copies").alias("n_linked")).checkpoint())
    # Each round doubles how far a message sees up its chain of replies
    up = links.where("reply_to is not null").groupBy("c", "p").agg(F.max("reply_to").alias("top"))
    while True:
        higher = up.select("c", F.col("p").alias("top"), F.col("top").alias("above"))
        step = up.join(higher, ["c", "top"], "left").select("c", "p", F.coalesce("above", "top").alias("top"), F.col("above").isNotNull().alias("moved")).checkpoint()
        up = step.drop("moved")
        if not step.where("moved").limit(1).count():
            break
    found = (links.join(up.withColumnRenamed("p", "reply_to"), ["c", "reply_to"], "left")
             .select(F.col("c").alias("_c"), F.col("p").alias("_p"), F.col("k").alias("_k"), "reply_to", "n_quoted", "n_linked",
                     F.coalesce("top", "reply_to").alias("top")))
    return (messages.join(found, (F.col(f"`{conversation}`") == F.col("_c")) & (F.col(f"`{position}`") == F.col("_p")) & (text_hash == F.col("_k")), "left")
            .withColumn("thread", F.coalesce("top", F.col(f"`{position}`"))).withColumn(text, without_quotes(F.coalesce(F.col(f"`{text}`"), F.lit(""))))
            .select(*messages.columns, "reply_to", "thread", F.coalesce("n_quoted", F.lit(0)), F.coalesce("n_linked", F.lit(0)))
            .toDF(*kept, "reply_to", "thread", "n_quoted", "n_linked"))
