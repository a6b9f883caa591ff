"""Text normalization: clauses, tokens, stop words, part of speech and lemmas.

Tagging and lemmatizing are lexicon joins rather than per-row library calls.
The lexicons alone tell which tokens can have a lemma other than themselves, so
that table is made without reading the corpus, and texts are normalized in one
pass without a shuffle.  The lexicons are fixed-size lookup tables and are
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conceptspace.functions.text import clause_array, token_array, without_tail
from conceptspace.session import BROADCAST_ROW_LIMIT
from conceptspace.sources.tables import Lexicons

# Part-of-speech tag to word class, matched exactly on the upper-cased tag.
# Every other tag (VB, VBG, VBZ, NNS, JJR, JJS, ...) maps to the noun class.
TAG_TO_CLASS = {"JJ": "a", "NN": "n", "VBD": "v", "VBN": "v", "VBP": "v", "RB": "r"}
DEFAULT_TAG = "NN"
DEFAULT_CLASS = "n"
TOKENS_AT_ONCE = 1 << 18


def clause_split(docs: DataFrame, keep_tail: bool = True) -> DataFrame:
    """(doc_id, clause_no, clause): trimmed non-empty clauses, numbered from 0."""
    return docs.select("doc_id", F.posexplode(clause_array(F.col("text"), keep_tail))
                       .alias("clause_no", "clause"))


def tokenize(clauses: DataFrame) -> DataFrame:
    """(doc_id, clause_no, token_no, token): lower-case word tokens of each clause."""
    return clauses.select("doc_id", "clause_no",
                          F.posexplode(token_array(F.col("clause"))).alias("token_no", "token"))


def join_side(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast a lexicon side only when its size was checked."""
    return F.broadcast(df) if small else df


def stop_list(stop_words: DataFrame, small: bool = False) -> DataFrame:
    words = stop_words.select(F.col("word").alias("token")).where(F.col("token").isNotNull()).distinct()
    return join_side(words, small)


def stopword_filter(tokens: DataFrame, stop_words: DataFrame, small: bool = False) -> DataFrame:
    """Drop tokens equal to a stop word; positions of kept tokens are unchanged."""
    return tokens.join(stop_list(stop_words, small), "token", "left_anti").select(*tokens.columns)


def word_class(tag: F.Column, tag_map: dict[str, str] | None = None) -> F.Column:
    """The word class of a tag; ``tag_map`` replaces ``TAG_TO_CLASS``."""
    pairs = [F.lit(x) for kv in (TAG_TO_CLASS if tag_map is None else tag_map).items() for x in kv]
    if not pairs:
        return F.lit(DEFAULT_CLASS)
    mapping = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(mapping, F.upper(tag)), F.lit(DEFAULT_CLASS))


def pos_tag(distinct_tokens: DataFrame, pos_lexicon: DataFrame, small: bool = False,
            tag_map: dict[str, str] | None = None) -> DataFrame:
    """(token, tag, pos) for each distinct token, without context.

    The tag is the lexicon's most frequent one for the token, ties by the
    smaller tag; unknown tokens are tagged NN.
    """
    best = (pos_lexicon.groupBy("token")
            .agg(F.min(F.struct((-F.col("freq")).alias("nf"), F.col("tag").alias("tag"))).alias("b"))
            .select("token", F.col("b.tag").alias("lex_tag")))
    tagged = distinct_tokens.join(join_side(best, small), "token", "left")
    tag = F.coalesce(F.col("lex_tag"), F.lit(DEFAULT_TAG))
    return tagged.select("token", tag.alias("tag"), word_class(tag, tag_map).alias("pos"))


def lemmatize(token_pos: DataFrame, lex: Lexicons) -> DataFrame:
    """(token, pos, lemma) for each distinct (token, pos).

    Candidates are the token itself plus either its exception lemmas or, when
    it has none, its suffix-rule rewrites; only candidates listed in the
    dictionary under the same class count; the shortest counted candidate
    wins, ties by code point, and the token stands when none counts.
    """
    tp = token_pos.select("token", "pos").distinct()
    exc = join_side(lex.lemma_exceptions.select("token", "pos", "lemma").distinct(),
                    lex.is_small("lemma_exceptions"))
    rules = join_side(lex.suffix_rules.select(
        F.col("pos").alias("r_pos"), "suffix", F.coalesce(F.col("replacement"), F.lit("")).alias("replacement"))
        .distinct(), lex.is_small("suffix_rules"))
    dictionary = join_side(lex.lemma_dictionary.select(F.col("lemma").alias("cand"), "pos").distinct(),
                           lex.is_small("lemma_dictionary"))

    own = tp.select("token", "pos", F.col("token").alias("cand"))
    from_exc = tp.join(exc, ["token", "pos"]).select("token", "pos", F.col("lemma").alias("cand"))
    no_exc = tp.join(exc.select("token", "pos").distinct(), ["token", "pos"], "left_anti")
    from_rules = (no_exc.join(rules, (no_exc["pos"] == rules["r_pos"])
                              & no_exc["token"].endswith(rules["suffix"])
                              & (F.length(no_exc["token"]) > F.length(rules["suffix"])))
                  .select("token", "pos", F.concat(
                      F.expr("substring(token, 1, char_length(token) - char_length(suffix))"),
                      F.col("replacement")).alias("cand")))
    cands = own.unionByName(from_exc).unionByName(from_rules)
    counted = cands.join(dictionary, ["cand", "pos"], "left_semi")
    best = (counted.groupBy("token", "pos")
            .agg(F.min(F.struct(F.char_length("cand").alias("len"), F.col("cand").alias("cand"))).alias("b"))
            .select("token", "pos", F.col("b.cand").alias("best")))
    return (tp.join(best, ["token", "pos"], "left")
            .select("token", "pos", F.coalesce(F.col("best"), F.col("token")).alias("lemma")))


def token_lemmas(distinct_tokens: DataFrame, lex: Lexicons, tag_map: dict[str, str] | None = None) -> DataFrame:
    """(token, tag, pos, lemma) for each distinct kept token."""
    tagged = pos_tag(distinct_tokens, lex.pos_lexicon, lex.is_small("pos_lexicon"), tag_map)
    lemmas = lemmatize(tagged.select("token", "pos"), lex)
    return tagged.join(lemmas, ["token", "pos"]).select("token", "tag", "pos", "lemma")


def kept_token_stream(docs: DataFrame, stop_words: DataFrame, small: bool = False) -> DataFrame:
    """(doc_id, pos, token): every non-stop-word token of the whole text, in order.

    Clause cuts never change tokens when the tail is kept, so tokens are taken
    from the whole text at once.
    """
    toks = docs.select("doc_id", F.posexplode(token_array(F.col("text"))).alias("tpos", "token"))
    return toks.join(stop_list(stop_words, small), "token", "left_anti")


def inflected_tokens(lex: Lexicons) -> DataFrame:
    """(token): every token that an exception or a suffix rule can turn into another word.

    Rules are applied backwards to the dictionary, so the size depends on the lexicons alone.
    """
    rules = join_side(lex.suffix_rules.select("pos", "suffix", F.coalesce("replacement", F.lit("")).alias("replacement")).distinct(),
                      lex.is_small("suffix_rules"))
    words = (lex.lemma_dictionary.join(rules, "pos")
             .where(F.endswith("lemma", "replacement") & (F.char_length("lemma") > F.char_length("replacement"))))
    stem = F.expr("substring(lemma, 1, char_length(lemma) - char_length(replacement))")
    return (words.select(F.concat(stem, "suffix").alias("token"))
            .unionByName(lex.lemma_exceptions.select("token")).distinct())


def token_changes(lex: Lexicons, lemmatize_terms: bool = True, tag_map: dict[str, str] | None = None) -> DataFrame:
    """(token, term) for the tokens that don't stand for themselves; the term of a stop word is null."""
    stops = lex.stop_words.select(F.col("word").alias("token")).where(F.col("token").isNotNull()).distinct()
    dropped = stops.select("token", F.lit(None).cast("string").alias("term"))
    if not lemmatize_terms:
        return dropped
    lemmas = token_lemmas(inflected_tokens(lex), lex, tag_map).where(F.col("lemma") != F.col("token"))
    return lemmas.join(stops, "token", "left_anti").select("token", F.col("lemma").alias("term")).unionByName(dropped)


def _list_ends(lists: pa.Array) -> np.ndarray:
    """How many tokens there are up to the end of each list."""
    return np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))


def _pieces(ends: np.ndarray) -> list[tuple[int, int]]:
    """(first, end) of runs of lists that hold about TOKENS_AT_ONCE tokens each."""
    cuts = (np.flatnonzero(np.diff(ends // TOKENS_AT_ONCE)) + 1).tolist()
    return list(zip([0, *cuts], [*cuts, len(ends)]))


def replace_tokens(lists: pa.Array, tokens: pa.Array, terms: pa.Array) -> pa.Array:
    """Replace each of ``tokens`` in the lists by its term, or drop it if the term is null; other tokens stay.

    Lists are taken TOKENS_AT_ONCE tokens at a time, so that only the result is held beside them.
    """
    ends = _list_ends(lists)
    parts = []
    for start, stop in _pieces(ends):
        some = lists.slice(start, stop - start)
        flat = some.flatten()
        at = pc.index_in(flat, value_set=tokens)
        found = pc.if_else(at.is_valid(), terms.take(at), flat)
        before = np.concatenate([[0], np.cumsum(found.is_valid().to_numpy(zero_copy_only=False))])
        places = np.concatenate([[0], ends[start:stop] - (ends[start - 1] if start else 0)])
        parts.append(pa.ListArray.from_arrays(pa.array(before[places], pa.int32()), found.drop_null()))
    return parts[0] if len(parts) == 1 else pa.concat_arrays(parts)


def replaced_tokens(changes: pa.Table):
    """A function for ``mapInArrow`` that replaces the tokens in ``terms`` by their terms and drops those without one.

    It passes on some documents at a time, so that a task never holds the results of a whole batch beside it.
    """
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("terms")
            lists = batch.column(place)
            known = [changes[c].combine_chunks().cast(lists.type.value_type) for c in ("token", "term")]
            for start, stop in _pieces(_list_ends(lists)):
                some = batch.slice(start, stop - start)
                yield some.set_column(place, "terms", replace_tokens(some.column(place), *known).cast(lists.type))
    return replace


def normalize_documents(docs: DataFrame, lex: Lexicons, lemmatize_terms: bool = True,
                        keep_columns: tuple[str, ...] = ("category",), keep_tail: bool = True,
                        tag_map: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, *keep_columns, terms): each document's lemmas in text order with repeats.

    Documents without any kept token get an empty array.  With
    ``lemmatize_terms=False`` the terms are the kept tokens themselves. Without
    ``keep_tail``, what follows a text's last clause delimiter has no terms.
    Lexicons too large to send to every task are joined token by token instead.
    """
    text = F.col("text") if keep_tail else without_tail(F.col("text"))
    tokens = docs.select("doc_id", *keep_columns, token_array(text).alias("terms"))
    key = (lemmatize_terms, tag_map and tuple(sorted(tag_map.items())))
    if key not in lex.changes:
        found = token_changes(lex, lemmatize_terms, tag_map).limit(BROADCAST_ROW_LIMIT + 1).toArrow()
        lex.changes[key] = found if found.num_rows <= BROADCAST_ROW_LIMIT else None
    if lex.changes[key] is not None:
        return tokens.mapInArrow(replaced_tokens(lex.changes[key]), tokens.schema)
    placed = tokens.select("doc_id", F.posexplode("terms").alias("at", "token"))
    changes = token_changes(lex, lemmatize_terms, tag_map).withColumn("changed", F.lit(True))
    terms = (placed.join(changes, "token", "left")
             .select("doc_id", "at", F.when(F.col("changed"), F.col("term")).otherwise(F.col("token")).alias("term"))
             .where(F.col("term").isNotNull())
             .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("at", "term")))["term"].alias("terms")))
    return (tokens.drop("terms").join(terms, "doc_id", "left")
            .withColumn("terms", F.coalesce("terms", F.array().cast("array<string>"))))
