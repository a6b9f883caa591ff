"""Declared schemas and readers for the parquet tables the engine consumes.

Every table is read with its schema declared, so no inference pass runs and
column pruning reaches the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "wiki_revisions": (
        "rev_id bigint, page_id bigint, parent_id bigint, rev_ts timestamp, "
        "contributor_id bigint, contributor_name string, minor boolean, comment string, "
        "text_bytes bigint, text string, loaded_at timestamp"
    ),
    "wiki_pages": (
        "page_id bigint, ns int, title string, redirect_title string, category string, "
        "exported_at timestamp"
    ),
    "wiki_categories": (
        "category_id int, category string, display_name string, export_file string, "
        "exported_at timestamp"
    ),
    "stop_words": "word string",
    "pos_lexicon": "token string, tag string, freq bigint",
    "lemma_exceptions": "token string, pos string, lemma string",
    "suffix_rules": "pos string, suffix string, replacement string",
    "lemma_dictionary": "lemma string, pos string",
    "search_requests": "request_id bigint, asked_at timestamp, query_text string",
    "term_pair_requests": "request_id bigint, asked_at timestamp, term_a string, term_b string",
    "doc_pair_requests": (
        "request_id bigint, asked_at timestamp, page_a bigint, category_a string, "
        "page_b bigint, category_b string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Lexicons:
    """The stop list and the lexicons that stand in for a tagger and lemmatizer.

    All five tables are fixed-size lookup data (a few thousand rows), so
    joins against them are broadcast.
    """

    def __init__(self, stop_words: DataFrame, pos_lexicon: DataFrame,
                 lemma_exceptions: DataFrame, suffix_rules: DataFrame,
                 lemma_dictionary: DataFrame):
        self.stop_words = stop_words
        self.pos_lexicon = pos_lexicon
        self.lemma_exceptions = lemma_exceptions
        self.suffix_rules = suffix_rules
        self.lemma_dictionary = lemma_dictionary
        self._small: dict[str, bool] = {}
        #: Tokens that the lexicons drop or replace, kept by ``normalize_documents`` per settings.
        self.changes: dict = {}

    def is_small(self, name: str) -> bool:
        """Whether a count (taken once per table) proves the table small enough to broadcast."""
        from conceptspace.session import BROADCAST_ROW_LIMIT
        if name not in self._small:
            self._small[name] = getattr(self, name).count() <= BROADCAST_ROW_LIMIT
        return self._small[name]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Lexicons":
        return cls(*(read_table(spark, data_dir, n) for n in (
            "stop_words", "pos_lexicon", "lemma_exceptions", "suffix_rules", "lemma_dictionary")))
