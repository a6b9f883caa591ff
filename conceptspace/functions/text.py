"""Text column expressions: clauses, tokens, white space, markup and entities.

Everything here is a built-in Spark expression evaluated inside the JVM,
except HTML entity decoding, which needs the full HTML5 entity table and runs
as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A token is a maximal run of Unicode letters, Unicode numbers (any N
# category) and the underscore; everything else separates tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
NON_TOKEN_PATTERN = r"[^\p{L}\p{N}_]+"
# Clause delimiters: every occurrence of one of these characters cuts.
CLAUSE_DELIMITERS = r"[.,!?]"
# Unicode white space (the White_Space property, not only ASCII blanks).
WHITE_SPACE = r"\p{IsWhite_Space}"


def unicode_trim(col: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(col, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def collapse_white_space(col: Column) -> Column:
    """Turn every white-space run into one space and trim the ends."""
    return unicode_trim(F.regexp_replace(col, rf"{WHITE_SPACE}+", " "))


def clause_array(text: Column, keep_tail: bool = True) -> Column:
    """Trimmed, non-empty clauses of ``text`` in order, as an array.

    With ``keep_tail=False`` the piece after the last delimiter is discarded
    before trimming, so a text without a delimiter has no clause.  A null
    text gives an empty array.
    """
    pieces = F.split(F.coalesce(text, F.lit("")), CLAUSE_DELIMITERS, -1)
    if not keep_tail:
        pieces = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    trimmed = F.transform(pieces, lambda p: unicode_trim(p))
    return F.filter(trimmed, lambda p: F.length(p) > 0)


def without_tail(text: Column) -> Column:
    """The text up to its last clause delimiter; empty if it has none."""
    tail = F.substring_index(F.translate(text, ",!?", "..."), ".", -1)
    return F.substring(text, F.lit(1), F.length(text) - F.length(tail))


def token_array(text: Column) -> Column:
    """Lower-case word tokens of ``text`` in order (empty for null text).

    Runs are found first and then lower-cased by full Unicode rules, so a
    letter whose lower case form gains a combining mark stays in its token.
    """
    # Splitting on runs of non-token characters yields exactly the token runs
    # (plus empty pieces at the ends, dropped), and is cheaper than extracting them.
    pieces = F.split(F.coalesce(text, F.lit("")), NON_TOKEN_PATTERN)
    return F.transform(F.filter(pieces, lambda t: t != ""), lambda t: F.lower(t))


def has_clause_delimiter(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(CLAUSE_DELIMITERS)


def has_non_ascii(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(r"[^\x00-\x7F]")


@F.pandas_udf(T.StringType())
def decode_entities_once(s: pd.Series) -> pd.Series:
    """Decode HTML character references one time (HTML5 entity table)."""
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


def _decode_until_stable(v: str) -> str:
    while "&" in v:
        d = html.unescape(v)
        if d == v:
            return d
        v = d
    return v


@F.pandas_udf(T.StringType())
def decode_entities_fully(s: pd.Series) -> pd.Series:
    """Decode HTML character references repeatedly until none is left."""
    return s.map(lambda v: _decode_until_stable(v) if isinstance(v, str) else v)


# Wiki markup: innermost templates hold no other template; single braces in them come in pairs, or else stray.
_INNER_TEMPLATE = r"\{\{(?:[^{}]|\{[^{}]*\})*\}\}"
_STRAY_BRACE_TEMPLATE = r"\{\{(?:(?!\{\{|\}\}).)*\}\}"
_INNER_LINK = r"\[\[([^\[\]]*)\]\]"


@F.pandas_udf(T.StringType())
def strip_templates(s: pd.Series) -> pd.Series:
    """Remove ``{{...}}`` templates innermost first until none remain."""
    import re
    pat, stray = re.compile(_INNER_TEMPLATE, re.S), re.compile(_STRAY_BRACE_TEMPLATE, re.S)

    def strip(v):
        if not isinstance(v, str):
            return v
        while "{{" in v:
            w = pat.sub("", v)
            if w == v:
                w = stray.sub("", v)
            if w == v:
                return w
            v = w
        return v

    return s.map(strip)


@F.pandas_udf(T.StringType())
def unwrap_links(s: pd.Series) -> pd.Series:
    """Replace ``[[target|label]]`` by its label and ``[[target]]`` by the target, innermost first until none
    remain; links whose target has a namespace prefix go, with what they hold."""
    import re
    pat = re.compile(_INNER_LINK)

    def shown(m):
        target, bar, label = m[1].partition("|")
        return "" if ":" in target else label if bar else target

    def unwrap(v):
        while isinstance(v, str) and (w := pat.sub(shown, v)) != v:
            v = w
        return v

    return s.map(unwrap)


def html_visible_text(raw: Column) -> Column:
    """Visible text of an HTML page.

    Script and style blocks go first (shortest block, tag names in any case),
    since scripts may contain tag-like text; then comments, then every
    remaining tag; entities are decoded once and white space collapsed.
    """
    t = F.regexp_replace(raw, r"(?is)<script\b[^>]*>.*?</script\s*>", "")
    t = F.regexp_replace(t, r"(?is)<style\b[^>]*>.*?</style\s*>", "")
    t = F.regexp_replace(t, r"(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, r"(?s)<[^>]*>", "")
    t = decode_entities_once(t)
    return collapse_white_space(t)


def wiki_plain_text(raw: Column) -> Column:
    """Strip wiki and HTML markup from a revision body.

    Steps, in order: decode entities until stable; drop comments; drop
    ``<ref>`` elements with their content; drop other tags; drop templates
    innermost first; unwrap links (``[[t|label]]`` to label, ``[[t]]`` to t,
    namespaced targets removed); drop table lines; drop bold/italic quote runs
    and heading marks; collapse white space.  A null body stays null.
    """
    t = decode_entities_fully(raw)
    t = F.regexp_replace(t, r"(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, r"(?is)<ref\b[^>]*/>", "")
    t = F.regexp_replace(t, r"(?is)<ref\b[^>]*>.*?</ref\s*>", "")
    t = F.regexp_replace(t, r"(?s)<[^>]*>", "")
    t = strip_templates(t)
    t = unwrap_links(t)
    t = F.regexp_replace(t, r"(?m)^[ \t]*(\{\||\|-|\|\}|\|).*$", "")
    t = F.regexp_replace(t, r"''+", "")
    t = F.regexp_replace(t, r"(?m)^[ \t]*=+|=+[ \t]*$", "")
    return collapse_white_space(t)
