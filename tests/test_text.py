"""Clause splitting, tokenizing, lexicon tagging and lemmatizing, markup removal."""

import os

import pytest
from pyspark.sql import functions as F

from conceptspace.functions.text import html_visible_text, wiki_plain_text
from conceptspace.operators import normalize as N
from conceptspace.operators.weighting import hashing_tf
from conceptspace.sources.tables import Lexicons

# Made up for the test.
F2 = [
    (1, "Dust, smog. Bad air"),
    (2, "no delimiter"),
    (3, "PM2.5 rose!"),
    (4, "Wait... what?"),
    (5, "Élan x_y don't H₂O."),
    (6, "The of and."),
    (7, ""),
    (8, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(F2, "doc_id bigint, text string")


def _clauses(df):
    out = {}
    for r in df.orderBy("doc_id", "clause_no").collect():
        out.setdefault(r["doc_id"], []).append(r["clause"])
    return out


def test_clauses_without_tail(docs):
    got = _clauses(N.clause_split(docs, keep_tail=False))
    assert got == {1: ["Dust", "smog"], 3: ["PM2", "5 rose"], 4: ["Wait", "what"],
                   5: ["Élan x_y don't H₂O"], 6: ["The of and"]}


def test_clauses_with_tail(docs):
    got = _clauses(N.clause_split(docs))
    assert got[1] == ["Dust", "smog", "Bad air"]
    assert got[2] == ["no delimiter"]
    assert 7 not in got and 8 not in got


def test_clause_trim_is_unicode(spark):
    df = spark.createDataFrame([(1, "　 a b , c\t")], "doc_id bigint, text string")
    assert _clauses(N.clause_split(df)) == {1: ["a b", "c"]}


def test_tokens(docs):
    toks = N.tokenize(N.clause_split(docs))
    got = {}
    for r in toks.orderBy("doc_id", "clause_no", "token_no").collect():
        got.setdefault(r["doc_id"], []).append(r["token"])
    assert got[3] == ["pm2", "5", "rose"]
    assert got[5] == ["élan", "x_y", "don", "t", "h₂o"]
    assert got[1] == ["dust", "smog", "bad", "air"]


def test_stopwords_keep_positions(spark, docs):
    stop = spark.createDataFrame([("the",), ("of",), ("and",), ("the",), ("don't",)], "word string")
    toks = N.tokenize(N.clause_split(docs))
    kept = N.stopword_filter(toks, stop).where("doc_id = 5 or doc_id = 6").orderBy("doc_id", "token_no").collect()
    assert [(r["doc_id"], r["token_no"], r["token"]) for r in kept] == [
        (5, 0, "élan"), (5, 1, "x_y"), (5, 2, "don"), (5, 3, "t"), (5, 4, "h₂o")]


@pytest.fixture(scope="module")
def lex(spark):
    return Lexicons(
        spark.createDataFrame([("the",), ("of",), ("and",)], "word string"),
        spark.createDataFrame([("cities", "NNS", 5), ("mice", "NNS", 5), ("polluted", "VBD", 5),
                               ("running", "VBG", 5), ("running", "NN", 2), ("fast", "RB", 3),
                               ("fast", "JJ", 3)], "token string, tag string, freq bigint"),
        spark.createDataFrame([("mice", "n", "mouse"), ("running", "v", "run")], "token string, pos string, lemma string"),
        spark.createDataFrame([("n", "s", ""), ("n", "ies", "y"), ("v", "ed", "e"), ("v", "ed", "")],
                              "pos string, suffix string, replacement string"),
        spark.createDataFrame([("city", "n"), ("mouse", "n"), ("pollute", "v"), ("run", "v")],
                              "lemma string, pos string"))


def test_tags_and_classes(spark, lex):
    toks = spark.createDataFrame([("running",), ("fast",), ("xyzzy",), ("polluted",)], "token string")
    got = {r["token"]: (r["tag"], r["pos"]) for r in N.pos_tag(toks, lex.pos_lexicon).collect()}
    assert got == {"running": ("VBG", "n"), "fast": ("JJ", "a"), "xyzzy": ("NN", "n"), "polluted": ("VBD", "v")}


@pytest.mark.parametrize("limit", [2_000_000, 0])
def test_lemmatized_sentence(spark, lex, monkeypatch, limit):
    """Also where the lexicons are too large to send to every task."""
    monkeypatch.setattr(N, "BROADCAST_ROW_LIMIT", limit)
    monkeypatch.setattr(lex, "changes", {})
    df = spark.createDataFrame([(1, "The cities, mice and polluted running xyzzy."), (2, "of the"), (3, None), (4, "Cities cities of mice")],
                               "doc_id bigint, text string")
    found = N.normalize_documents(df, lex, keep_columns=())
    assert ("Exchange" in found._jdf.queryExecution().executedPlan().toString()) == (limit == 0)
    assert {r["doc_id"]: r["terms"] for r in found.collect()} == {
        1: ["city", "mouse", "pollute", "running", "xyzzy"], 2: [], 3: [], 4: ["city", "city", "mouse"]}


def test_lexicons_name_every_token_with_another_lemma(spark, data_root):
    lex = Lexicons.read(spark, os.path.join(data_root, "odd"))
    endings = [r.suffix for r in lex.suffix_rules.collect()]
    words = {r.lemma for r in lex.lemma_dictionary.collect()} | {r.token for r in lex.lemma_exceptions.collect()}
    tokens = {w[:n] + e for w in words for n in range(max(1, len(w) - 3), len(w) + 1) for e in ["", *endings]}
    lemmas = N.token_lemmas(spark.createDataFrame([(t,) for t in tokens], "token string"), lex)
    changed = {r.token for r in lemmas.where("lemma != token").collect()}
    assert changed and changed <= {r.token for r in N.inflected_tokens(lex).collect()}


def test_lemma_rules_prefer_shortest(spark, lex):
    tp = spark.createDataFrame([("cities", "n"), ("s", "n"), ("mice", "v")], "token string, pos string")
    got = {r["token"]: r["lemma"] for r in N.lemmatize(tp, lex).collect()}
    assert got == {"cities": "city", "s": "s", "mice": "mice"}


def test_wiki_markup(spark):
    # Made-up markup for the test.
    raw = ("Intro &amp;nbsp;text<!-- hidden --> with<ref name=a>cite</ref> refs<ref name=b/> "
           "{{outer {{inner}} tpl}}[[Target|label]] and [[Plain]] [[Category:Hidden]]\n"
           "{| class=x\n|-\n| valign=top | cell\n|}\n'''bold'''\n== Head ==\n<b>tag</b>")
    df = spark.createDataFrame([(1, raw), (2, None)], "rev_id bigint, text string")
    got = {r["rev_id"]: r["t"] for r in df.select("rev_id", wiki_plain_text(F.col("text")).alias("t")).collect()}
    assert got[2] is None
    assert got[1] == "Intro text with refs label and Plain bold Head tag"


def test_nested_wiki_markup(spark):
    # Made-up markup for the test.
    cases = {"a {{math|x^{2}}} b": "a b", "a {{x|{{y}}}} b": "a b", "a {{x { y}} b": "a b",
             "see [[File:a.jpg|thumb|by [[Dust]] here]] now": "see now", "[[A|b [[c]] d]]": "b c d"}
    df = spark.createDataFrame(list(cases.items()), "raw string, want string")
    assert all(r.t == r.want for r in df.select("want", wiki_plain_text(F.col("raw")).alias("t")).collect())


def test_html_text(spark):
    html = ("<html><head><style>p {}</style><SCRIPT>var s='</p>';</script></head>"
            "<body><!-- c --><p>Caf&eacute;&nbsp;au   lait</p>\n<div>x &amp;amp; y</div></body></html>")
    df = spark.createDataFrame([(1, html), (2, None), (3, "<p></p>"), (4, "<p>a</p><p>b</p> &lt;i&gt;")],
                               "page_id bigint, html string")
    got = {r["page_id"]: r["t"] for r in df.select("page_id", html_visible_text(F.col("html")).alias("t")).collect()}
    assert got == {1: "Café au lait x &amp; y", 2: None, 3: "", 4: "ab <i>"}


def test_hashing_counts_terms_in_murmur_buckets(spark):
    # 32-bit MurmurHash3 (x86, seed 42) of the UTF-8 bytes, modulo 262144
    buckets = {'abc': 204392, 'abcd': 58828, 'h₂o': 150990, 'x': 130154, 'élan': 71876}
    norm = spark.createDataFrame([(0, ["abc", "abc", "x"]), (1, []), (2, list(buckets))], "doc_id bigint, terms array<string>")
    rows = {(r["doc_id"], r["bucket"]): r["tf"] for r in hashing_tf(norm).collect()}
    assert rows == {(0, buckets["abc"]): 2, (0, buckets["x"]): 1} | {(2, b): 1 for b in buckets.values()}
