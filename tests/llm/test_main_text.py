"""Main text of made-up web pages."""

import html.parser
import os

import pytest

from conceptspace.llm.main_text import extract_text, main_text

LONG = "The river rose for three days and the old bridge did not hold, so the village moved its market up the hill."


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("<p>", ""),
    ("<nav><a>Home</a></nav><article><h1>A&amp;B</h1><p>One<b>two</b>\n three<br>4 &lt;b&gt;<p>Short.</article><footer>x</footer>", "A&B Onetwo three 4 <b> Short."),
    ("<header><h1>Site</h1></header><main><div class='breadcrumb'>Up</div><p>Text.</p><form>Name <input></form></main><aside>More</aside>", "Text."),
    ("<article><header class=x><h2>Title</h2><p>By someone</p></header><div class='page-header'>Part 1</div><p>Body</p>"
     "<section id='comments'><article>Nice!</article></section><p>End</p></article>", "Title Part 1 Body End"),
    ("<article><p>Body</p><article><p>I disagree</p></article></article>", "Body"),
    ("<form action=/><article><p>Inside a form</p></article></form>", "Inside a form"),
    ("<article>a<script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>no</p> -->b<div hidden>c</div><div class='cookie-notice'>d</div>e</article>", "ab e"),
    ("<article><p title='a > b'>x</p><table><tr><td>1</td><td>2</td></tr></table><pre>a\n  b</pre>\xa0</article>", "x 1 2 a b"),
    ("<div class=with-sidebar><ul><li><a>Home</a><li><a>News of the day and all that happened in this small town of ours, every hour</a></ul>"
     f"<h1>Flood</h1><p>{LONG}</p><p>Yes.</p><div class=ad>Buy!</div></div><div>(c) us</div>", f"Flood {LONG} Yes."),
    ("<article><nav>never closed<p>Text</p></article>", "never closed Text"),
])
def test_pages(page, text):
    assert main_text(page) == text


def test_rows_and_columns_stay(spark):
    rows = [(1, None, "a"), (1, f"<article>{'<p>word </p>' * 30_000}</article>", "b"), (None, "<article>x</article>", None), (None, "<article>x</article>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, lines string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "html", "lines", "text"]
    assert sorted(len(r.text) for r in found.collect()) == [0, 1, 1, 5 * 30_000 - 1]
    assert extract_text(pages.limit(0)).count() == 0


class Article(html.parser.HTMLParser):
    """Text inside the article element, by the standard library's parser."""

    def __init__(self, page):
        super().__init__()
        self.inside, self.parts = False, []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        self.parts.append("" if tag == "b" else " ")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        self.handle_starttag(tag if tag == "b" else "p", ())

    def handle_data(self, data):
        self.parts.append(data if self.inside else "")


def test_pages_of_the_tables(spark, data_root):
    for r in extract_text(spark.read.parquet(os.path.join(data_root, "odd", "pages.parquet"))).collect():
        assert r.text == " ".join("".join(Article(r.html or "").parts).split())
