"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block becomes a line; menus, adverts, forms and other page furniture leave blank
lines. Text lengths are then summed over a few neighbouring lines. The main text begins where these sums surge
and ends where they dive to nothing; what lies between is kept whole.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conceptspace.llm.common import prepare

WINDOW = 3   # lines that one sum goes over
SURGE = 80   # characters outside links in a window where main text begins, on pages that don't mark their article

TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|svg|iframe)\b .*? (?:</\1\s*>|\Z)
    | <[!?][^>]*>
    | <(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | </?[a-z][^>]*>""", re.S | re.I | re.X)
# Elements inside a line; all others begin a new one
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark math q ruby rb rp rt s samp small "
             "span strike strong sub sup time tt u var wbr".split())
FURNITURE = set("nav footer aside menu dialog button select label fieldset object audio video canvas map head".split())
# Names of classes, ids and roles that give page furniture away
NAMES = set("ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs comment comments commentlist "
            "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header login masthead menu modal nav navbar "
            "navigation newsletter notice notices notification pager pagination popup promo promotion recommended related replies "
            "search share sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget".split())
MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
ABOUT_OTHERS = re.compile(r"^(?:has|with|no|without|after|before)[-_]", re.I)  # "with-sidebar" is not a sidebar
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def furniture_names(attributes: str) -> set[str]:
    """What page furniture an element's class, id or role names; also whether it is hidden."""
    if not attributes:
        return set()
    names = " ".join("".join(m) for m in MARKED.findall(attributes)).split()
    found = {w.lower() for name in names if not ABOUT_OTHERS.match(name) for w in WORD.findall(name)} & NAMES
    return found | {"hidden"} if HIDDEN.search(attributes) else found


def text_lines(page: str) -> tuple[list[str], list[int], int]:
    """(lines, lengths, surge): the page's blocks in order with white space collapsed, furniture blank.

    ``lengths`` count towards the main text. Where a page marks its article, other lines are blank too, and any text
    begins the main text. Elsewhere links don't count, and a window needs ``SURGE`` characters.
    """
    tags = list(TAG.finditer(page))
    names = [(m["name"] or "").lower() for m in tags]
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for i, (m, name) in enumerate(zip(tags, names)):
        if name and name not in INLINE:
            if not m["close"]:
                opened.setdefault(name, []).append(i)
            elif opened.get(name):
                ends[opened[name].pop()] = i
    content = [i for i, (m, name) in enumerate(zip(tags, names)) if name in ("article", "main") and not m["close"]]

    def left_out(i: int, in_article: bool) -> bool:
        name, attributes = names[i], tags[i]["attributes"]
        if i not in ends or name in ("html", "body", "main"):
            return False
        if name in FURNITURE:
            return True
        inside = bisect_right(content, ends[i]) - bisect_right(content, i)
        found = furniture_names(attributes) | ({name} & {"form", "header"})
        return not inside and bool(found - {"header"} if in_article else found)

    def blocks(scope: str | None) -> tuple[list[str], list[int], bool]:
        lines, lengths, parts = [], [], []
        linked = depth = at = skip_to = 0
        in_link = found = written = False

        def end_line() -> None:
            nonlocal linked, written
            line = " ".join(html.unescape("".join(parts)).split())
            lines.append(line)
            lengths.append(max(0, len(line) - (0 if scope else linked)))
            written |= bool(line)
            parts.clear()
            linked = 0

        for i, (m, name) in enumerate(zip(tags, names)):
            if i < skip_to:
                continue
            piece = page[at:m.start()]
            at = m.end()
            if piece and (depth or not scope):
                parts.append(piece)
                linked += len(piece) * in_link
            if name in INLINE:
                in_link = not m["close"] if name == "a" else in_link
                if name == "br":
                    parts.append(" ")
                continue
            if not name:
                continue
            end_line()
            if not m["close"]:
                heading = name == "header" and depth and i in ends
                comment = name == scope == "article" and depth and written  # an article within one answers it
                if comment and i in ends or not heading and left_out(i, depth > 0):
                    skip_to, at, in_link = ends[i] + 1, tags[ends[i]].end(), False
                    lines += [""] * WINDOW
                    lengths += [0] * WINDOW
                    continue
                if heading:  # of an article's own header, only its titles belong to the text
                    titles = [k for k in range(i, ends[i]) if re.fullmatch("h[1-6]", names[k]) and k in ends and not tags[k]["close"]]
                    for k in titles:
                        parts.append(TAG.sub("", page[tags[k].end():tags[ends[k]].start()]))
                        end_line()
                    skip_to, at = ends[i] + 1, tags[ends[i]].end()
                    continue
            if name == scope:
                found = True
                written = written and bool(depth)
                depth = max(0, depth + (-1 if m["close"] else 1))
        if depth or not scope:
            parts.append(page[at:])
        end_line()
        return lines, lengths, found

    for scope in ("article", "main"):
        if scope in names:
            lines, lengths, found = blocks(scope)
            if found:
                return lines, lengths, 1
    return *blocks(None)[:2], SURGE


def main_text(page: str) -> str:
    """The lines between each surge and dive of text, joined by spaces."""
    lines, lengths, surge = text_lines(page)
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    kept, inside = [], False
    for line, length, total in zip(lines, lengths, sums):
        inside = total > 0 if inside else length > 0 and total >= surge
        if inside and line:
            kept.append(line)
    return " ".join(kept)


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in the column ``into``, which is replaced if there is one.

    Character references are decoded and white space within a block becomes one space. Null and empty pages, and
    pages without main text, have an empty one. All rows and other columns stay; equal pages have equal texts.
    """
    prepare(pages.sparkSession)

    def extract(raw: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "") for page in raw.to_pylist()], pa.string())
    return pages.withColumn(into, F.arrow_udf(extract, "string")(F.col(f"`{html}`")))
