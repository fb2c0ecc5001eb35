"""Main text of web pages: markup roles, and the difference to the page with the nearest URL."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import with_position

#: Comments, elements whose content is no text, and tags; a page may end inside any of them.
#: A quote opens a value only after an equals sign. What a tag has taken is never given back, so the time grows with the page.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|option|svg|title)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][^\s>/]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.I | re.S)
#: Elements that do not interrupt a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text, and whole names in class, id or role that say the same of any element.
ASIDE = frozenset("nav footer aside form button menu dialog iframe head".split())
ASIDE_WORDS = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:[\"'](?:[^\"'>]*\s)?)?(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav\w*|"
                         r"breadcrumbs?|footer|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|comments?|disqus|replies|share|"
                         r"social|related|widgets?|complementary|contentinfo|search|dialog)(?![^\s\"'>])", re.I)
#: Elements besides INLINE that a paragraph can hold; any other tag ends it.
IN_PARAGRAPH = INLINE | (VOID - {"hr"}) | frozenset("audio button canvas iframe map object output picture ruby rp rt video".split())
LISTS = frozenset("ul ol menu".split())
#: Pages of one step of the pairing.
GROUP = 64
#: Cells of the largest table that compares lines.
TABLE = 1 << 18


def blocks(page: str) -> list[tuple[str, bool]]:
    """Blocks of text outside menus, footers and the like, and whether each stands in an article element.

    Character references are decoded and white space runs become one space.
    A side element ends with its own end tag, an unclosed paragraph or list item
    also where the next block or item begins. The page's main element or first
    article is read even inside a side element.
    """
    out, text, at = [], [], 0
    aside, depth, article, lists, articles = "", 0, 0, 0, 0

    def close() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            out.append((words, article > 0))
        text.clear()

    for tag in MARKUP.finditer(page):
        if not aside:
            text.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if aside:
            if name in LISTS:
                lists += -1 if tag[2] else 1
            if (not tag[2] and (name == "main" or name == "article" and not articles)
                    or aside == "p" and name not in IN_PARAGRAPH and not (name == "p" and tag[2])
                    or aside == "li" and (lists < 0 or name == "li" and not tag[2] and not lists)):
                aside = ""
        if aside:
            if name == aside and name not in VOID and not (name == "li" and lists):
                depth += -1 if tag[2] else 1
                aside = aside if depth else ""
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            text.append(" ")
        if name in ("article", "main"):
            article = max(0, article + (-1 if tag[2] else 1))
            articles += 1
        elif not tag[2] and name not in VOID and name not in ("body", "html") and (
                name in ASIDE or name == "header" and not article or ASIDE_WORDS.search(tag[4])):
            close()
            aside, depth, lists = name, 1, 0
    if not aside:
        text.append(page[at:])
    close()
    return out


def shared_lines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    here, there = np.flatnonzero(np.isin(a, b)), b[np.isin(b, a)]  # other lines cannot be part of it
    return here[_common(a[here], there)]


def _common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Places in ``x`` of a longest common subsequence with ``y``, in memory that grows with their lengths.

    Equal beginnings and ends are matched at once. Large rests are cut where the
    best matches of both halves of ``x`` meet, small ones are solved by a table.
    """
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    head = int(differ[0]) if len(differ) else n
    differ = np.flatnonzero(x[head:][::-1][:n - head] != y[head:][::-1][:n - head])
    tail = int(differ[0]) if len(differ) else n - head
    start, end = np.arange(head), np.arange(len(x) - tail, len(x))
    x, y = x[head:len(x) - tail], y[head:len(y) - tail]
    if not len(x) or not len(y):
        rest = np.zeros(0, np.int64)
    elif len(x) == 1 or len(x) * len(y) <= TABLE:
        rest = _by_table(x, y)
    else:
        half = len(x) // 2
        cut = int(np.argmax(_lengths(x[:half], y) + _lengths(x[half:][::-1], y[::-1])[::-1]))
        rest = np.concatenate([_common(x[:half], y[:cut]), half + _common(x[half:], y[cut:])])
    return np.concatenate([start, head + rest, end]).astype(np.int64)


def _lengths(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The length of the longest common subsequence of ``x`` with each beginning of ``y``."""
    row = np.zeros(len(y) + 1, np.int32)
    for line in x:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (y == line)))
    return row


def _by_table(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    table = np.zeros((len(x) + 1, len(y) + 1), np.int32)
    for i, line in enumerate(x):
        table[i + 1, 1:] = np.maximum.accumulate(np.maximum(table[i, 1:], table[i, :-1] + (y == line)))
    i, j, out = len(x), len(y), []
    while i and j:
        if table[i, j] == table[i - 1, j]:
            i -= 1
        elif table[i, j] == table[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            out.append(i)
    return np.array(out[::-1], np.int64)


def _marks(found: list[tuple[str, bool]]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(t) - (1 << 63) for t, _ in found]


def _near(path: str, other: str) -> int:
    """Length of the common beginning of two URL paths."""
    return next((i for i, (x, y) in enumerate(zip(path, other)) if x != y), min(len(path), len(other)))


def template_lines(pages: DataFrame) -> DataFrame:
    """(id, url, template): marks of the lines that a page shares with the page of its host whose URL path is nearest.

    Pages are sorted by host and path, so the nearest page stands right before or
    after. The sorted pages are paired in groups of fixed size that overlap by one page.
    """
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, url, page in zip(*(batch[c].to_pylist() for c in ("id", "url", "html"))):
                parts = _split(url)
                rows.append({"id": id_, "url": url, "host": parts[0], "path": parts[1], "marks": _marks(blocks(page))})
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["url"], pa.array([r["host"] for r in rows]), pa.array([r["path"] for r in rows]),
                 pa.array([r["marks"] for r in rows], pa.list_(pa.int64()))], ["id", "url", "host", "path", "marks"])

    def pair(table: pa.Table) -> pa.Table:
        rows = table.sort_by("pos").to_pylist()
        out = []
        for k, row in enumerate(rows):
            if row["pos"] // GROUP != row["group"]:
                continue  # only here for its neighbour
            near = [r for r in rows[max(0, k - 1):k] + rows[k + 1:k + 2] if r["host"] == row["host"]]
            lines = np.array(row["marks"], np.int64)
            shared = np.zeros(0, np.int64)
            if near:
                other = max(near, key=lambda r: _near(row["path"], r["path"]))
                shared = shared_lines(lines, np.array(other["marks"], np.int64))
            out.append(lines[shared].tolist())
        keep = [r for r in rows if r["pos"] // GROUP == r["group"]]
        return pa.table({"id": pa.array([r["id"] for r in keep], table.schema.field("id").type), "url": pa.array([r["url"] for r in keep], pa.string()),
                         "template": pa.array(out, pa.list_(pa.int64()))})

    kind = pages.schema["id"].dataType.simpleString()
    lines = pages.mapInArrow(outline, f"id {kind}, url string, host string, path string, marks array<long>")
    ranked = with_position(lines, ["host", "path", "id"], "pos", start=0)
    around = F.array_distinct(F.array(*[F.floor((F.col("pos") + d) / GROUP) for d in (0, -1, 1)]))
    return (ranked.withColumn("group", F.explode(around)).groupBy("group")
            .applyInArrow(pair, f"id {kind}, url string, template array<long>"))


def _split(url: str | None) -> tuple[str, str]:
    try:
        parts = urlsplit(url or "")
    except ValueError:  # not a URL: a host of its own
        return url or "", ""
    return parts.netloc.lower(), parts.path


def main_text(page: str, template: list[int]) -> str:
    """The page's own blocks, joined by blank lines.

    With an article element, its blocks are the text, even if a neighbouring
    page quotes them. Without one, every block is but those shared with the
    neighbour; a page that shares all its blocks is a copy, and keeps them.
    """
    found = blocks(page)
    inside = [t for t, article in found if article]
    if not inside:
        left = Counter(template)
        for (text, _), mark in zip(found, _marks(found)):
            if left[mark]:
                left[mark] -= 1
            else:
                inside.append(text)
        inside = inside or [t for t, _ in found]
    return "\n\n".join(inside)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) for every page; null html gives the empty text.

    Pages that repeat id and url share one neighbour's lines. A null url is a host of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p, t or []) for p, t in zip(batch["html"].to_pylist(), batch["template"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    known = template_lines(rows).groupBy("id", "url").agg(F.first("template").alias("template"))
    same = rows["id"].eqNullSafe(known["id"]) & rows["url"].eqNullSafe(known["url"])
    joined = rows.join(known, same, "left").select(rows["id"], rows["url"], "html", "template")
    return (joined.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string")
            .withColumnRenamed("id", id_col).withColumnRenamed("url", url_col))
