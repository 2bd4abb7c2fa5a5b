"""Main text of web pages, by the template that the pages of a host share."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm.common import materialise

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[a-z/!?][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements that stay inside a line of text.
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that structure a page; they make up a block's path.
CONTAINERS = set("article aside body button dialog div fieldset figure footer form header main menu nav ol section select table ul".split())
# Elements and names that never hold an article's text.
APART = set("aside button dialog footer form menu nav select".split())
APART_NAMES = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus\w*|footer|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe",
    re.I,
)
# What such names are joined with, as in cookie-notice-box; with other words they mean something else.
PLAIN_NAMES = re.compile(
    r"aside|articles?|area|bar|block|bottom|box|buttons?|consent|container|content|footer|form|global|google|header|icons?|inner|"
    r"items?|left|links?|list|main|mobile|outer|overlay|page|panel|posts?|primary|right|secondary|section|signup|site|"
    r"slot|stories|sub|text|top|unit|widget|wrap|wrapper|\d*",
    re.I,
)

MAX_LONG = 2**63 - 1


def sets_apart(names: str) -> bool:
    """Whether one of an element's names says that it holds no part of the article."""
    for name in names.split():
        words = re.split("[_-]+", name)
        apart = [bool(APART_NAMES.fullmatch(w)) for w in words]
        if any(apart) and all(a or PLAIN_NAMES.fullmatch(w) for a, w in zip(apart, words)):
            return True
    return False


class Element(NamedTuple):
    """A container of a page; numbers count the page's containers, the page itself being 0."""

    parent: int
    path: int  # hash of the names of all containers from the page down
    depth: int
    article: int  # number of the outermost article or main element around, or 0
    is_main: bool
    apart: bool  # never holds an article
    named: bool  # its names say that it holds none


PAGE = Element(-1, 0, 0, 0, False, False, False)


def read_page(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """A page's containers, and (container, text) of each block outside those set apart.

    Text inside a block has its character references decoded and its white space turned into
    single blanks.  Time and memory grow with the page's length, however deep it nests.
    """
    elements, stack, open_names = [PAGE], [(0, "")], Counter()
    found: list[tuple[int, str]] = []
    parts: list[str] = []
    at = 0

    def finish() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((stack[-1][0], text))

    for tag in MARKUP.finditer(html):
        number = stack[-1][0]
        around = elements[number]
        if not around.apart:
            parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name or name in INLINE:
            continue
        finish()
        if name not in CONTAINERS:
            continue
        if tag["end"]:
            closed = "" if open_names[name] else name
            while closed != name:
                closed = stack.pop()[1]
                open_names[closed] -= 1
            continue
        names = " ".join(filter(None, (x for m in NAMED.findall(tag["attributes"]) for x in m)))
        holds_article = name in ("article", "main")
        # A blank in front tells a container from a text, which begins with none.
        label = ".".join([f" {name}", *sorted(w for w in names.split() if not re.search(r"\d", w))])
        element = Element(
            parent=number,
            path=xxh64_intdigest(label, around.path),
            depth=around.depth + 1,
            article=around.article or (len(elements) if holds_article else 0),
            is_main=around.is_main if around.article else name == "main",
            apart=around.apart or name in APART or (name == "header" and not open_names["article"]),
            named=not holds_article and name != "body" and sets_apart(names),
        )
        stack.append((len(elements), name))
        open_names[name] += 1
        elements.append(element)
    if not elements[stack[-1][0]].apart:
        parts.append(html[at:])
    finish()
    return elements, found


def sizes(elements: list[Element], found: list[tuple[int, str]]) -> list[int]:
    """Characters of text in and below each container."""
    inside = [0] * len(elements)
    for number, text in found:
        inside[number] += len(text)
    for number in range(len(elements) - 1, 0, -1):
        inside[elements[number].parent] += inside[number]
    return inside


def blocks(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """A page's containers, and (container, text) of each block outside menus, notices and the like.

    A name sets no element apart that holds a main element or the page's longest article, or
    most of the text of a page without either.
    """
    elements, found = read_page(html)
    if not any(element.named for element in elements):
        return elements, found
    inside = sizes(elements, found)
    articles = dict.fromkeys(elements[number].article for number, _ in found if elements[number].article)
    if articles:
        kept = set()
        for number in [a for a in articles if elements[a].is_main] or [max(articles, key=inside.__getitem__)]:
            while number > 0 and number not in kept:
                kept.add(number)
                number = elements[number].parent
    else:
        kept = {number for number, size in enumerate(inside) if 2 * size > inside[0]}
    hidden = [False]
    for number, element in enumerate(elements[1:], 1):
        hidden.append(hidden[element.parent] or (element.named and number not in kept))
    return elements, [(number, text) for number, text in found if not hidden[number]]


def numbered(hashes: Iterable[int]) -> Iterator[int]:
    """A token for each hash that tells its first, second and later occurrences apart."""
    seen = Counter()
    for value in hashes:
        yield (value + seen[value]) & MAX_LONG
        seen[value] += 1


def text_tokens(elements: list[Element], found: list[tuple[int, str]]) -> Iterator[int]:
    return numbered(xxh64_intdigest(text, elements[number].path) for number, text in found)


TOKENS = pa.list_(pa.struct([("token", pa.int64()), ("depth", pa.int32()), ("article", pa.int64()), ("chars", pa.int64())]))


def page_tokens(html: Column) -> Column:
    """array(struct(token, depth, article, chars)): every occurrence of a container or block of text.

    A token stands for a path, or for a text at a path, and the number of the occurrence.
    Blocks have no depth.  A container has the path of the ``article`` or main element around
    it, 0 if there is none, and on the first of its path the ``chars`` in all of them.
    """

    def tokens(page: str) -> list[tuple[int, int | None, int | None, int]]:
        elements, found = blocks(page)
        filled = [(element, size) for element, size in zip(elements, sizes(elements, found)) if size or element is PAGE]
        chars = Counter()
        for element, size in filled:
            chars[element.path] += size
        rows = [(token, None, None, 0) for token in text_tokens(elements, found)]
        for (element, _), token in zip(filled, numbered(element.path for element, _ in filled)):
            article = elements[element.article].path & MAX_LONG
            rows.append((token, element.depth, article, chars.pop(element.path, 0)))
        return rows

    def of_batch(pages: pa.Array) -> pa.Array:
        return pa.array([tokens(p.as_py() or "") for p in pages], TOKENS)

    return F.arrow_udf(of_batch, "array<struct<token: bigint, depth: int, article: bigint, chars: bigint>>")(html)


def host_templates(pages: DataFrame, min_pages: int = 5, min_support: float = 0.5) -> DataFrame:
    """(host, content, fixed) for hosts with a template; ``pages`` has columns host and html.

    Tokens that occur on the same pages form an equivalence class; the vector of occurrences
    is summed up as one order-free hash.  A class is valid if it is on ``min_pages`` different
    pages and on ``min_support`` of the host's, and if it has a container: text that comes and
    goes without one, such as a heading that many articles have, fills a slot.  Valid classes
    nest by their containers: these are the template's frame and their blocks its ``fixed``
    text, while everything else fills its slots.  ``content`` is the path of the whole article
    or main element around the innermost frame that holds most of the host's text, or 0 for
    the page, so that headings and leads beside an inner container stay.
    """
    tokens = pages.select("host", F.xxhash64("html").alias("page"), F.explode(page_tokens(F.col("html"))).alias("t"))
    vectors = tokens.distinct().groupBy("host", "t.token").agg(
        F.count("*").alias("pages"),
        F.bit_xor(F.xxhash64("page")).alias("vector"),
        F.max("t.depth").alias("depth"),
        F.max("t.article").alias("article"),
        F.sum("t.chars").alias("chars"),
    )
    often = vectors.where(F.col("pages") >= min_pages)
    whole = often.where("depth = 0").select(F.col("host").alias("of"), F.col("pages").alias("all"), F.col("chars").alias("total"))
    supported = often.join(whole, F.col("host").eqNullSafe(F.col("of"))).where(F.col("pages") >= min_support * F.col("all"))
    classes = supported.groupBy("host", "vector").agg(
        F.count("depth").alias("containers"),
        F.collect_list(F.when(F.col("depth").isNull(), F.col("token"))).alias("fixed"),
        F.max(F.when(F.col("chars") > F.col("total") / 2, F.struct("depth", "article"))).alias("frame"),
    )
    return classes.where("containers > 0").groupBy("host").agg(
        F.max("frame")["article"].alias("content"), F.flatten(F.collect_list("fixed")).alias("fixed")
    )


def main_text(html: Column, content: Column, fixed: Column) -> Column:
    """The text of a page's slots inside ``content``, or anywhere if the page has no such part."""

    def extract(page: str, root: int, known: set[int]) -> str:
        elements, found = blocks(page)
        inner = [elements[elements[number].article].path & MAX_LONG == root for number, _ in found]
        anywhere = not root or not any(inner)
        rows = zip(found, inner, text_tokens(elements, found))
        return " ".join(text for (_, text), inside, token in rows if (inside or anywhere) and token not in known)

    def of_batch(pages: pa.Array, roots: pa.Array, fixed: pa.Array) -> pa.Array:
        rows = zip(pages, roots, fixed)
        return pa.array([extract(p.as_py() or "", r.as_py() or 0, set(f.as_py() or ())) for p, r, f in rows], pa.string())

    return F.arrow_udf(of_batch, "string")(html, content, fixed)


def extract_main_text(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (columns page_id, url and html).

    Menus, notices, adverts, forms, comments and scripts are left out, and so is the text of
    the template that half of a host's different pages or more share.  Blocks follow in page order with
    one blank between them.  Pages without a url count as one host; those of a host with
    fewer than ``min_pages`` different pages are read without a template.  Null and empty
    pages have an empty text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/?#]*//([^/?#]+)", 1))
    named = pages.select("page_id", "url", "html", host.alias("host"))
    templates = materialise(host_templates(named.select("host", "html"), min_pages), "page-templates")
    text = main_text(F.col("html"), F.col("content"), F.col("fixed")).alias("text")
    return named.join(templates, "host", "left").select("page_id", "url", text)
