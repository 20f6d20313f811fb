"""The main text of web pages, found through the template that a site's pages share.

A slot is the place of text within a page: the chain of containers around it, each with its class
and role. For every host, the slots that at least three different pages have form its template.
How often a slot occurs on each page and how its text varies from page to page tell what it is:
text that hardly ever changes belongs to the template, all other text to the page. An ``article``
that pages have exactly once is their main article; several of a kind are comments or teasers.

Slots are counted once per page, then added up by host, so a host with very many pages is never
gathered anywhere. A host with few pages borrows what at least three pages of any hosts show about its
own slots, so pages that look different never matter to it, however many there are.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixforest.session import ensure_checkpoint_dir

MIN_PAGES = 3
# Share of a slot's pages that must agree; the others may be odd or broken.
AGREEMENT = 0.9
# Templates of all hosts together are sent to every task up to this size; larger ones are joined.
MAX_BROADCAST_BYTES = 64 << 20

# A quote only counts behind an equals sign. Nothing is read twice, so odd pages take no longer, and what is
# left open ends with the page.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)|<![^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""(?<![\w-])(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Whole class names of slots that differ from page to page without being the page's own text.
_SIDE_SLOT = re.compile(
    r" (?:ads?|advert\w*|sponsored|sidebar|breadcrumbs?|related|(?:comments?|replies|respond)(?:-(?:area|section|list))?)(?= |$)",
    re.IGNORECASE,
)

CONTENT = frozenset(("article", "main"))
HEAD = frozenset(("head", "title", "meta", "link", "base"))
UNWANTED = frozenset(("head", "title", "nav", "aside", "footer", "button", "select", "dialog", "menu"))
# Elements that make a slot. All of them need an end tag or end with the element around them.
CONTAINERS = CONTENT | UNWANTED | {"body", "div", "section", "header", "form", "ul", "ol", "table"}
# Elements that run on within a line of text; all others begin and end a block.
INLINE = frozenset((
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
))

_SLOTS = "host string, page long, slot long, is_article boolean, times int, text long"
PAGE = 0  # the slot that stands for the page itself


@dataclass(slots=True, eq=False)
class Slot:
    """An opened container. ``key`` stands for the chain of labels from the page down to it."""

    parent: Slot | None
    element: str
    key: int
    aside: bool  # it or a container around it is a menu, an advert or the like
    content: bool = False  # it or a container around it is an article or the main part
    form: bool = False  # within content, in a form for readers' input
    articles: int = 0
    article: int | None = None  # the outermost article


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id, url, text`` for every page: the blocks of its own text, one per line.

    That is the text in ``main`` and ``article``; of several articles only the main one counts where
    the host's template tells which it is. A page with neither gives all text outside menus and the like.
    Text that belongs to the template is left out. Character references are decoded, white space inside a block
    becomes one space, and empty blocks vanish. A null page or one without tags gives an empty
    text. Repeated pages are handled one by one, but count once for the template.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    host = F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    rows = rows.withColumn("host", host)
    seen = rows.select("host", "html").mapInArrow(_page_slots, _SLOTS).distinct()
    texts = seen.groupBy("host", "slot", "is_article", "text").agg(
        F.count("page").alias("pages"), F.count_if(F.col("times") == 1).alias("once")
    ).checkpoint()
    hosts = texts.where(F.col("slot") == PAGE).groupBy("host").agg(F.sum("pages").alias("pages"))
    few = texts.join(hosts.where(F.col("pages") < min_pages), "host", "left_semi").select("host", "slot").distinct()
    marks = _marks(texts, ["host"], min_pages).unionByName(few.join(_marks(texts, [], min_pages), "slot"))
    templates = marks.groupBy("host").agg(F.collect_list(F.concat("mark", F.col("slot").cast("string"))).alias("template"))
    templates = templates.checkpoint()
    size = templates.agg(F.sum(20 * F.size("template") + F.octet_length("host") + 64)).first()[0] or 0
    templates = F.broadcast(templates) if size <= MAX_BROADCAST_BYTES else templates
    return rows.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        _extracted, "page_id long, url string, text string"
    )


def _marks(texts: DataFrame, keys: list[str], min_pages: int) -> DataFrame:
    """``slot, mark`` within ``keys`` for slots on at least ``min_pages`` pages. ``=``: the text hardly
    changes, ``1``: a main article."""
    counts = texts.groupBy(*keys, "slot", "is_article", "text").agg(F.sum("pages").alias("pages"), F.sum("once").alias("once"))
    slots = counts.groupBy(*keys, "slot", "is_article").agg(
        F.sum("pages").alias("pages"), F.sum("once").alias("once"), F.max("pages").alias("alike")
    ).where(F.col("pages") >= min_pages)
    marks = F.array_compact(F.array(
        F.when(F.col("alike") >= AGREEMENT * F.col("pages"), "="),
        F.when(F.col("is_article") & (F.col("once") >= AGREEMENT * F.col("pages")), "1"),
    ))
    return slots.select(*keys, "slot", F.explode(marks).alias("mark"))


@lru_cache(100_000)
def _label(name: str, attributes: str) -> str:
    """An element's name with its class and role; numbers in them count as equal."""
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes))
    return " ".join([name, *re.sub(r"\d+", "0", names.replace(">", "")).split()])


@lru_cache(100_000)
def _key(parent: int, label: str) -> int:
    return _hash(f"{parent}>{label}")


def blocks(page: str) -> Iterator[tuple[Slot | None, str]]:
    """Each opened container as ``(slot, "")`` and each block of text as ``(slot, text)``, where ``slot``
    is the innermost container around it."""
    slot: Slot | None = None
    opened: Counter[str] = Counter()
    parts: list[str] = []
    at = 0
    for match in TAG.finditer(page):
        parts.append(page[at : match.start()])
        at = match.end()
        name = match[3]
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name in ("br", "img"):
                parts.append(" ")
            continue
        text = "".join(parts)
        parts = []
        if text and not text.isspace():
            yield slot, text
        if slot is not None and slot.parent is None and slot.element == "head" and name not in HEAD:
            slot = None
            opened.clear()
        if name not in CONTAINERS:
            continue
        if not match[2]:
            label = _label(name, match[4])
            aside = name in UNWANTED or bool(_SIDE_SLOT.search(label)) or (slot is not None and slot.aside)
            slot = Slot(slot, name, _key(slot.key if slot else PAGE, label), aside)
            opened[name] += 1
            yield slot, ""
        elif opened[name]:
            # Elements still open inside the closed one end with it.
            closed = None
            while closed != name:
                closed = slot.element
                opened[closed] -= 1
                slot = slot.parent
    text = "".join([*parts, page[at:]])
    if at and text and not text.isspace():
        yield slot, text


def main_text(page: str, template: frozenset[str] = frozenset()) -> str:
    """The page's own text, given the marked slots of its host's template."""
    found = list(blocks(page))
    has_content = has_main = False
    for slot, text in found:
        if text:
            continue
        above = slot.parent
        is_content = slot.element in CONTENT and not slot.aside
        slot.content = is_content or (above is not None and above.content)
        slot.form = slot.content and (slot.element == "form" or (above is not None and above.form))
        is_article = slot.element == "article"
        slot.articles = is_article + (above.articles if above else 0)
        slot.article = above.article if above and above.articles else slot.key if is_article else None
        has_content |= is_content
        has_main |= is_content and f"1{slot.key}" in template
    texts = []
    for slot, text in found:
        if not text:
            continue
        if slot is None:
            if has_content:
                continue
        elif slot.aside or f"={slot.key}" in template or (has_content and not slot.content):
            continue
        # Forms in here are for readers' input, and articles within an article are comments on it.
        elif slot.content and (slot.form or slot.articles > 1):
            continue
        elif has_main and slot.articles and f"1{slot.article}" not in template:
            continue
        texts.append(" ".join(html.unescape(text).split()))
    return "\n".join(text for text in texts if text)


def _page_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page with tags and each of its slots: how often it occurs, and a hash of its text."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            times, texts = Counter(), defaultdict(list)
            for slot, text in blocks(page):
                if slot is not None and slot.aside:
                    continue
                if text:
                    texts[slot.key if slot else None].append(" ".join(text.split()))
                else:
                    times[slot.key, slot.element == "article"] += 1
            if times or texts:
                hashes = {slot: _hash("\n".join(own)) for slot, own in texts.items()}
                page_key = _hash(repr(sorted(hashes.values())))
                rows.append((host, page_key, PAGE, False, 1, 0))
                # A container without text of its own is told apart by the page.
                rows += [(host, page_key, slot, is_article, n, hashes.get(slot, page_key)) for (slot, is_article), n in times.items()]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            ["host", "page", "slot", "is_article", "times", "text"],
        )


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(page, frozenset(template or ()))
            for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )
