"""Main text of web pages, with a wrapper inferred for each host.

A wrapper is a regular expression over page tokens without alternatives: tags, text slots, and
groups that are optional ``?`` or repeated ``+``. It starts as the first page's tokens. Each
further page of the host is aligned with it: where both have a token it stays, where only one has
it the token becomes optional, where a page repeats a group the group becomes repeated, and where
texts differ a fixed text becomes a slot. The wrapper then says which of its slots hold article text:
those inside navigation, adverts, forms or comments don't, nor does text outside an article that is
fixed on every page. A page's main text is what it has in those slots.

Tasks first align the pages they hold, then partial wrappers are aligned in two steps, so a host
with a third of all pages is never gathered in one task.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
REGIONS = frozenset("address article aside blockquote body details dialog div dl fieldset figure footer form header html "
                    "head main menu nav ol section table tbody td tfoot th thead tr ul".split())
BLOCKS = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary".split())
FURNITURE_TAGS = frozenset("aside button dialog footer form head menu nav select".split())
WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|header|menu|nav|navbar|navigation|newsletter|"
    r"notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
)
# Whole names only: ``sidebar``, ``site-footer`` and ``related-posts`` are furniture, ``has-sidebar`` and ``comments-open`` tell of a layout.
FURNITURE_NAMES = re.compile(
    r"(?:^| )(?:(?:bottom|global|left|main|mobile|primary|right|secondary|site|top)[_-]+|(?:article|blog|entry|page|post)[_-]+(?!header))*"
    rf"{WORDS}(?:[_-]+(?:{WORDS}|area|articles|bar|block|box|buttons?|container|form|icons?|inner|items?|links?|list|panel|posts|section|"
    r"signup|slot|thread|title|unit|widgets|wrap|wrapper))*[_-]*(?=$| )"
)
# Inline elements whose text may be left out of a block; form controls always are.
INLINE, CONTROLS = frozenset("a b button em i label select small span strong".split()), frozenset("button label select".split())
PAGE_TAGS = frozenset("article body html main".split())
NUMBERS = re.compile(r"[\d<>]+")


def names_of(attributes: str) -> str:
    """The class, id and role names among an element's attributes, in lower case."""
    return " ".join(filter(None, (x for m in NAMES.findall(attributes) for x in m))).lower()


def page_blocks(page: str) -> tuple[list[str], list[tuple[int, str]]]:
    """A page's structure tokens, and its text blocks as ``(index of their slot token, text)``."""
    tokens, blocks, text, open_regions = [], [], [], []
    hidden, depth = "", 0  # the element whose text is left out, and how many of its name are open

    def close_block() -> None:
        if words := html.unescape("".join(text)).split():
            blocks.append((len(tokens), " ".join(words)))
            tokens.append("#")
        text.clear()

    for match in TOKEN.finditer(page):
        _, end, name, attributes, words = match.groups()
        if words is not None:
            if not depth:
                text.append(words)
        elif name and (name := name.lower()) in REGIONS:
            close_block()
            depth = 0
            if not end:
                names = names_of(attributes)
                open_regions.append(name)
                tokens.append(f"<{name} {NUMBERS.sub('', names)}".rstrip() + ">")
            elif name in open_regions:  # also closes regions left open inside it
                while (last := open_regions.pop()) != name:
                    tokens.append(f"</{last}>")
                tokens.append(f"</{name}>")
        elif name in BLOCKS:
            close_block()
            depth = 0
            if not end:
                tokens.append(f"<{name}>")
                hidden, depth = name, int(name[0] != "h" and bool(FURNITURE_NAMES.search(names_of(attributes))))  # headings stay
        elif depth and name == hidden:
            depth += -1 if end else 1
        elif not depth and not end and name in INLINE and (name in CONTROLS or FURNITURE_NAMES.search(names_of(attributes))):
            hidden, depth = name, 1
        elif name in ("br", "img", "input"):
            text.append(" ")
    close_block()
    return tokens, blocks


def places(tokens: list[str]) -> list[str]:
    """Per token its place: the regions open around it and the block it stands in."""
    out, path, block = [], [], ""
    for token in tokens:
        if token.startswith("</"):
            path, block = path[:-1], ""
        elif token[1:].split(" ")[0].rstrip(">") in REGIONS and token != "#":
            path, block = [*path, token], ""
        elif token != "#":
            block = token
        out.append("".join(path) + block)
    return out


@lru_cache(maxsize=100_000)
def kind_of(place: str) -> tuple[bool, bool]:
    """Whether a place lies in an article, and whether its regions are furniture by tag or name."""
    article = furniture = False
    for region in place[1:-1].split("><"):
        tag, _, names = region.partition(" ")
        if tag in REGIONS:
            named = tag not in PAGE_TAGS and bool(FURNITURE_NAMES.search(names))
            furniture |= tag in FURNITURE_TAGS or named or tag == "header" and not article
            article |= tag in ("article", "main") or names in ("main", "article")
    return article, furniture


# A wrapper item: [token, optional, repeated, fixed text's hash or None for a slot or tag, hashes of pages seen].
# Copies of a page have one hash. No more than FIXED_PAGES hashes are kept, as only that many are asked for.
Wrapper = list[list]
FIXED_PAGES = 3


def page_wrapper(page: str) -> Wrapper:
    tokens, blocks = page_blocks(page)
    texts, around, items = dict(blocks), places(tokens), []
    seen = [zlib.crc32("\n".join(text for k, text in blocks if not kind_of(around[k])[1]).encode())]
    for k, token in enumerate(tokens):
        if token == "#":
            # A slot is known by its place, so that paragraphs align with paragraphs.
            items.append([f"#{around[k]}", False, False, zlib.crc32(texts[k].encode()), seen])
        elif token[1:-1] not in BLOCKS:
            items.append([token, False, False, None, seen])
    return fold(items)


def fold(items: Wrapper) -> Wrapper:
    """Turn repeats that follow each other into one repeated group."""
    for size in range(1, 9):
        out: Wrapper = []
        for item in items:
            out.append(item)
            while len(out) >= 2 * size and [x[0] for x in out[-size:]] == [x[0] for x in out[-2 * size : -size]]:
                for old, new in zip(out[-2 * size : -size], out[-size:], strict=True):
                    old[1:4] = [old[1] or new[1], True, old[3] if old[3] == new[3] else None]
                del out[-size:]
        items = out
    return items


def pages_seen(a: list[int], b: list[int]) -> list[int]:
    return a if a == b else sorted({*a, *b})[:FIXED_PAGES]


def align(a: Wrapper, b: Wrapper) -> Wrapper:
    """The wrapper that covers both."""
    if [x[0] for x in a] == [x[0] for x in b]:
        pairs = [("equal", 0, len(a), 0, len(b))]
    else:
        pairs = SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], autojunk=False).get_opcodes()
    out: Wrapper = []
    for kind, a0, a1, b0, b1 in pairs:
        if kind == "equal":
            for x, y in zip(a[a0:a1], b[b0:b1], strict=True):
                out.append([x[0], x[1] or y[1], x[2] or y[2], x[3] if x[3] == y[3] else None, pages_seen(x[4], y[4])])
        else:
            out += [[x[0], True, *x[2:]] for x in (*a[a0:a1], *b[b0:b1])]
    return fold(out)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper)`` from ``pages(host, html)``; wrappers are JSON lists of items."""

    def merge(rows: Iterator[tuple[str, Wrapper]]) -> pa.RecordBatch:
        found: dict[str, Wrapper] = {}
        for host, wrapper in rows:
            found[host] = align(found[host], wrapper) if host in found else wrapper
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(map(json.dumps, found.values()), pa.string())], ["host", "wrapper"])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield merge((h, page_wrapper(p or "")) for h, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))

    def join(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([merge((h, json.loads(w)) for h, w in zip(table.column("host").to_pylist(), table.column("wrapper").to_pylist(), strict=True))])

    partial = pages.select("host", "html").mapInArrow(start, "host string, wrapper string")
    partial = partial.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(64))).groupBy("host", "part").applyInArrow(join, "host string, wrapper string")
    return partial.groupBy("host").applyInArrow(join, "host string, wrapper string")


def article_slots(wrapper: Wrapper) -> frozenset[str]:
    """Places of the wrapper's slots that hold article text.

    Slots in furniture are left out, and so are texts outside an article that are the same on every page,
    if there are three different pages or more.
    """
    slots = {item[0][1:] for item in wrapper if item[0][0] == "#"}
    fixed = {token[1:] for token, optional, _, text, pages in wrapper if text is not None and len(pages) >= FIXED_PAGES and not optional}
    return frozenset(p for p in slots if not kind_of(p)[1] and (kind_of(p)[0] or p not in fixed))


def main_text(page: str, slots: frozenset[str] | None = None) -> str:
    """The texts that a page has in its wrapper's article slots, one block per line.

    Slots outside an article count only on pages without one; articles inside furniture, such as readers'
    comments, are none. Without ``slots`` the page is its own wrapper.
    """
    tokens, blocks = page_blocks(page)
    around = places(tokens)
    if slots is None:
        slots = frozenset(p for p in set(around) if not kind_of(p)[1])
    has_article = any(article and not furniture for article, furniture in map(kind_of, set(around)))
    return "\n".join(text for k, text in blocks if around[k] in slots and kind_of(around[k])[0] == has_article)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of ``pages(page_id, url, html)``; other columns are ignored.

    One row per input row: ``page_id``, ``url`` and ``text``: character references decoded, white
    space within a block turned into one space, blocks joined by a line feed. Null or empty pages
    and pages without an article or free text give an empty text. Pages without a host in their
    url share one wrapper.
    """
    pages = pages.select("page_id", "url", "html", F.lower(F.coalesce(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit(""))).alias("host"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, frozenset[str]] = {}
            texts = []
            for page, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if wrapper not in known:
                    known[wrapper] = article_slots(json.loads(wrapper or "[]"))
                texts.append(main_text(page or "", known[wrapper]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = pages.join(infer_wrappers(pages), "host", "left").select("page_id", "url", "html", "wrapper")
    return joined.mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page, as input for the document steps."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
