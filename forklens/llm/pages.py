"""Main text of web pages, with site templates removed.

Two things decide what is not part of an article.  Markup says it for most
pages: menus, footers, forms and so on have elements, roles or class names of
their own.  Where markup is silent, the site gives it away: an element
whose whole subtree comes again on many pages of one host, around different
articles, belongs to the host's template.  Subtrees are hashed, counted per host
in Spark, and deleted where they recur.

Pages are told apart by their longest block of text, so copies of one article
count once.  An element that holds this block is never template.

Names and forms may also be around the whole article, as in ``<div class="with-sidebar">``.
So an element that holds an article or the page's longest block is not dropped for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklens.session import cut_lineage

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S
)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Their content is not markup.
RAW = set("script style textarea title xmp noembed noframes".split())
NEVER_TEXT = RAW | set(
    "head noscript template nav footer aside form iframe object svg canvas video audio map menu button select dialog".split()
)
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# An open element of the key ends where one of the values starts.
ENDS = {
    "p": BLOCKS - {"caption", "td", "th", "tr", "tbody", "thead", "tfoot"},
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"},
}
CONTAINERS = set("article aside blockquote body div section main td th table ul ol dl html".split())
ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
# Parts of class names and ids that mark something other than the article.
NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs cookie cookies consent gdpr notice popup modal newsletter subscribe signup comment comments "
    "disqus respond share sharing social related footer masthead toolbar pagination".split()
)
# Inside an article only these can belong to the site's template; paragraphs, headings and lists are its author's.
BOXES = {"div", "section", "header"}


@dataclass
class Element:
    tag: str
    dropped: bool
    in_article: bool
    first: int  # place in the page's events
    end: int = 0
    shown: int = 0  # blocks before it
    blocks: int = 0  # blocks before its end


@dataclass
class Page:
    blocks: list[str] = field(default_factory=list)
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)  # hash, first block, end
    longest: int = 0  # hash of the longest block
    doubtful: bool = False  # something was dropped for its name or as a form


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def _unwanted(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether markup says for certain that an element is not part of an article."""
    if (tag in NEVER_TEXT and tag != "form") or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        value, name = "".join(values).lower(), name.lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in ROLES):
            return True
    return False


def _doubtful(tag: str, attributes: str) -> bool:
    """Whether an element is a form or named like something other than an article."""
    if tag == "form":
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    return any(
        name.lower() in ("class", "id") and not NAMES.isdisjoint(re.split(r"[\s_-]+", "".join(values).lower()))
        for name, *values in ATTRIBUTE.findall(attributes)
    )


def parse(html: str) -> Page:
    """Blocks of text that markup leaves, and the subtrees around them that may be template."""
    page = _read(html, set())
    if page.doubtful:
        spared: set[int] = set()
        _read(html, spared, judge=True)
        if spared:
            return _read(html, spared)
    return page


def _read(html: str, spared: set[int], judge: bool = False) -> Page:
    """Parse a page, keeping the doubtful elements that start at ``spared``; to ``judge`` is to find these."""
    doubtful: list[tuple[int, Element]] = []
    marked: list[int] = []  # articles without a doubtful name, as places in the events
    events: list[str] = []  # start tags and blocks in order: what a subtree's hash covers
    open_: list[Element] = []
    elements: list[Element] = []
    blocks: list[tuple[str, bool]] = []  # text, in an article
    text: list[str] = []
    articles = 0

    def end_block() -> None:
        if text:
            block = " ".join(unescape("".join(text)).split())
            text.clear()
            if block:
                blocks.append((block, bool(open_) and open_[-1].in_article))
                events.append(block)

    def close(upto: int) -> None:
        while len(open_) > upto:
            if open_[-1].tag in BLOCKS:
                end_block()
            done = open_.pop()
            done.end, done.blocks = len(events), len(blocks)

    at, size = 0, len(html)
    while at < size:
        found = TOKEN.search(html, at)
        until = found.start() if found else size
        if until > at and not (open_ and open_[-1].dropped):
            text.append(html[at:until])
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if closing:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i].tag == tag:
                    close(i)
                    break
                if open_[i].tag in CONTAINERS and tag not in CONTAINERS and tag not in NEVER_TEXT:
                    break  # a stray end tag does not end what is around its container
            continue
        if tag in BLOCKS:
            end_block()
            for i in range(len(open_) - 1, -1, -1):
                if tag in ENDS.get(open_[i].tag, ()):
                    close(i)
                    break
                if open_[i].tag in CONTAINERS:
                    break
        elif tag == "br":
            text.append(" ")
        if tag in VOID or attributes.endswith("/") and tag not in BLOCKS and tag not in RAW:
            continue
        around = open_[-1] if open_ else None
        in_article = bool(around and around.in_article)
        dropped = bool(around and around.dropped) or _unwanted(tag, attributes, in_article)
        doubt = not dropped and _doubtful(tag, attributes)
        dropped = dropped or (doubt and not judge and found.start() not in spared)
        if not dropped and not in_article and (tag in ("article", "main") or 'role="main"' in attributes):
            in_article, articles = True, articles + 1
            if not doubt:
                marked.append(len(events))
        if tag in RAW:
            ended = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = ended.end() if ended else size
            continue
        if dropped and not (around and around.dropped):
            end_block() if tag in BLOCKS else None
        element = Element(tag, dropped, in_article, len(events), shown=len(blocks))
        events.append(f"<{tag}")
        open_.append(element)
        if doubt:
            doubtful.append((found.start(), element))
        if not dropped and tag in BLOCKS:
            elements.append(element)
    close(0)
    end_block()

    if judge:
        most = max(range(len(blocks)), key=lambda i: len(blocks[i][0]), default=-1)
        spared.update(at for at, e in doubtful if e.shown <= most < e.blocks or any(e.first < m < e.end for m in marked))
    page = Page(doubtful=bool(doubtful))
    # Where the page marks its article, the rest goes.
    place, kept = [], 0
    for _, inside in blocks:
        place.append(kept)
        kept += inside or not articles
    place.append(kept)
    page.blocks = [b for b, inside in blocks if inside or not articles]
    longest = max(range(len(page.blocks)), key=lambda i: len(page.blocks[i]), default=-1)
    page.longest = _hash(page.blocks[longest]) if page.blocks else 0
    for e in elements:
        # What holds the longest block is never template.
        around = place[e.shown] <= longest < place[e.blocks]
        if place[e.blocks] > place[e.shown] and not around and (not e.in_article or e.tag in BOXES):
            subtree = _hash("\0".join(events[e.first : e.end]))
            page.subtrees.append((subtree, place[e.shown], place[e.blocks]))
    return page


PARSED = "text string, longest bigint, blocks array<string>, subtrees array<struct<hash:bigint,first:int,end:int>>"


def _parsed(pages: DataFrame) -> DataFrame:
    """Page columns but html, and what :func:`parse` finds.

    ``text`` is final where no subtree is in question; ``blocks`` are listed only where one is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtree = pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            found = [parse(x or "") for x in batch.column("html").to_pylist()]
            names = [n for n in batch.schema.names if n != "html"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names] + [
                    pa.array(["\n".join(p.blocks) for p in found], pa.string()),
                    pa.array([p.longest for p in found], pa.int64()),
                    pa.array([p.blocks if p.subtrees else None for p in found], pa.list_(pa.string())),
                    pa.array([[dict(zip(("hash", "first", "end"), s, strict=True)) for s in p.subtrees] for p in found], pa.list_(subtree)),
                ],
                names=[*names, "text", "longest", "blocks", "subtrees"],
            )

    return pages.mapInArrow(run, f"row bigint, page_id bigint, url string, {PARSED}")


def main_text(pages: DataFrame, many: int = 5) -> DataFrame:
    """(page_id, url, text) for each row of ``pages`` (page_id, url, html).

    ``text`` has the article's blocks in page order, one to a line, white space
    within a block as single spaces, character references decoded.  It is
    empty for a null or empty page or one without an article's text.  A subtree is
    template if it comes on ``many`` pages of a host around different articles.
    Repeated rows each get their text; pages without a url count as one host.
    """
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("bigint").alias("page_id"), "url", "html"
    )
    parsed = _parsed(rows)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    in_question = cut_lineage(parsed.where("blocks IS NOT NULL").withColumn("host", host).drop("text"))
    subtrees = in_question.select("row", "host", "longest", F.explode("subtrees").alias("s")).select("row", "host", "longest", "s.*")
    template = subtrees.groupBy("host", "hash").agg(F.count_distinct("longest").alias("pages")).where(F.col("pages") >= many)
    gone = (
        subtrees.join(template, ["host", "hash"])
        .select("row", F.explode(F.sequence(F.col("first"), F.col("end") - 1)).alias("block"))
        .groupBy("row").agg(F.collect_set("block").alias("gone"))
    )
    kept = F.filter(F.col("blocks"), lambda _, i: ~F.coalesce(F.array_contains("gone", i), F.lit(False)))
    cleaned = in_question.join(gone, "row", "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))
    return parsed.where("blocks IS NULL").select("page_id", "url", "text").unionByName(cleaned)
