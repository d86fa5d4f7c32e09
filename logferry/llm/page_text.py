"""Main text of web pages, by deducing the template that the pages of a host share.

Template parts occur on the pages of a host in step: their occurrence vectors (how often on which
page) are equal.  Elements with equal vectors form one equivalence class.  The classes whose
elements enclose one another, once on a page, are the template; what varies inside them are its
slots.  The main slot is the innermost template element that holds most of the running text,
links and page furniture not counted.

Lines of text are tokens as well.  A line that (nearly) all pages of a host repeat, such as a notice
inside the article, belongs to the template, whatever element it stands in.  All other text of the
main slot is extracted.

Names such as ``sidebar`` mark furniture, but also the layout around an article (``has-sidebar``).
So a name never decides about the page's body, main part or article, nor about an element that
holds most of the page's running text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logferry.llm.shared import written

_TAG = re.compile(r"<(?:(!--)|[!?]|(/?)([A-Za-z][A-Za-z0-9:-]*))")
_TAG_END = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
#: Elements whose content is no markup and no article text, with their closing tags.
_OPAQUE = {name: re.compile(rf"</{name}\s*+>", re.IGNORECASE)
           for name in ("script", "style", "textarea", "title", "noscript", "template", "iframe")}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements that never hold article text.
_FURNITURE = frozenset("nav footer aside button select option menu dialog svg object canvas".split())
#: Elements that hold none unless they enclose the page: a form around all of it, a head that is never closed.
_WRAPPERS = frozenset(["form", "head"])
#: Words in class, id or role that mark menus, notices, adverts and reader comments.
_MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Of these, the reader comments: they may be longer than the article.
_REPLIES = frozenset("comment comments disqus replies respond".split())
#: Names that say what an element has or lacks, not what it is.
_STATE = re.compile(r"(?:^|[-_])(?:has|with|without)[-_]|^no[-_][a-z]+$")
_CONTAINER = r"^(article|main|section|div|td|center|body)(\.|$)"
_MAIN = r"^(article|main)(\.|$)"
#: Elements that a page has once.  Their names tell pages apart, not places in the template.
_PAGE_PARTS = frozenset(["html", "body", "main"])
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text: they do not part words.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub "
    "sup time tt u var wbr".split())


@dataclass(slots=True)
class Place:
    """An element path of a page: elements of equal names inside equal elements.

    ``key`` is the same on all pages, ``parent`` is the index of the path around it.
    """

    key: int
    parent: int
    label: str
    depth: int
    times: int = 0


#: A piece of text: the index of its place, whether it is page furniture or a link, whether a block begins.
Piece = tuple[int, bool, bool, bool, str]


def _hash(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=1 << 16)
def _place_key(parent: int, label: str) -> int:
    return _hash(f"{parent}/{label}".encode(errors="replace"))


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, slash, lower-case name and attributes of each tag, in time linear in the page.

    Comments and elements without text are one tag with an empty name.  A tag without ``>`` is text.
    Where the quotes of a tag don't close before the page ends, quotes are ignored from there on.
    """
    at, last, quotes = 0, page.rfind(">"), True
    while tag := _TAG.search(page, at):
        start, at = tag.span()
        name, attributes = (tag[3] or "").lower(), ""
        if tag[1]:
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
        elif last < at:
            continue
        else:
            whole = _TAG_END.match(page, at) if name and quotes else None
            quotes = quotes and (not name or whole is not None)
            end = whole.end() if whole else page.find(">", at) + 1
            attributes, at = page[at:end - 1], end
            if name in _OPAQUE and not tag[2]:
                closing = _OPAQUE[name].search(page, at)
                name, at = "", closing.end() if closing else len(page)
        yield start, at, tag[2] or "", name, attributes


def read_page(page: str) -> tuple[list[Piece], list[Place]]:
    """The text pieces of a page in order, and its element paths, outer ones first; the first is the page itself.

    Unclosed elements end with the element around them, an unclosed paragraph also where the next
    block begins; unknown closing tags are ignored.  Whether an element marked as furniture is
    spared for its share of the running text is known at the end.
    """
    places, known = [Place(0, 0, "", 0)], {}
    pieces: list[tuple[int, int, bool, bool, str]] = []
    around, spared_from, held = [0], [0.0], [0]  # of each marked element; the first stands for the page
    # name, place, mark, inside a link, inside an article, where the paragraph around it opened (-1: none)
    stack: list[tuple[str, int, int, bool, bool, int]] = [("", 0, 0, False, False, -1)]
    opened: Counter[str] = Counter()
    block, at = True, 0

    def close(depth: int) -> None:
        opened.subtract(entry[0] for entry in stack[depth:])
        del stack[depth:]

    for start, end, slash, name, attributes in _tags(page):
        if start > at:
            pieces.append((*stack[-1][1:4], block, page[at:start]))
            block = False
        at = end
        if not name:
            continue
        block |= name not in _INLINE
        if slash:
            if opened[name] > 0:
                depth = len(stack) - 1
                while stack[depth][0] != name:
                    depth -= 1
                close(depth)
        elif name not in _VOID and not attributes.endswith("/"):
            if name not in _INLINE and stack[-1][5] > 0:
                close(stack[-1][5])
            _, place, mark, link, in_article, paragraph = stack[-1]
            names = sorted({w.lower() for m in _NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").split()}) \
                if attributes else []
            least = _least_share(name, names, in_article)
            if least:
                around.append(mark)
                spared_from.append(least)
                held.append(0)
                mark = len(held) - 1
            label = ".".join([name, *names]) if name not in _PAGE_PARTS else name
            inner = known.setdefault((place, label), len(places))
            if inner == len(places):
                places.append(Place(_place_key(places[place].key, label), place, label, places[place].depth + 1))
            places[inner].times += 1
            if name not in _INLINE:
                paragraph = len(stack) if name == "p" else -1
            stack.append((name, inner, mark, link or name == "a", in_article or name == "article", paragraph))
            opened[name] += 1
    if at < len(page):
        pieces.append((*stack[-1][1:4], block, page[at:]))
    for _, mark, link, _, text in pieces:
        if not link:
            held[mark] += len(text.strip())
    for mark in range(len(held) - 1, 0, -1):  # inner elements before outer ones
        held[around[mark]] += held[mark]
    idle = [False]
    for mark in range(1, len(held)):
        idle.append(idle[around[mark]] or held[mark] <= spared_from[mark] * held[0])
    return [(place, idle[mark], *rest) for place, mark, *rest in pieces], places


def text_lines(pieces: list[Piece], inside: list[bool] | None = None) -> Iterator[str]:
    """The text of each block without page furniture, white space made single; only of places ``inside``, if given."""
    line, begins = [], False
    for place, idle, _, new, text in pieces:
        begins |= new
        if idle or inside and not inside[place]:
            continue
        if begins and line:
            yield " ".join("".join(line).split())
            line = []
        line.append(html.unescape(text))
        begins = False
    yield " ".join("".join(line).split())


def line_key(line: str) -> int:
    """The token that stands for a line of text."""
    return _hash(line.encode(errors="replace"))


def _least_share(name: str, names: list[str], in_article: bool) -> float:
    """The share of the page's running text above which an element isn't furniture: 0 if it never is, 1 if always."""
    if name in _FURNITURE or name == "header" and not in_article:
        return 1.0
    if name in _PAGE_PARTS or name == "article" and not in_article:
        return 0.0
    marks = {part for w in names if not _STATE.search(w) for part in re.split(r"[-_]", w)} & _MARKS if names else ()
    if marks and not _REPLIES.isdisjoint(marks):
        return 0.9
    return 0.5 if marks or name in _WRAPPERS else 0.0


def main_text(page: str, slot: int | None, repeated: frozenset[int] = frozenset()) -> str:
    """All text inside the place ``slot`` without page furniture and ``repeated`` lines, in page order.

    A page that lacks the slot gives the text of its own article or main element, or else of the
    whole page, again without furniture and repeated lines.
    """
    pieces, places = read_page(page)
    if slot is None or all(place.key != slot for place in places[1:]):
        slot = next((place.key for place in places if re.search(_MAIN, place.label)), 0)
    inside: list[bool] = []
    for place in places:
        inside.append(place.key == slot or bool(inside) and inside[place.parent])
    return " ".join(line for line in text_lines(pieces, inside) if line and not (repeated and line_key(line) in repeated))


def host_name(url: Column) -> Column:
    """The host of a web address in lower case, empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url.cast("string"), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]*)", 1)),
                      F.lit(""))


def token_vectors(pages: DataFrame) -> DataFrame:
    """For each host and token: pages, on how many it is single, characters, occurrence vector.

    Tokens are element paths, with the ``label`` and depth of their innermost element, and lines of
    text, whose label is null.  The vector is kept as a 64-bit sum over pages, which is equal for
    tokens that occur equally often on the same pages.  Each task sums its own pages first.
    """
    schema = pa.schema([("host", pa.string()), ("token", pa.int64()), ("label", pa.string()), ("depth", pa.int64()),
                        ("pages", pa.int64()), ("single", pa.int64()), ("chars", pa.int64()), ("vector", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[tuple[str, int, str | None, int], list[int]] = {}
            for host, key, page in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                pieces, places = read_page(page or "")
                chars = [0] * len(places)
                for place, idle, link, _, text in pieces:
                    if not (idle or link):
                        chars[place] += len(text)
                for place in range(len(places) - 1, 0, -1):  # inner elements before outer ones
                    chars[places[place].parent] += chars[place]
                found = [((host, p.key, p.label, p.depth), p.times, size) for p, size in zip(places[1:], chars[1:], strict=True)]
                found += [((host, line_key(line), None, 0), times, times * len(line))
                          for line, times in Counter(text_lines(pieces)).items() if line]
                for token, times, size in found:
                    row = totals.setdefault(token, [0, 0, 0, 0])
                    row[0] += 1
                    row[1] += times == 1
                    row[2] += size
                    row[3] ^= crc32(f"{key} {times}".encode()) << 31 ^ crc32(f"{times} {key}".encode())
            if totals:
                yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(
                    zip(*[(*key, *row) for key, row in totals.items()], strict=True), schema, strict=True)], schema=schema)

    slim = pages.select(host_name(F.col("url")).alias("host"), F.col("page_id").cast("string"), F.col("html").cast("string"))
    parts = slim.mapInArrow(count, "host string, token long, label string, depth long, pages long, single long, "
                                   "chars long, vector long")
    return parts.groupBy("host", "token", "label", "depth").agg(
        F.sum("pages").alias("pages"), F.sum("single").alias("single"), F.sum("chars").alias("chars"),
        F.bit_xor("vector").alias("vector"))


def page_templates(vectors: DataFrame, most_pages: float = 0.8, most_text: float = 0.8,
                   least_pages: int = 6) -> DataFrame:
    """The template of each host: host, slot (the main one) and repeated (lines of text).

    An equivalence class is part of the template if its elements occur once a page on at least
    ``most_pages`` of the pages that the largest class covers.  Of the template's containers that
    hold ``most_text`` of the text, the main slot is the one marked as article or main part, or else
    the innermost one.

    Lines on as many pages, and on ``least_pages`` at least, are part of the template too: fewer pages
    may share a line of their articles by chance.  But where such lines make up half of a host's
    text, its pages are copies of one article, and none is.
    """
    tokens = written(vectors.where(F.col("label").isNotNull() | (F.col("pages") >= least_pages)))
    elements = tokens.where("label is not null")
    sizes = elements.groupBy("host").agg(F.max("pages").alias("all_pages"), F.max("chars").alias("all_chars"))
    common = F.col("pages") >= most_pages * F.col("all_pages")
    classes = elements.withColumn("members", F.count("*").over(W.partitionBy("host", "vector", "pages")))
    slots = classes.where(F.col("label").rlike(_CONTAINER) & (F.col("single") == F.col("pages"))).join(sizes, "host") \
        .where(common & (F.col("chars") >= most_text * F.col("all_chars"))).groupBy("host").agg(
            F.max_by("token", F.struct(F.col("label").rlike(_MAIN), "depth", "members", "label", "token")).alias("slot"))
    lines = tokens.where("label is null").join(sizes, "host").where(common).groupBy("host").agg(
        F.when(F.sum("chars") < 0.5 * F.max("all_chars"), F.collect_set("token")).alias("repeated"))
    return slots.join(lines, "host", "full")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars, one row for each row of ``pages``.

    Null or empty html gives an empty text.  Pages without a readable host count as one host.
    Repeated rows stay repeated; other columns are ignored.
    """
    templates = written(page_templates(token_vectors(pages)))
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", slot, frozenset(repeated or ())) for page, slot, repeated in zip(
                *[c.to_pylist() for c in batch.columns[2:]], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())], schema=schema)

    slim = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                        host_name(F.col("url")).alias("page_host"))
    return slim.join(templates, slim["page_host"] == templates["host"], "left") \
        .select("page_id", "url", "html", "slot", "repeated").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
