"""Extract the main text of web pages, without what surrounds it or comes from the site's template.

Elements whose name, role or class says that they are no article text are left out.
A site's template is found by counting: subtrees that recur across many different
pages of a host are deleted from all of them. Where a page marks its article, only
text inside it counts, and what recurs there is deleted too, unless that is most of it:
then the pages are editions of one text.

Only hashes of subtrees are counted. What they say comes back to the pages as ranges of
text blocks, so no page's text waits for its site.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import small, stored, table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>""", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)", re.IGNORECASE)
#: Elements whose content is text up to their end tag, whatever it holds.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same group.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = set("address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements and roles that mark the article; the surest one that a page has counts.
ARTICLE = {"main": 1, "article": 2}
#: Elements that never hold article text, and those that don't outside an article.
DROPPED = set("head nav footer aside form button select datalist dialog svg math canvas object audio video template menu".split())
DROPPED_OUTSIDE = {"header"}
#: Words in a class, id or role that say the same of a block. Names like ``comment-body`` are split into words.
NOT_TEXT = set(
    "ad ads adbox advert adverts advertisement advertisements adsense banner-ad sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs pagination "
    "sidebar aside complementary footer contentinfo cookie cookies cookie-banner cookie-notice consent gdpr notice notices popup modal overlay newsletter subscribe signup login "
    "search comment comments reader-comments comment-list respond disqus share sharing social related recommended widget".split()
)
NOT_TEXT_OUTSIDE = {"header", "banner", "masthead", "site-header", "page-header", "toolbar", "topbar"}
#: Names that start with these describe what surrounds a part, such as ``has-sidebar``.
ABOUT = {"has", "with", "no", "without", "is"}


def named(attributes: str) -> tuple[set[str], set[str]]:
    """The words of an element's class, id and role, and its roles."""
    words, roles = set(), set()
    for kind, *values in NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            parts = re.split("[-_]+", name)
            words.update([name] if parts[0] in ABOUT else [name, *parts])
            if kind.lower() == "role":
                roles.add(name)
    return words, roles


def parse_page(html: str) -> tuple[list[str], list[tuple[int, int, int]], bool]:
    """The page's text blocks in order, its subtrees and whether the blocks are those of a marked article.

    A subtree is a hash of its content, its first block and the one after its last. Of
    subtrees with the same blocks, only the innermost is given: it recurs wherever the
    others do. Time grows with the length of the page, however deep its elements.
    """
    blocks: list[str] = []
    level: list[int] = []
    subtrees: dict[tuple[int, int], int] = {}
    text: list[str] = []
    # Name, dropped, how surely in an article, blocks before, and content: raw text and the hashes of inner elements.
    stack: list[tuple[str, bool, int, int, list[str]]] = [("", False, 0, 0, [])]
    opened, unclosed = Counter(), set()

    def end_block() -> None:
        if text:
            block = " ".join("".join(text).split())
            text.clear()
            if block:
                blocks.append(block)
                level.append(stack[-1][2])

    def close() -> None:
        end_block()
        name, dropped, _, first, content = stack.pop()
        opened[name] -= 1
        mark = hashlib.blake2b("\0".join([name, *content]).encode("utf-8", "replace"), digest_size=8).digest()
        stack[-1][4].append(mark.hex())
        if not dropped and len(blocks) > first:
            subtrees.setdefault((first, len(blocks)), int.from_bytes(mark, "little", signed=True))

    at, size, last = 0, len(html), html.rfind(">")
    while at < size:
        found = TOKEN.search(html, at) if at <= last or html.find("<!--", at) >= 0 else None
        until = found.start() if found else size
        if until > at and not stack[-1][1]:
            text.append(unescape(html[at:until]))
            stack[-1][4].append(html[at:until])
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if found[1]:
            if name in INLINE:
                continue
            end_block()
            if opened[name]:
                while stack[-1][0] != name:
                    close()
                close()
            continue
        if name in RAW:
            end = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(html, at)
            at = end.start() if end else size
            continue
        if name == "br":
            if not stack[-1][1]:
                text.append(" ")
            continue
        if name in VOID:
            if name == "hr":
                end_block()
            continue
        hidden = bool(found[3] and HIDDEN.search(found[3]))
        if name in INLINE:
            if hidden and name not in unclosed:  # its text goes with it
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else at
                if not end:
                    unclosed.add(name)
            continue
        while stack[-1][0] in ENDS.get(name, ()) or (stack[-1][0] == "p" and name in ENDS_PARAGRAPH):
            close()
        end_block()
        _, dropped, article, _, _ = stack[-1]
        words, roles = named(found[3]) if found[3] else (set(), set())
        unwanted = hidden or name in DROPPED or bool(words & NOT_TEXT) or (not article and (name in DROPPED_OUTSIDE or bool(words & NOT_TEXT_OUTSIDE)))
        sure = max(article, ARTICLE.get(name, 0), *(ARTICLE.get(role, 0) for role in roles))
        stack.append((name, dropped or (unwanted and name not in ("html", "body")), sure, len(blocks), []))
        opened[name] += 1
    while len(stack) > 1:
        close()
    end_block()
    surest = max(level, default=0)
    kept = [at for at, sure in enumerate(level) if sure == surest]
    before = [0]  # kept blocks before each block
    for sure in level:
        before.append(before[-1] + (sure == surest))
    ranges: dict[tuple[int, int], int] = {}
    for (first, end), mark in subtrees.items():
        if before[first] < before[end]:
            ranges.setdefault((before[first], before[end]), mark)
    return [blocks[at] for at in kept], [(mark, first, end) for (first, end), mark in ranges.items()], surest == 2


def fingerprint(blocks: list[str]) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(blocks).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def find_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``host``, ``section``, the page's ``print`` and its ``subtrees``."""
    kind = pa.list_(pa.struct([("mark", pa.int64()), ("first", pa.int32()), ("end", pa.int32())]))
    for batch in small(batches):
        prints, found = [], []
        for html in batch["html"].to_pylist():
            blocks, subtrees, _ = parse_page(html or "")
            prints.append(fingerprint(blocks))
            found.append([dict(zip(("mark", "first", "end"), s, strict=True)) for s in subtrees])
        yield pa.record_batch([batch["host"], batch["section"], pa.array(prints, pa.int64()), pa.array(found, kind)], ["host", "section", "print", "subtrees"])


def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The page with its text ``blocks``, its ``print`` and whether it marks an ``article``."""
    for batch in small(batches):
        parsed = [parse_page(html or "") for html in batch["html"].to_pylist()]
        blocks, article = [p[0] for p in parsed], [p[2] for p in parsed]
        columns = [*(batch[c] for c in ("page_id", "url", "host", "section")), pa.array(map(fingerprint, blocks), pa.int64()), pa.array(blocks, pa.list_(pa.string())), pa.array(article, pa.bool_())]
        yield pa.record_batch(columns, ["page_id", "url", "host", "section", "print", "blocks", "article"])


def main_text(pages: DataFrame, least_pages: int = 3, share: float = 0.3, least_in_section: int = 10) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; blocks are joined by line breaks, a page without text has "".

    A subtree is template if it occurs in at least ``least_pages`` different pages of
    a host and in at least ``share`` of them. So a host has few templates for each
    page that it has. The same holds for a section of a host (the first part of the
    path), but with ``least_in_section`` pages: in a section of few pages, a sentence
    that three articles share would count as template. A marked article of which
    templates are more than half stays whole.
    """
    address = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*(/[^/?#]*)?"
    part = lambda number: F.regexp_extract(F.coalesce("url", F.lit("")), address, number)
    host = F.lower(part(1))
    placed = pages.select("page_id", "url", "html", F.xxhash64(host).alias("host"), F.xxhash64(host, part(2)).alias("section"))
    shape = "host long, section long, print long, subtrees array<struct<mark:long,first:int,end:int>>"
    parsed = stored(placed.select("host", "section", "html").mapInArrow(find_subtrees, shape).dropDuplicates(["host", "section", "print"]), "subtrees")
    marks = parsed.select("host", "section", F.explode("subtrees.mark").alias("mark"), "print")
    counts = stored(marks.distinct().groupBy("host", "section", "mark").agg(F.count("*").alias("n")), "counts")
    sizes = parsed.groupBy("host", "section").agg(F.count("*").alias("pages"))

    def templates(site: str, least: int) -> DataFrame:
        often = counts.groupBy(site, "mark").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        return often.join(sizes.groupBy(site).agg(F.sum("pages").alias("pages")), site).where(F.col("n") >= share * F.col("pages")).select(site, "mark")

    subtrees = parsed.select("host", "section", "print", F.inline("subtrees"))
    found = [subtrees.join(templates(site, least), [site, "mark"], "left_semi").select(subtrees.columns) for site, least in (("host", least_pages), ("section", least_in_section))]
    page = ["host", "section", "print"]
    deleted = stored(found[0].union(found[1]).groupBy(*page).agg(F.collect_set(F.struct("first", "end")).alias("deleted")), "deleted")

    texts = placed.mapInArrow(find_blocks, "page_id long, url string, host long, section long, print long, blocks array<string>, article boolean").join(deleted, page, "left")
    template = lambda at: F.exists("deleted", lambda r: (r["first"] <= at) & (at < r["end"]))
    whole, rest = F.array_join("blocks", "\n"), F.array_join(F.filter("blocks", lambda _, at: ~template(at)), "\n")
    text = F.when(F.col("deleted").isNull() | (F.col("article") & (2 * F.length(rest) < F.length(whole))), whole).otherwise(rest)
    return texts.select("page_id", "url", text.alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages and its length."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
