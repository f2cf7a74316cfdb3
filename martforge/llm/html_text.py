"""Main text of web pages, without menus, notices, adverts, comments and site templates.

A page is parsed once, into the blocks of its article (of the whole page if it marks
none) less what element names, roles and class names tell to be furniture.  Elements
that a site repeats are found by content: every block-level subtree has a hash, Spark
counts the hashes per host, and the blocks of subtrees that recur on a good share of
their host's pages are deleted.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martforge.llm.files import few_rows_at_once, saved

#: A template stands on so many pages of its host, and on such a share of them, at the least.
MIN_TEMPLATE_PAGES = 5
MIN_TEMPLATE_SHARE = 0.2
#: Inside a marked article, where recurring text is more often meant, on such a share.
MIN_ARTICLE_SHARE = 0.5
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# Entries of lists and tables: short values that recur by chance and mean something only among the others.
ENTRIES = {"li", "dt", "dd", "tr", "td", "th"}
NEVER_TEXT = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "math", "canvas", "nav", "footer",
              "aside", "button", "select", "textarea", "dialog", "menu", "audio", "video"}
FURNITURE_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "dialog", "alertdialog", "alert", "menu"}
# A page that "has-sidebar" or "no-sidebar", or a page builder's "widget-container", is no furniture itself.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|"
    r"widget(?![_-](?:container|wrap)))(?:$|[\s_-])", re.IGNORECASE)
NO_TEMPLATE = INLINE | ENTRIES | {"html", "body"}
# An open element of the first kind ends where one of the second begins.
ENDS_AT = {"p": {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2",
                 "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"},
           "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
           "th": {"td", "th", "tr"}, "option": {"option"}}
CLOSES = {tag: {name for name, enders in ENDS_AT.items() if tag in enders} for tag in set().union(*ENDS_AT.values())}
# Anything but these ends the head, whether or not its end tag is there.
IN_HEAD = {"html", "head", "title", "base", "link", "meta", "script", "style", "noscript", "template"}
# Where the search for such an open element stops.
SCOPES = {"article", "body", "div", "dl", "html", "main", "ol", "section", "table", "ul", "td", "th", "blockquote"}


class Element:
    """An element: what its name and attributes say it is, what it holds, and a hash of all that."""

    __slots__ = ("tag", "attributes", "furniture", "named", "article", "children", "digest", "size", "holds_article")

    def __init__(self, tag: str, attributes: dict[str, str | None]) -> None:
        role = attributes.get("role")
        self.tag, self.attributes, self.children = tag, attributes, []
        self.furniture = tag in NEVER_TEXT or role in FURNITURE_ROLES or "hidden" in attributes
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}" if attributes else ""
        self.named = tag == "form" or tag not in ("html", "body", "main") and bool(FURNITURE_NAMES.search(names))
        self.article = (tag in ("article", "main") or role in ("main", "article")) and not self.furniture and not self.named
        self.holds_article = self.article
        self.digest, self.size = b"", 0

    def number(self) -> int:
        return int.from_bytes(self.digest, "big", signed=True)


class Tree(HTMLParser):
    """The element tree of a page, with elements closed where browsers close them."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#page", {})
        self.open, self.names = [self.root], Counter(["#page"])
        self.feed(html)
        self.close()
        while self.open:
            self._end()

    def _end(self) -> None:
        e = self.open.pop()
        self.names[e.tag] -= 1
        own = hashlib.blake2b(repr((e.tag, sorted((k, v or "") for k, v in e.attributes.items()))).encode("utf-8", "replace"), digest_size=8)
        for child in e.children:
            if isinstance(child, str):
                text = " ".join(child.split())
                own.update(b"t" + text.encode("utf-8", "replace"))
                e.size += len(text)
            else:
                own.update(b"e" + child.digest)
                if not child.furniture:
                    e.size += child.size
                    e.holds_article |= child.holds_article
        e.digest = own.digest()

    def _end_with(self, tag: str) -> None:
        """End the innermost open element of that name, and all inside it."""
        while self.open[-1].tag != tag:
            self._end()
        self._end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.names["head"] and tag not in IN_HEAD:
            self._end_with("head")
        closes = CLOSES.get(tag, ())
        if any(self.names[name] for name in closes):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in closes:
                    while len(self.open) > i:
                        self._end()
                    break
                if self.open[i].tag in SCOPES:
                    break
        e = Element(tag, dict(attrs))
        self.open[-1].children.append(e)
        if tag in VOID:
            return
        self.open.append(e)
        self.names[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.names[tag]:
            self._end_with(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._end()
        self.open[-1].children.append(data)


def _is_furniture(e: Element, inside_article: bool, page_size: int) -> bool:
    """Furniture by its kind; by its name only if it isn't what holds most of the page's text."""
    if e.furniture or e.tag == "header" and not inside_article:
        return True
    return e.named and not (2 * e.size > page_size and (e.holds_article or e.tag == "form"))


def _articles(root: Element) -> tuple[list[Element], list[int]]:
    """The page's outermost articles, in order, and the hashes of blocks around them that may be template."""
    found, around, todo = [], [], [root]
    while todo:
        e = todo.pop()
        if _is_furniture(e, False, root.size):
            continue
        if e.article:
            found.append(e)
            continue
        if e is not root and not e.holds_article and e.tag not in NO_TEMPLATE:
            around.append(e.number())
        todo += [c for c in reversed(e.children) if isinstance(c, Element)]
    return found, around


def page_blocks(root: Element) -> tuple[bool, int, list[str], list[tuple[int, int, int]], list[int]]:
    """Whether the page marks an article; a hash of its content; its blocks; the subtrees that may be template, as
    (hash, first block, block behind the last); and hashes of more such subtrees, around the article."""
    articles, around = _articles(root)
    kept, blocks, subtrees = articles or [root], [], []
    line: list[str] = []

    def flush() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    # Depth first without recursion: pages may nest as deep as they like.
    todo: list[Element | str | tuple[Element, int]] = list(reversed(kept))
    while todo:
        e = todo.pop()
        if isinstance(e, str):
            line.append(e)
        elif isinstance(e, tuple):
            flush()
            e, first = e
            if len(blocks) > first and e.tag not in NO_TEMPLATE and e not in kept:
                subtrees.append((e.number(), first, len(blocks)))
        elif _is_furniture(e, bool(articles), root.size) and e not in kept:
            line.append(" ")
        else:
            if e.tag in ("br", "img"):
                line.append(" ")
            if e.tag not in INLINE:
                flush()
                todo.append((e, len(blocks)))
            todo += reversed(e.children)
    flush()
    content = hashlib.blake2b(b"".join(e.digest for e in kept), digest_size=8).digest()
    return bool(articles), int.from_bytes(content, "big", signed=True), blocks, subtrees, around if articles else []


def main_text(html: str) -> str:
    """The text of a single page, whose site is not known."""
    return "\n".join(page_blocks(Tree(html).root)[2])


def extract_text(pages: DataFrame, min_pages: int = MIN_TEMPLATE_PAGES, min_share: float = MIN_TEMPLATE_SHARE) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every row of ``page_id, url, html``.

    White space inside a block becomes one space and blocks are joined by line
    breaks.  A block is template if at least ``min_pages`` different pages of its host
    and ``min_share`` of them hold it, inside a marked article half of them; inline elements
    and single entries of lists and tables never are, nor is a page that is copied as a whole.  A null or blank html gives
    an empty text; rows without a url form a host of their own.  Repeated rows each
    keep their row, and an empty table gives an empty result.  Other columns are
    ignored, whatever their names.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#]*@)?([^/?#:]*)", 1))
    rows = pages.select(F.struct("page_id", "url").alias("row"), F.xxhash64("page_id", "url", "html").alias("page"), host.alias("host"),
                        F.coalesce("html", F.lit("")).alias("html"))
    found = "marked boolean, content long, blocks array<string>, subtrees array<struct<digest:long,first:int,last:int>>, around array<long>"
    schema = StructType([*rows.drop("html").schema.fields, *StructType.fromDDL(found).fields])
    arrow = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [page_blocks(Tree(html).root) for html in batch.column("html").to_pylist()]
            subtrees = [[dict(zip(("digest", "first", "last"), x)) for x in p[3]] for p in parsed]
            columns = [[p[i] for p in parsed] for i in (0, 1, 2)] + [subtrees, [p[4] for p in parsed]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[3:]))], arrow.names)

    with few_rows_at_once(pages.sparkSession):
        parsed = saved(rows.mapInArrow(parse, schema), "page-blocks")

    # Pages count by their content, so that a page which is copied as a whole is no template.
    hashes = F.concat(F.transform("subtrees", lambda x: x["digest"]), "around")
    hosts = parsed.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    recurring = (parsed.select("host", "content", F.explode(hashes).alias("digest")).distinct().groupBy("host", "digest").agg(F.count("*").alias("n"))
                 .where(F.col("n") >= min_pages).join(hosts, "host").select("host", "digest", (F.col("n") / F.col("pages")).alias("share")))
    templates = (parsed.select("page", "host", "marked", F.inline("subtrees")).join(recurring, ["host", "digest"])
                 .where(F.col("share") >= F.when(F.col("marked"), max(MIN_ARTICLE_SHARE, min_share)).otherwise(min_share))
                 .groupBy("page").agg(F.collect_set(F.struct("first", "last")).alias("templates")))
    # Once stored, their size is known: few are broadcast, and the texts stay where they are.
    templates = saved(templates, "page-templates")
    left = F.filter("blocks", lambda _, i: ~F.exists("templates", lambda t: (i >= t["first"]) & (i < t["last"])))
    text = F.array_join(F.when(F.col("templates").isNull(), F.col("blocks")).otherwise(left), "\n")
    return (parsed.select("row", "page", "blocks").join(templates, "page", "left")
            .select("row.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")))
