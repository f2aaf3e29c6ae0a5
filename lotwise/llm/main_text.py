"""Main text of web pages, by site style tree.

Each page is read into branches: containers (sections, lists, tables, divisions) named
by their path of tags and classes below the body. The branches of all pages of a host
merge into one tree, whose nodes count the different contents and the different inner
layouts seen there. A node whose contents and layouts hardly vary, measured by their
entropy, is furniture of the site, and its branch is removed from every page. Copies of
a page count once, and a node that always holds all text of its pages stays.

Branches that their element or class declares as furniture (menus, headers, footers,
side bars, notices, adverts, forms, reader comments) go on any host, also on one with
too few pages to tell. What lies inside an article or main element, or holds one, is
never removed for being alike: copies of an article are still articles.

Text keeps page order: character references are decoded, white space inside a block
becomes one space, and non-empty blocks are joined by newlines. Null and empty pages
and broken markup give whatever text is left, possibly none.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import write_stage
from .words import pieces

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
                    re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_RAW = frozenset("script style noscript template textarea title iframe svg math object".split())
_CONTAINERS = frozenset("""html body main article section div nav header footer aside form ul ol dl table
    menu dialog details fieldset figure""".split())
_BLOCKS = _CONTAINERS | frozenset("""p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre address hr br
    figcaption summary legend head option""".split())
_FURNITURE = frozenset("head nav header footer aside form menu dialog button select".split())
_WORDS = re.compile(r"[a-z]+")
_DECLARED = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside complementary
    contentinfo cookie cookies consent notice notices popup modal newsletter subscribe signup login search
    comment comments disqus replies respond related recommended share sharing social widget toolbar pagination
    pager skip copyright""".split())
#: Class names with these words say what an element has around it, not what it is.
_AROUND = frozenset("has with no without layout wrapper container".split())
_PARTS = frozenset("nav navbar menu header masthead footer sidebar aside banner toolbar search".split())
_TITLED = frozenset("article post entry content story".split())
_ARTICLE = frozenset(["article", "main"])
_VOID = frozenset(["br", "hr"])
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that may lack an end tag, and headings: which open ones the next of the kind ends.
_ENDS = {"li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
         "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]), "tr": frozenset(["tr", "caption"]),
         "option": frozenset(["option"]), **dict.fromkeys(_HEADINGS, _HEADINGS)}
#: Blocks that don't end an open paragraph.
_IN_PARAGRAPH = frozenset("br button select option".split())
#: Containers whose content can't end an element around them.
_CLOSED = _CONTAINERS - {"div", "form"}


def _declares(words: list[str]) -> bool:
    """Whether the words of one class name say furniture; ``with-sidebar`` and ``post-header`` don't."""
    said = _DECLARED.intersection(words)
    if said and not _AROUND.isdisjoint(words):
        said -= _PARTS
    if "header" in said and not _TITLED.isdisjoint(words):
        said -= {"header"}
    return bool(said)


def _declared(attributes: str) -> tuple[str, bool]:
    """Class names of an element, and whether its attributes declare it as furniture."""
    names, furniture = "", False
    for m in _ATTRIBUTE.finditer(attributes):
        value = (m[2] or m[3] or m[4] or "").lower()
        name = m[1].lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            furniture = True
        elif name != "aria-hidden":
            furniture |= any(_declares(_WORDS.findall(token)) for token in value.split())
            if name == "class":
                names = "." + ".".join(sorted(value.split())) if value.split() else ""
    return names, furniture


def blocks(page: str | None) -> list[tuple[str, bool, str]]:
    """(container path, lies in an article, text) of each text block outside declared furniture."""
    page = page or ""
    out: list[tuple[str, bool, str]] = []
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    held: list[str] = []
    at = 0

    def close() -> None:
        if held:
            _, path, furniture, article = stack[-1]
            if not furniture and (text := " ".join(html.unescape("".join(held)).split())):
                out.append((path, article, text))
            held.clear()

    def leave(tags: frozenset[str], container: bool) -> None:
        """Leave the innermost open element of these; only containers end from inside closed ones."""
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in tags:
                del stack[depth:]
                break
            if not container and stack[depth][0] in _CLOSED:
                break

    while m := _TOKEN.search(page, at):
        if m.start() > at:
            held.append(page[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if tag in _RAW:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag not in _BLOCKS and tag not in _FURNITURE:
            continue
        close()
        container = tag in _CONTAINERS or tag in _FURNITURE
        if m[1]:
            leave(_ENDS.get(tag) or frozenset([tag]), container)
            continue
        if stack[-1][0] == "p" and tag not in _IN_PARAGRAPH:
            stack.pop()
        if tag in _ENDS:
            leave(_ENDS[tag], False)
        if tag not in _VOID and not m[3].endswith("/"):
            names, furniture = _declared(m[3]) if m[3] else ("", False)
            _, path, inside, article = stack[-1]
            # a header in an article holds its title
            furniture |= tag in _FURNITURE and not (tag == "header" and article)
            furniture &= tag not in ("html", "body", *_ARTICLE)
            stack.append((tag, f"{path}/{tag}{names}" if container else path, inside or furniture,
                          article or tag in _ARTICLE))
    held.append(page[at:])
    close()
    return out


def _host(url: str = "url") -> Column:
    return F.coalesce(F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", ""), F.lit(""))


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little",
                          signed=True)


def site_furniture(pages: DataFrame, min_pages: int = 8, min_importance: float = 0.3) -> DataFrame:
    """(host, path) of the branches that hardly vary over the pages of a host."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "html"):
                rows = []
                for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                    content: dict[str, list[str]] = {}
                    layout: dict[str, list[str]] = {}
                    kept = set()
                    seen = blocks(page)
                    whole = _digest("\n".join(f"{path} {text}" for path, _, text in seen))
                    for path, article, text in seen:
                        steps = path.split("/")[1:]
                        for i in range(1, len(steps) + 1):
                            node = "/" + "/".join(steps[:i])
                            content.setdefault(node, []).append(text)
                            layout.setdefault(node, []).append("/".join(steps[i:]))
                            if article:
                                kept.add(node)
                    rows += [(host, n, _digest("\n".join(content[n])), _digest("\n".join(layout[n])), whole,
                              len(content[n]) == len(seen))
                             for n in content if n not in kept]
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)],
                                          names=["host", "path", "content", "layout", "page", "all_text"])

    found = pages.select(_host().alias("host"), "html").mapInArrow(
        nodes, "host string, path string, content long, layout long, page long, all_text boolean").distinct()

    def entropy(kind: str) -> DataFrame:
        """Entropy of one side of the nodes, as a share of the most that so many pages can have."""
        counts = found.groupBy("host", "path", kind).agg(F.count("*").alias("n"), F.min("all_text").alias("all_text"))
        return counts.groupBy("host", "path").agg(
            F.sum("n").alias("pages"), F.min("all_text").alias("all_text"),
            (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("bits")
        ).select("host", "path", "pages", "all_text", (F.col("bits") / F.log(F.greatest("pages", F.lit(2)))).alias(kind))

    return (entropy("content").join(entropy("layout").drop("pages", "all_text"), ["host", "path"])
            .where(~F.col("all_text") & (F.col("pages") >= min_pages) & (F.greatest("content", "layout") < min_importance))
            .select("host", "path"))


def extract(pages: DataFrame, min_pages: int = 8, min_importance: float = 0.3) -> DataFrame:
    """Replace each page's ``html`` by the column ``text`` with its main text."""
    spark = pages.sparkSession
    furniture = write_stage(spark, site_furniture(pages, min_pages, min_importance)
                            .groupBy("host").agg(F.sort_array(F.collect_set("path")).alias("__paths")))
    carried = [c for c in pages.columns if c not in ("html", "text")]
    schema = T.StructType([*(pages.schema[c] for c in carried), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "html"):
                texts = []
                for page, paths in zip(part.column("html").to_pylist(), part.column("__paths").to_pylist()):
                    gone = tuple(p + "/" for p in paths or ())
                    texts.append("\n".join(t for path, article, t in blocks(page)
                                           if article or not (path + "/").startswith(gone)))
                yield pa.record_batch([*(part.column(c) for c in carried), pa.array(texts, pa.string())],
                                      names=[*carried, "text"])

    return (pages.withColumn("__host", _host())
            .join(furniture.withColumnRenamed("host", "__host"), "__host", "left")
            .select(*carried, "html", "__paths").mapInArrow(run, schema))
