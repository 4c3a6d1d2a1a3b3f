"""Main text of web pages by deducing each site's template.

A page is a row of tokens: its elements, told apart by their path, and its
blocks of text, by path and wording. Over the pages of a host, each token has
an occurrence vector: how often it occurs in each page. Tokens with equal
vectors inside the same element form a class; a class is valid if it is on most
pages, equally often, and nested if the element around it is in a valid class
too. The nested classes are the host's template, and what pages hold beside it
are its slots.

The text of a page is what its article or main element holds, or the whole page
if it has none, without the blocks of the template. Slots in menus, headers,
footers, sidebars, notices, adverts, forms, comments and hidden elements go as
well, told by element, class, id and role.

Vectors are summed as random projections, a number for each token and host, so
pages of one host never meet in a task. Pages with the same text count once, or an
article that a host has many copies of would pass as its template. Hosts of fewer
than ``LEAST_PAGES`` such pages have no template. Null and empty pages give an empty text; a null url counts as
a host of its own.
"""

from __future__ import annotations

import html as markup
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.llm.common import record_batch, staged

LEAST_PAGES = 4

#: Comments, elements whose content is no markup, and tags with their attributes.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</\1\s*>|\Z)"""
                   r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[/!?][^>]*>""", re.S | re.I)
LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: In labels, numbers differ from page to page, and a slash would look like another element.
NUMBERS = re.compile(r"[\d/]+")
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
MAIN = frozenset(("article", "main"))
#: Elements that hold no main text, and words of a class, id or role that say so.
ASIDE = frozenset("head nav footer aside form button select option dialog menu object canvas audio video".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices alert popup modal newsletter subscribe subscription signup login search sidebar sidebars aside menu menus "
    "nav navbar navigation breadcrumb breadcrumbs pagination pager footer header masthead topbar toolbar widget widgets share "
    "sharing social related recommended comment comments commentlist reply replies respond disqus complementary contentinfo".split())
#: Words that a class name may have beside one of these and still mean the same.
LAYOUT_WORDS = frozenset("area bar block bottom box btn button container content form group inner item items left link links list main "
                         "outer page panel right row section site top wrap wrapper".split())
#: Inside an article these name its own title.
TITLE_WORDS = frozenset(("header", "masthead"))

#: A page is known by a hash of its text; its tokens are listed with the elements around them and how often they occur.
PAGES = pa.schema({"host": pa.string(), "page": pa.int64(), **dict.fromkeys(("token", "inside", "times"), pa.list_(pa.int64()))})


def says_aside(labels: list[str], main: bool) -> bool:
    """Whether a class, id or role is that of something beside the main text, such as site-footer, but not related-work."""
    for name in (name for label in labels for name in label.split()):
        words = set(re.findall("[a-z]+", name))
        if words & ASIDE_WORDS - (TITLE_WORDS if main else set()) and words <= ASIDE_WORDS | LAYOUT_WORDS:
            return True
    return False


def parse(page: str) -> tuple[list[str], list[tuple[str, bool, str]]]:
    """Paths of a page's elements, and its blocks of text: (path, whether in an article or main element, text)."""
    elements, blocks, parts = [], [], []
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # name, path, aside, in main
    seen_main, at = False, 0

    def close():
        text = " ".join(markup.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((stack[-1][1], stack[-1][3], text))

    for token in TOKEN.finditer(page):
        if not stack[-1][2]:
            parts.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name or name in EMPTY:
            parts.append(" " if name in ("br", "hr") else "")
            continue
        if name not in INLINE:
            close()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), None)
            if depth:
                del stack[depth:]
            continue
        if name in INLINE:
            continue
        if stack[-1][0] == "p" or stack[-1][0] == name == "li":
            stack.pop()
        labels = [" ".join(filter(None, m.groups()[1:])).lower() for m in LABEL.finditer(token[4])] if token[4] else []
        _, path, aside, main = stack[-1]
        named = name not in ("html", "body", *MAIN) and says_aside(labels, main)
        own = name in ASIDE or named or (name == "header" and not main) or bool(token[4] and HIDDEN.search(token[4]))
        if name in MAIN and not own and not seen_main:
            aside, main, seen_main = False, True, True  # also after a menu that was never closed
        main = main or (name in MAIN and not own and not aside)
        path = f"{path}/{name}{NUMBERS.sub('0', '.'.join(['', *labels]))}"
        elements.append(path)
        stack.append((name, path, aside or own, main))
    if not stack[-1][2]:
        parts.append(page[at:])
    close()
    return elements, blocks


def body(blocks: list[tuple[str, bool, str]]) -> list[tuple[str, bool, str]]:
    """The blocks inside an article or main element, or all if there are none."""
    return [block for block in blocks if block[1]] or blocks


def _token(path: str, text: str = "") -> int:
    import xxhash

    return xxhash.xxh64_intdigest(f"{path}\0{text}".encode("utf-8", "surrogatepass")) - (1 << 63)


def templates(pages: DataFrame) -> DataFrame:
    """(host, template): the tokens of each host's template. ``pages`` has host and html."""

    def tokens(batches):
        from collections import Counter

        for batch in batches:
            rows = []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                elements, blocks = parse(page or "")
                parents = {_token(path): _token(path.rpartition("/")[0]) for path in elements}
                # A block's own element, such as a paragraph, may be there any number of times.
                parents |= {_token(path, text): _token(path.rpartition("/")[0]) for path, _, text in blocks}
                counts = Counter(map(_token, elements)) + Counter(_token(path, text) for path, _, text in blocks)
                text = "\0".join(text for _, _, text in body(blocks))
                rows.append((host, _token("", text), [0, *counts], [0, *map(parents.get, counts)], [1, *counts.values()]))
            yield record_batch(rows, PAGES)

    distinct = pages.select("host", "html").mapInArrow(tokens, from_arrow_schema(PAGES)).dropDuplicates(["host", "page"])
    weight = F.shiftright("page", 32)  # leaves room for sums over many pages
    counted = (distinct.select("host", weight.alias("weight"), F.inline(F.arrays_zip("token", "inside", "times")))
                       .groupBy("host", "token")
                       .agg(F.first("inside").alias("inside"), F.sum(F.col("weight") * F.col("times")).alias("vector"),
                            F.sum("times").alias("times"), F.count(F.lit(1)).alias("pages")))
    counted = staged(counted.where(F.col("pages") >= LEAST_PAGES / 2), "tokens")
    hosts = counted.where("token = 0").select("host", F.col("pages").alias("_all"))
    steady = (counted.where("token != 0").join(hosts, "host")
                   .where((F.col("_all") >= LEAST_PAGES) & (F.col("times") % F.col("pages") == 0) & (2 * F.col("pages") > F.col("_all"))))
    classes = steady.groupBy("host", "vector", "inside").agg(F.collect_list("token").alias("tokens"))
    # At most twice as many tokens as a page has are on most pages, so a host's template is as small as its pages.
    valid = classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"), F.collect_list(F.struct("tokens", "inside")).alias("classes"))
    nested = F.filter("classes", lambda c: (c["inside"] == _token("")) | F.array_contains("template", c["inside"]))
    return valid.select("host", F.flatten(F.transform(nested, lambda c: c["tokens"])).alias("template"))


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to pages with url and html, and drop ``html``. Blocks are joined by an empty line."""
    rest = [c for c in pages.columns if c != "html"]
    hosted = pages.withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1)), F.lit("")))
    known = staged(templates(hosted), "templates").withColumnRenamed("host", "_host")
    joined = hosted.join(known, F.col("host") == F.col("_host"), "left").select(*rest, "html", "template")

    def extract(batches):
        for batch in batches:
            texts = []
            for page, template in zip(batch.column(len(rest)).to_pylist(), batch.column(len(rest) + 1).to_pylist()):
                blocks, shared = parse(page or "")[1], set(template or ())
                texts.append("\n\n".join(text for path, _, text in body(blocks) if _token(path, text) not in shared))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], pa.array(texts, pa.string())], [*rest, "text"])

    return joined.mapInArrow(extract, StructType([*pages.select(*rest).schema, StructField("text", StringType())]))
