"""Main text of web pages, by consensus of the pages of a host.

Menus, adverts and the like are skipped by their tags and whole names.  What else
stands beside the article shows only across pages.  Each page names the element
that most likely holds its article, the innermost container with most of the
text, and votes on its other containers: on the way to or in the article, or
beside it.  Spark counts the votes per host.  Text is dropped only in
containers that recur on the host's pages and mostly stand beside the article;
all other text is kept, whatever template a page follows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.llm.common import read_table, written

# No alternative can give back what it has read, so a broken tag costs one look at its characters.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that hold no article text.
SKIPPED = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "video"}
# Names of such parts: one of these words, or several joined, with words that only say what kind of box it is.
_PART = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side|comments?|disqus|repl(?:y|ies)|cookies?"
    r"|consent|notices?|alert|popup|modal|overlay|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|header"
    r"|masthead|footer|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|widget"
    r"|toolbar|complementary|contentinfo|dialog)"
)
_BOX = r"(?:area|articles|bar|block|box|buttons?|container|form|icons|inner|items?|left|links|list|main|posts|right|section|site|slot|stories|thread|top|bottom|unit|wrap|wrapper|\d+)"
SKIPPED_NAMES = re.compile(rf"(?:{_BOX}[_-]+)*{_PART}(?:[_-]+(?:{_PART}|{_BOX}))*", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CONTAINERS = {"body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "center"}
BLOCKS = CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "figure",
    "figcaption", "address", "details", "summary", "fieldset", "thead", "tfoot", "th", "caption", "hr", "html",
}
# A new element of these kinds ends an open one of the same kind.
ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
MOST = 0.8
# A container beside the article counts as recurring from this many pages and this share of the host's pages.
# The share also bounds how many such containers a host can have.
LEAST_PAGES = 2
LEAST_SHARE = 0.1


# Elements that can wrap such a part inside an article; its headings and paragraphs always stay.
WRAPPERS = CONTAINERS | {"ul", "ol", "dl", "figure", "details"}


class Container(NamedTuple):
    """An element that holds blocks of text; ``path`` names the tags and classes that lead to it."""

    parent: int
    path: str
    depth: int
    tag: str


@lru_cache(maxsize=1 << 16)
def path_below(parent: str, step: str) -> str:
    """Name of a path, of the same length however deep it is."""
    return blake2b(f"{parent}>{step}".encode("utf-8", "replace"), digest_size=12).hexdigest()


def is_skipped(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no part of the article, by its tag or by the whole name it has."""
    if tag in SKIPPED:
        return True
    if tag in ("html", "body", "main", "article") or (in_article and tag not in WRAPPERS):
        return False
    names = " ".join(a or b or c for _, a, b, c in ATTRIBUTE.findall(attributes)).split()
    return any(map(SKIPPED_NAMES.fullmatch, names))


def parse(html: str | None) -> tuple[list[Container], list[tuple[int, str]]]:
    """Containers of a page, each after its parent, and its text blocks with the number of their container.

    Scripts, styles, comments and skipped parts give no blocks.  Markup that
    never ends is text.
    """
    containers = [Container(-1, "page", 0, "")]
    blocks: list[tuple[int, str]] = []
    # Open elements: tag, whether it is skipped, whether it is in an article, its container.
    opened: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
    n_open: Counter[str] = Counter()
    pending: list[str] = []
    html = html or ""

    def finish() -> None:
        text = " ".join(unescape("".join(pending)).split())
        pending.clear()
        if text:
            blocks.append((opened[-1][3], text))

    def close(depth: int) -> None:
        n_open.subtract(tag for tag, *_ in opened[depth:])
        del opened[depth:]

    at = 0
    for found in MARKUP.finditer(html, 0, max(html.rfind(">") + 1, html.rfind("<!--") + 4)):
        if not opened[-1][1] and found.start() > at:
            pending.append(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pending.append(" ")
            continue
        if tag in BLOCKS or tag in SKIPPED:
            finish()
        if found[2]:
            if n_open[tag] > 0:
                close(next(d for d in range(len(opened) - 1, 0, -1) if opened[d][0] == tag))
            continue
        if tag in VOID or (found[4] or "").endswith("/"):
            continue
        closes = ENDS_ITSELF.get(tag) or ({"p"} if tag in BLOCKS else ())
        if any(n_open[t] > 0 for t in closes):
            for depth in range(len(opened) - 1, 0, -1):
                if opened[depth][0] in closes:
                    close(depth)
                    break
                if opened[depth][0] in CONTAINERS or opened[depth][0] in SKIPPED:
                    break
        _, skipped, in_article, within = opened[-1]
        skipped = skipped or is_skipped(tag, found[4] or "", in_article)
        if tag in CONTAINERS and not skipped:
            classes = next((a or b or c for k, a, b, c in ATTRIBUTE.findall(found[4] or "") if k.lower() == "class"), "")
            step = ".".join([tag, *sorted(re.sub(r"\d+", "0", classes).split())])
            containers.append(Container(within, path_below(containers[within].path, step), containers[within].depth + 1, tag))
            within = len(containers) - 1
        opened.append((tag, skipped, in_article or tag in ("article", "main"), within))
        n_open[tag] += 1
    if not opened[-1][1]:
        pending.append(html[at:])
    finish()
    return containers, blocks


def text_sizes(containers: list[Container], blocks: list[tuple[int, str]]) -> list[int]:
    """Characters of text in each container, those of the containers in it included."""
    sizes = [0] * len(containers)
    for within, text in blocks:
        sizes[within] += len(text)
    for i in range(len(containers) - 1, 0, -1):
        sizes[containers[i].parent] += sizes[i]
    return sizes


def path_to_article(containers: list[Container], sizes: list[int]) -> tuple[list[str], str]:
    """Paths that lead to the article, and which of them is the article's.

    The article is the innermost path with at least MOST of the text, or the
    article or main element around it, which may also hold a headline and lead.
    """
    by_path: Counter[str] = Counter()
    for container, size in zip(containers, sizes, strict=True):
        by_path[container.path] += size
    enough = MOST * sizes[0]
    at = max((i for i, c in enumerate(containers) if by_path[c.path] >= enough), key=lambda i: (containers[i].depth, containers[i].path))
    steps = []
    while at >= 0:
        steps.append(containers[at])
        at = containers[at].parent
    steps.reverse()
    return [c.path for c in steps], next((c.path for c in steps if c.tag in ("article", "main")), steps[-1].path)


def container_votes(html: str | None) -> dict[str, bool]:
    """Whether each container of a page stands beside the article; empty for a page without text.

    Of containers beside the article only the outermost are named.
    """
    containers, blocks = parse(html)
    sizes = text_sizes(containers, blocks)
    if not sizes[0]:
        return {}
    around, article = path_to_article(containers, sizes)
    leading = set(around)
    votes: dict[str, bool] = {}
    beside, inside = [False] * len(containers), [False] * len(containers)
    for i, (parent, path, _, _) in enumerate(containers):
        if parent >= 0 and beside[parent]:
            beside[i] = True
            continue
        inside[i] = path == article or (parent >= 0 and inside[parent])
        beside[i] = not inside[i] and path not in leading
        if sizes[i]:
            votes[path] = beside[i]
    return votes


def main_text(html: str | None, beside: Iterable[str] = ()) -> str:
    """Text of a page without skipped parts, a line for each block; empty if the page has none.

    ``beside`` has the paths of containers to leave out.  A page with text only
    in these is read whole.
    """
    containers, blocks = parse(html)
    paths = set(beside)
    dropped = [False] * len(containers)
    for i, container in enumerate(containers):
        dropped[i] = container.path in paths or (i > 0 and dropped[container.parent])
    return "\n".join([text for within, text in blocks if not dropped[within]] or [text for _, text in blocks])


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add column ``text``, the main text of each page, to ``pages``.

    Null and empty pages give an empty text.  Votes are counted before they are
    shuffled, so a host may hold any share of the pages.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    named = pages.withColumn("_host", host)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages_with: Counter[tuple[str, str]] = Counter()
            pages_beside: Counter[tuple[str, str]] = Counter()
            for name, page in zip(batch["_host"], batch["_html"], strict=True):
                for path, beside in container_votes(page).items():
                    pages_with[name, path] += 1
                    pages_beside[name, path] += beside
            rows = [(*k, n, pages_beside[k]) for k, n in pages_with.items()]
            yield pd.DataFrame(rows, columns=["_host", "_path", "n", "n_beside"])

    votes = written(
        named.where("_host != ''")
        .select("_host", F.col(html).alias("_html"))
        .mapInPandas(vote, "_host string, _path string, n long, n_beside long")
        .groupBy("_host", "_path")
        .agg(F.sum("n").alias("n"), F.sum("n_beside").alias("n_beside")),
        "container-votes",
    )
    # Every page with text has the outermost path.
    sizes = votes.where("_path = 'page'").select("_host", F.col("n").alias("n_pages"))
    recurs = (F.col("n_beside") >= LEAST_PAGES) & (F.col("n_beside") >= LEAST_SHARE * F.col("n_pages"))
    beside = written(
        votes.where(F.col("n_beside") * 2 > F.col("n"))
        .join(sizes, "_host")
        .where(recurs)
        .groupBy("_host")
        .agg(F.collect_list("_path").alias("_beside")),
        "containers-beside",
    )

    def read(htmls: pd.Series, dropped: pd.Series) -> pd.Series:
        texts = [main_text(h, () if d is None else d) for h, d in zip(htmls, dropped, strict=True)]
        return pd.Series(texts, dtype="object")

    read.__annotations__ = {"htmls": pd.Series, "dropped": pd.Series, "return": pd.Series}
    text = F.pandas_udf(read, "string")(F.col(html), F.col("_beside"))
    return named.join(beside, "_host", "left").withColumn("text", text).drop("_host", "_beside")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = extract_main_text(read_table(spark, base_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
