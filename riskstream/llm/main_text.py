"""Main text of web pages, by a style tree of each site.

The pages of a site are laid over each other: elements with the same path form
one node of the site's style tree. A node whose pages differ, in the order of
its child elements (presentation) or in its text (content), is important; one
that looks and reads the same everywhere, or holds mostly links, is furniture.
Branches of low importance are removed from each page, as are those that
element and class names mark (menus, footers, adverts, comments and the like).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.llm.html import HEADINGS, Node, Page, parse_page

CROWDED = 1000  # a site with at least one in so many of all pages is dealt over several tasks
SLOTS = 256  # parts that the pages of such a site are dealt into


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), "html", F.xxhash64("html").alias("digest"))


def site_importance(pages: DataFrame) -> DataFrame:
    """(host, path, pages, importance from 0 to 1) for the nodes of each site's
    style tree. Importance is the mean entropy of presentation and content over
    the pages, as a share of the largest possible, less the share of links.
    Copies of a page within its site count once."""

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = set()
        for frame in frames:
            rows = []
            for host, digest, html in zip(frame["host"], frame["digest"], frame["html"], strict=True):
                if (host, digest) in done:
                    continue
                done.add((host, digest))
                nodes = [n for n in parse_page(html or "").nodes if n.length]
                rows.append((
                    host, digest, [n.path for n in nodes], [crc32(",".join(n.children).encode()) for n in nodes],
                    [n.content for n in nodes], [min(1.0, n.linked / n.length) for n in nodes],
                ))
            yield pd.DataFrame(rows, columns=["host", "digest", "paths", "styles", "contents", "linked"])

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = set()
        for frame in frames:
            seen: Counter = Counter()
            links: Counter = Counter()
            for host, digest, *nodes in frame.itertuples(index=False):
                if (host, digest) in done:
                    continue
                done.add((host, digest))
                for path, style, content, linked in zip(*(n.tolist() for n in nodes), strict=True):
                    key = (host, path, style, content)
                    seen[key] += 1
                    links[key] += linked
            yield pd.DataFrame(
                [(*key, n, links[key]) for key, n in seen.items()], columns=["host", "path", "style", "content", "n", "links"]
            )

    # Copies meet by their digest as lists of nodes, which are smaller than pages.
    parsed = pages.select("host", "digest", "html").mapInPandas(
        parse, "host string, digest long, paths array<long>, styles array<long>, contents array<long>, linked array<double>"
    )
    nodes = parsed.repartition("host", "digest").mapInPandas(
        merge, "host string, path long, style long, content long, n long, links double"
    )
    # Both counts come out of one pass over the pages.
    kinds = [[F.col("host"), F.col("path"), F.col("style")], [F.col("host"), F.col("path"), F.col("content")]]
    counts = nodes.groupingSets(kinds, "host", "path", "style", "content").agg(
        F.sum("n").alias("n"), F.sum("links").alias("links")
    )
    by_content = F.col("content").isNotNull()
    total = F.sum(F.when(by_content, F.col("n")))

    def entropy(rows: Column) -> Column:
        share = (F.log(total) - F.sum(F.when(rows, F.col("n") * F.log("n"))) / total) / F.log(total)
        return F.when(total > 1, share).otherwise(1.0)

    both = counts.groupBy("host", "path").agg(
        total.alias("pages"),
        entropy(by_content).alias("content"),
        entropy(~by_content).alias("style"),
        (F.sum(F.when(by_content, F.col("links"))) / total).alias("links"),
    )
    # Paragraphs have no child elements; only their content counts.
    importance = F.greatest("content", (F.col("content") + F.col("style")) / 2) * (1 - F.col("links"))
    return both.select("host", "path", "pages", importance.alias("importance"))


def kept_blocks(page: Page, furniture: set[int]) -> list[str]:
    """Texts of a page outside the branches that its site's tree marks.

    Of an article or main element only the branches inside it are judged. A
    heading that reads the same on many pages, or is a link, stays if text that
    it stands above does.
    """
    judged: dict[Node, bool] = {}

    def is_furniture(node: Node) -> bool:
        above, inside = [], node.article
        while node.parent and node.article == inside and node not in judged:
            above.append(node)
            node = node.parent
        low = node.article == inside and judged.get(node, False)
        for inner in reversed(above):
            low = judged[inner] = low or (inner.path in furniture and inner.tag not in ("article", "main"))
        return low

    kept, text_below = [], [False] * len(HEADINGS)
    for block in reversed(page.blocks):
        node = block.node
        if node.tag in HEADINGS:
            level = HEADINGS.index(node.tag)
            keep = text_below[level] and not is_furniture(node.parent) or not is_furniture(node)
            text_below[level:] = [False] * (len(HEADINGS) - level)
        elif keep := not is_furniture(node):
            text_below = [True] * len(HEADINGS)
        if keep:
            kept.append(block.text)
    return kept[::-1]


def extract_main_text(pages: DataFrame, least: float = 0.3, least_pages: int = 5) -> DataFrame:
    """(page_id, url, text) for pages (page_id, url string, html string).

    Blocks are in page order, joined by an empty line, with character
    references decoded and white space made single. Null and empty pages, and
    pages of furniture alone, give an empty text. Only nodes on `least_pages`
    different pages and a twentieth of the site's are judged by importance; of an
    article or main element only the branches inside it are. Pages without a
    usable url form one site. Other columns are ignored.
    """
    pages = _with_host(pages)
    copies = pages.groupBy("host", "digest").agg(F.count("*").alias("copies"))
    sites = copies.groupBy("host").agg(F.sum("copies").alias("site_pages"), F.count("*").alias("different"))
    furniture = (
        site_importance(pages).where((F.col("importance") < least) & (F.col("pages") >= least_pages))
        .join(sites, "host").where(F.col("pages") >= F.col("different") / 20)
        .groupBy("host").agg(F.collect_set("path").alias("furniture"))
    )
    # At most CROWDED sites can be crowded, so their names fit in every task.
    crowded = sites.where(F.col("site_pages") >= pages.count() / CROWDED).select("host", F.lit(SLOTS).alias("slots"))
    slots = F.coalesce("slots", F.lit(1))
    furniture = furniture.join(F.broadcast(crowded), "host", "left").select(
        "host", "furniture", F.explode(F.sequence(F.lit(0), slots - 1)).alias("slot")
    )
    pages = pages.join(F.broadcast(crowded), "host", "left").withColumn("slot", F.pmod(F.xxhash64("page_id"), slots).cast("int"))

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = []
            for html, low in zip(frame["html"], frame["furniture"], strict=True):
                low = set(low.tolist()) if low is not None else set()
                texts.append("\n\n".join(kept_blocks(parse_page(html or ""), low)))
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts})

    joined = pages.join(furniture, ["host", "slot"], "left").select("page_id", "url", "html", "furniture")
    return joined.mapInPandas(extract, "page_id long, url string, text string")
