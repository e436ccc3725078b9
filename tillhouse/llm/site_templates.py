"""Extract article text from web pages by removing each site's template.

The first pass hashes every element subtree and counts the hashes per host. The second pass removes
subtrees that recur on many of a host's pages. Pages are parsed twice so that only hashes are
shuffled. Boilerplate that frequency cannot detect, such as rotating ads, comments, or the menu of a
single-page host, is removed if its markup identifies it as boilerplate.
"""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.algorithms.joins import lookup_join
from tillhouse.llm.batches import Batches
from tillhouse.llm.corpus import with_optimizer_barrier, valid_utf8_text
from tillhouse.llm.html_blocks import ARTICLE, MAIN, Block, Page
from tillhouse.storage.scratch import materialize_as_files, ship_package

# Content marked up as an article counts as template only if it is on at least this many pages and this share of them.
ARTICLE_MIN_PAGES, ARTICLE_MIN_SHARE = 8, 0.9

# Sentinel digest added to every page and never produced by a subtree. Its count is the host's page count.
_ANY_PAGE = -1
_EXTRACTED_TYPE = pa.struct({"text": pa.string(), "template_blocks": pa.int64()})


def find_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.01
) -> DataFrame:
    """Return each ``host`` and its ``template``: digests of subtrees on at least ``min_pages`` and ``min_share`` of its pages.

    The default share is low because sites use several layouts and rotate their notices. Pages with the
    same article are counted once, so duplicate articles are not mistaken for template. A template has at
    most ``1 / min_share`` times as many digests as a page, regardless of the host's size.
    """
    ship_package(pages.sparkSession)
    with_host = pages.select(
        _host().alias("host"), valid_utf8_text("html").alias("html")
    ).filter(F.col("host") != "")
    hashed = with_host.mapInArrow(
        _hash_subtrees, "host string, article long, digests array<long>"
    )
    occurrences = hashed.select("host", "article", F.explode("digests").alias("digest"))
    counts = occurrences.groupBy("host", "digest").agg(
        F.count_distinct("article").alias("pages")
    )
    recurring = materialize_as_files(counts.filter(F.col("pages") >= min_pages))

    is_total = F.col("digest") == _ANY_PAGE
    totals = recurring.filter(is_total).select(
        "host", F.col("pages").alias("host_pages")
    )
    share = F.col("pages") / F.col("host_pages")
    is_eligible = (F.col("digest") % 2 == 0) | (
        (F.col("pages") >= ARTICLE_MIN_PAGES) & (share >= ARTICLE_MIN_SHARE)
    )
    template_digests = lookup_join(recurring.filter(~is_total), totals, "host").filter(
        (share >= min_share) & is_eligible
    )
    return materialize_as_files(
        template_digests.groupBy("host").agg(F.collect_list("digest").alias("template"))
    )


def extract_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return ``row`` (a struct of all input columns), ``text`` and ``template_blocks`` for each page.

    ``pages`` must have ``url`` and ``html`` columns. If omitted, ``templates`` is computed from ``pages``.
    ``text`` is the remaining blocks of the whole page, joined by blank lines, with character references
    decoded and whitespace collapsed. ``template_blocks`` is the number of blocks removed as template.

    Null or empty HTML yields empty text. A page whose URL is null or has no host has no template.
    Duplicate rows each get a result, and empty input returns no rows.
    """
    ship_package(pages.sparkSession)
    with_host = pages.select(F.struct("*").alias("row"), _host().alias("host"))
    with_template = lookup_join(
        with_host, find_templates(pages) if templates is None else templates, "host"
    )
    extract_udf = F.arrow_udf(_extract_batch, "text string, template_blocks long")
    extracted = with_optimizer_barrier(
        extract_udf(valid_utf8_text("row.html"), F.coalesce("template", F.array()))
    )
    return with_template.select("row", extracted.alias("extracted")).select(
        "row", "extracted.*"
    )


def _host() -> Column:
    return F.lower(
        F.regexp_extract(
            valid_utf8_text("url"), r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
        )
    )


def _hash_subtrees(batches: Batches) -> Batches:
    for batch in batches:
        article_hashes, digests = [], []
        for html in batch["html"]:
            page = Page(html.as_py())
            article_hashes.append(
                xxh3_64_intdigest(_extract_main_text(page).encode()) >> 1
            )
            digests.append([_ANY_PAGE, *{subtree.digest for subtree in page.subtrees}])
        columns = [
            batch["host"],
            pa.array(article_hashes, pa.int64()),
            pa.array(digests, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, ["host", "article", "digests"])


def _extract_batch(htmls: pa.Array, templates: pa.Array) -> pa.Array:
    results = []
    for html, digests in zip(htmls, templates, strict=True):
        page, template = Page(html.as_py()), set(digests.values.to_numpy().tolist())
        template_blocks = {
            block
            for subtree in page.subtrees
            if subtree.digest in template
            for block in subtree.blocks
        }
        results.append(
            (_extract_main_text(page, template_blocks), len(template_blocks))
        )
    return pa.array(results, _EXTRACTED_TYPE)


def _extract_main_text(page: Page, excluded_blocks: Collection[int] = ()) -> str:
    """Join the blocks in the page's narrowest declared scope. Link lists outside an article are dropped as navigation.

    An article without a headline falls back to the headline of the enclosing main section.
    """
    content = {
        index: block
        for index, block in enumerate(page.blocks)
        if not block.is_furniture
    }
    scope = max((block.scope for block in content.values()), default=None)
    has_headline = any(
        block.is_headline and block.scope == scope for block in content.values()
    )

    def is_main_content(block: Block) -> bool:
        if block.scope == scope:
            return scope == ARTICLE or not block.is_links
        return block.is_headline and block.scope == MAIN and not has_headline

    return "\n\n".join(
        block.text
        for index, block in content.items()
        if index not in excluded_blocks and is_main_content(block)
    )
