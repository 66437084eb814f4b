"""Extract the main text of web pages by removing subtrees repeated across a host's pages."""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    when,
    xxhash64,
    zeroifnull,
)

from tillscope.llm.batches import iter_bounded_batches
from tillscope.llm.html_tree import IN_ARTICLE, SHORT_CELL, Page
from tillscope.operators.skew import lookup_join
from tillscope.scratch import materialize

STORY_TEXT_FRACTION = 0.8


def detect_site_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_page_fraction: float = 0.3,
    min_article_fraction: float = 0.9,
    page_count_threshold: int = 20,
    story_count_threshold: int = 100,
) -> DataFrame:
    """Return the ``site`` and ``digest`` of each subtree that is part of a host's template.

    A subtree must appear on at least ``min_pages`` pages, and on either ``min_page_fraction`` of
    the host's pages or ``page_count_threshold`` pages. Duplicate pages count once, and pages
    without a host are ignored.

    Articles often quote each other, so a subtree inside an ``article`` element must reach both
    twice ``min_pages`` and ``min_article_fraction``, or appear in ``story_count_threshold``
    distinct stories. Pages have the same story if their longest blocks, covering
    ``STORY_TEXT_FRACTION`` of the text, match.

    Short values repeat by chance, so a short table cell must meet the fraction threshold;
    otherwise it is only removed along with its row.
    """

    def hash_pages(batches):
        for batch, markup in iter_bounded_batches(batches, "html"):
            content_hashes, story_hashes, digests = [], [], []
            for page in map(Page, markup.to_pylist(), batch["site"].to_pylist()):
                blocks = [
                    text for element, text in page.blocks if not element.furniture
                ]
                content_hashes.append(
                    _hash_text_blocks(_find_dominant_article(page, blocks) or blocks)
                )
                story_hashes.append(_hash_text_blocks(_iter_story_blocks(blocks)))
                digests.append(_get_visible_digests(page))
            digest_array = pa.array(digests, pa.list_(pa.int64()))
            columns = [
                batch["site"],
                pa.array(content_hashes),
                pa.array(story_hashes),
                digest_array,
            ]
            yield pa.record_batch(
                columns, names=["site", "content", "story", "digests"]
            )

    site_pages = pages.select(_site().alias("site"), "html").filter("site IS NOT NULL")
    page_hashes = site_pages.mapInArrow(
        hash_pages, "site long, content long, story long, digests array<long>"
    )
    dedup_aggs = [F.min(name).alias(name) for name in ("story", "digests")]
    distinct_pages = materialize(
        page_hashes.groupBy("site", "content").agg(*dedup_aggs)
    )
    digest_counts = (
        distinct_pages.select("site", "story", explode("digests").alias("digest"))
        .groupBy("site", "digest")
        .agg(count("*").alias("count"), count_distinct("story").alias("stories"))
    )
    in_article, is_short_cell = (
        col("digest").bitwiseAND(flag) != 0 for flag in (IN_ARTICLE, SHORT_CELL)
    )
    relative_threshold = when(
        in_article, greatest(lit(2 * min_pages), col("pages") * min_article_fraction)
    ).otherwise(col("pages") * min_page_fraction)
    meets_absolute_threshold = when(
        in_article, col("stories") >= story_count_threshold
    ).otherwise(col("count") >= page_count_threshold)
    return (
        digest_counts.filter(col("count") >= min_pages)
        .join(distinct_pages.groupBy("site").agg(count("*").alias("pages")), "site")
        .filter(
            (col("count") >= relative_threshold)
            | (meets_absolute_threshold & ~is_short_cell)
        )
        .select("site", "digest")
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame, max_broadcast_digests: int = 1_000_000
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row, parsing its full ``html``.

    Removes the host's ``templates`` and any element marked up as boilerplate, such as menus, ads,
    forms and comments. All other text is kept, whether or not it is inside an article. Text blocks
    are joined with newlines, and a line break tag ends a block. Null or empty HTML yields an empty
    string. Each input row, including duplicates, yields one output row; other columns are ignored.

    Templates are broadcast if they contain at most ``max_broadcast_digests`` subtrees. Otherwise
    each page is joined with only the digests it contains, because a host's full set of templates
    grows with the size of the host.
    """
    # Digests are seeded by site, so a single set works for all hosts.
    templates = materialize(templates.select("digest"))
    site = zeroifnull(_site()).alias("site")
    site_pages = pages.select(col("page_id").cast("long"), "url", "html", site)
    if templates.count() <= max_broadcast_digests:
        global_digests = frozenset(templates.toArrow()["digest"].to_pylist())
        site_pages = site_pages.withColumn("digests", lit(None).cast("array<long>"))
    else:
        global_digests = frozenset()
        site_pages = _with_template_digests(site_pages, templates)
    digests_bc = pages.sparkSession.sparkContext.broadcast(global_digests)

    def extract_text(batches):
        for batch, markup in iter_bounded_batches(batches, "html"):
            parsed_pages = map(Page, markup.to_pylist(), batch["site"].to_pylist())
            texts = [
                _extract_page_text(
                    page, set(page_digests) if page_digests else digests_bc.value
                )
                for page, page_digests in zip(
                    parsed_pages, batch["digests"].to_pylist()
                )
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    page_texts = site_pages.mapInArrow(
        extract_text, "page_id long, url string, text string"
    )
    return page_texts.withColumn("n_chars", length("text").cast("long"))


def _with_template_digests(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a ``digests`` column with each page's matching template digests, or null if none match."""

    def hash_subtrees(batches):
        for batch, markup in iter_bounded_batches(batches, "html"):
            parsed_pages = map(Page, markup.to_pylist(), batch["site"].to_pylist())
            digests = pa.array(
                map(_get_visible_digests, parsed_pages), pa.list_(pa.int64())
            )
            yield batch.select(["page"]).append_column("digests", digests)

    keyed_pages = pages.withColumn("page", xxhash64("page_id", "url", "html"))
    page_hashes = materialize(
        keyed_pages.mapInArrow(hash_subtrees, "page long, digests array<long>")
    )
    page_digests = page_hashes.select("page", explode("digests").alias("digest"))
    matched_digests = lookup_join(
        page_digests, templates, "digest", how="inner", spread_by=["page"]
    )
    page_templates = matched_digests.groupBy("page").agg(
        collect_set("digest").alias("digests")
    )
    return keyed_pages.join(page_templates, "page", "left")


def _site() -> Column:
    host = regexp_extract(
        lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return when(host != "", xxhash64(host))


def _get_visible_digests(page: Page) -> list[int]:
    visible = (e for e in page.elements if not (e.parent and e.parent.furniture))
    return list({element.digest for element in visible} - {None})


def _hash_text_blocks(blocks: Iterable[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(blocks).encode()) >> 1


def _find_dominant_article(page: Page, blocks: list[str]) -> list[str]:
    """Return the article's blocks, for page deduplication, if they cover nearly all of the text."""
    article = [
        text
        for element, text in page.blocks
        if element.in_article and not element.furniture
    ]
    return (
        article
        if sum(map(len, article)) >= STORY_TEXT_FRACTION * sum(map(len, blocks))
        else []
    )


def _iter_story_blocks(blocks: list[str]) -> Iterator[str]:
    """Yield the longest blocks, which identify a story even if its date or byline changes."""
    remaining_chars = STORY_TEXT_FRACTION * sum(map(len, blocks))
    for block in sorted(blocks, key=len, reverse=True):
        yield block
        if (remaining_chars := remaining_chars - len(block)) <= 0:
            break


def _extract_page_text(page: Page, template_digests: Container[int]) -> str:
    excluded = set()
    for element in page.elements:
        if (
            element.digest in template_digests
            or element.furniture
            or element.parent in excluded
        ):
            excluded.add(element)
    return "\n".join(text for element, text in page.blocks if element not in excluded)
