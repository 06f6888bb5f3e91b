"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

Each host's pages are tokenized into words and block markers, then concatenated. A suffix array finds every long token
sequence shared by distinct pages. Blocks covered by these sequences are boilerplate, and the container with the most
unique text is the page body. Within the body, only text repeated on nearly every page is removed, because articles may
quote each other. Markup heuristics handle the remaining cases: rotating ads, user comments, and single-page hosts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
)

from lakemirror.frames import shuffle_partitions, union_all
from lakemirror.llm.relational import join_narrow
from lakemirror.llm.tasks import map_rows, text_bytes
from lakemirror.llm.web.blocks import ARTICLE, Block, narrowest_region, parse_page
from lakemirror.llm.web.divided_hosts import (
    PAGE_OVERHEAD_BYTES,
    Page,
    build_groups_with_counts,
    map_with_shared_counts,
)
from lakemirror.llm.web.suffix_array import count_sharing_pages
from lakemirror.llm.words import TokenizedTexts
from lakemirror.operators.joins import MAX_BROADCAST_ROWS
from lakemirror.storage.files import materialize

# Parsing is expensive relative to input size, so size tasks by page count rather than bytes.
GROUPS_PER_TASK = 4
MAX_TASKS = 200_000

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]{0,255})"


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for boilerplate detection.

    A block is repeated if at least a `min_cover` fraction of its words is covered by n-grams of `min_run` tokens that
    also occur on another page. It is part of the site template if those n-grams occur on at least a `template_share`
    fraction of the host's pages, and on at least `template_pages` pages.

    A host that exceeds `group_pages` or `group_bytes` is split into groups within those limits, so no task has to load
    the entire host. N-grams are still counted across the whole host, so these two settings never affect the output.
    """

    min_run: int = 6
    min_cover: float = 0.7
    template_share: float = 0.8
    template_pages: int = 5
    max_link_share: float = 0.5
    group_pages: int = 256
    group_bytes: int = 16 * 2**20


class _ScoredBlock(NamedTuple):
    block: Block
    words: int
    unique_words: int
    is_repeated: bool
    is_template: bool


class _ArticleCandidate(NamedTuple):
    """A page's article before template blocks are removed."""

    page_id: int | None
    url: str | None
    host: str
    texts: list[str]
    is_template: list[bool]
    words: int
    template_words: int
    n_blocks: int
    n_repeated_blocks: int


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Extract the article text of each page (`page_id`, `url`, `html`), with blocks separated by blank lines.

    Returns one row per input row: `page_id`, `url`, `text`, its length `n_chars`, and the number of blocks in total
    (`n_blocks`), repeated on other pages of the host (`n_repeated_blocks`) and retained (`n_kept_blocks`).

    Null or empty HTML produces empty text, and pages are never truncated. If the URL is null or has no host, only
    markup heuristics apply. Duplicate pages all retain their article, regardless of `page_id`. If two containers have
    equal amounts of text, the first is selected as the body.
    """
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1)).alias(
        "host"
    )
    with_host_df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_bytes("html"),
        host,
    )
    large_hosts_df = materialize(_find_large_hosts(with_host_df, rules))
    extracted_df = _extract_small_hosts(
        join_narrow(with_host_df, large_hosts_df, "host", "anti"), rules
    )
    if large_hosts_df.isEmpty():
        return extracted_df
    return union_all(
        [extracted_df, _extract_large_hosts(with_host_df, large_hosts_df, rules)]
    )


def _find_large_hosts(pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Return the hosts that need multiple groups, with their page count and size in bytes."""
    num_groups = greatest(
        count("*") / rules.group_pages, F.sum("size") / rules.group_bytes
    )
    page_sizes_df = pages.filter("host != ''").select(
        "host", (length("text") + PAGE_OVERHEAD_BYTES).alias("size")
    )
    hosts_df = page_sizes_df.groupBy("host").agg(
        count("*").alias("host_pages"),
        F.sum("size").alias("host_bytes"),
        ceil(num_groups).alias("groups"),
    )
    return hosts_df.filter("groups > 1").drop("groups")


def _extract_small_hosts(pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Extract the main text for hosts that each fit in a single suffix array."""
    num_tasks = max(
        shuffle_partitions(pages.sparkSession),
        pages.count() // (GROUPS_PER_TASK * rules.group_pages),
    )
    sorted_df = pages.repartition(
        min(num_tasks, MAX_TASKS), "host"
    ).sortWithinPartitions("host")
    schema = """
        page_id bigint, url string, text string, n_chars bigint,
        n_blocks bigint, n_repeated_blocks bigint, n_kept_blocks bigint
    """
    return map_rows(sorted_df, partial(_extract_partition, rules), schema)


def _extract_large_hosts(
    pages: DataFrame, large_hosts_df: DataFrame, rules: BoilerplateRules
) -> DataFrame:
    """Extract the main text for the hosts in `large_hosts_df`, using counts aggregated across all their groups."""
    host_count, total_bytes = large_hosts_df.agg(
        count("*"), F.sum("host_bytes")
    ).first()
    host_pages_df = join_narrow(pages, large_hosts_df.drop("host_bytes"), "host")
    groups_df = build_groups_with_counts(
        host_pages_df, total_bytes, rules.min_run, rules.group_pages, rules.group_bytes
    )
    schema = """
        page_id bigint, url string, host string, texts array<string>, is_template array<boolean>,
        words bigint, template_words bigint, n_blocks bigint, n_repeated_blocks bigint
    """
    # Both uses of the candidates read the same shuffle files; materializing them would store another copy of the text.
    candidates_df = map_with_shared_counts(groups_df, partial(_drafts, rules), schema)
    hosts_df = candidates_df.groupBy("host").agg(
        _has_template(F.sum("template_words"), F.sum("words")).alias("has_template")
    )
    retained_texts = expr(
        "filter(texts, (text, place) -> NOT (has_template AND is_template[place]))"
    )
    joined_df = candidates_df.join(
        broadcast(hosts_df) if host_count <= MAX_BROADCAST_ROWS else hosts_df, "host"
    )
    return (
        joined_df.withColumn("kept", retained_texts)
        .withColumn("text", array_join("kept", "\n\n"))
        .selectExpr(
            "page_id",
            "url",
            "text",
            "bigint(length(text)) AS n_chars",
            "n_blocks",
            "n_repeated_blocks",
            "bigint(size(kept)) AS n_kept_blocks",
        )
    )


def _extract_partition(rules: BoilerplateRules, rows: Iterator) -> Iterator[tuple]:
    for host_rows in _group_by_host(rows):
        pages = [
            Page(row.page_id, row.url, row.host, len(host_rows), parse_page(row.text))
            for row in host_rows
        ]
        tokenized = TokenizedTexts([page.tokens() for page in pages])
        candidates = list(
            _drafts(
                rules,
                pages,
                count_sharing_pages(tokenized.hashes, tokenized.owners, rules.min_run),
            )
        )
        has_template = _has_template(
            sum(c.template_words for c in candidates), sum(c.words for c in candidates)
        )
        for article in candidates:
            flagged_texts = zip(article.texts, article.is_template, strict=True)
            retained_texts = [
                text
                for text, is_template in flagged_texts
                if not (has_template and is_template)
            ]
            text = "\n\n".join(retained_texts)
            yield article.page_id, article.url, text, len(
                text
            ), article.n_blocks, article.n_repeated_blocks, len(retained_texts)


def _group_by_host(rows: Iterator) -> Iterator[list]:
    """Group consecutive rows by host. Each row without a host forms its own group."""
    for host, host_rows in groupby(rows, attrgetter("host")):
        yield from [list(host_rows)] if host else ([row] for row in host_rows)


def _has_template(
    template_words: int | Column, total_words: int | Column
) -> bool | Column:
    """Check that template text is under half of a host's article text. Otherwise, the pages count as duplicates."""
    return 2 * template_words < total_words


def _drafts(
    rules: BoilerplateRules, pages: list[Page], sharing: np.ndarray
) -> Iterator[_ArticleCandidate]:
    for page, scored_blocks in zip(
        pages, _score_blocks(pages, sharing, rules), strict=True
    ):
        article_blocks = _select_article_blocks(scored_blocks, rules)
        yield _ArticleCandidate(
            page.page_id,
            page.url,
            page.host,
            [scored.block.text for scored in article_blocks],
            [scored.is_template for scored in article_blocks],
            sum(scored.words for scored in article_blocks),
            sum(scored.words for scored in article_blocks if scored.is_template),
            len(scored_blocks),
            sum(scored.is_repeated for scored in scored_blocks),
        )


def _score_blocks(
    group: list[Page], sharing: np.ndarray, rules: BoilerplateRules
) -> list[list[_ScoredBlock]]:
    """Score each block's overlap with other pages, given per-token counts of host pages sharing a covering n-gram."""
    blocks_by_page = [page.blocks for page in group]
    tokenized = TokenizedTexts(
        [block.tokens() for blocks in blocks_by_page for block in blocks]
    )
    host_pages = np.repeat(
        [page.host_pages for page in group], [len(blocks) for blocks in blocks_by_page]
    )[tokenized.owners]
    # Start and end markers help short blocks form an n-gram, but are excluded from word counts.
    sharing[tokenized.bounds[:-1]] = sharing[tokenized.bounds[1:] - 1] = 0
    n_words = tokenized.counts - 2
    n_repeated = tokenized.totals(sharing > 1)
    n_template = tokenized.totals(
        sharing >= np.maximum(rules.template_pages, rules.template_share * host_pages)
    )
    columns = (
        n_words,
        n_words - n_repeated,
        n_repeated >= rules.min_cover * n_words,
        n_template >= rules.min_cover * n_words,
    )
    block_stats = zip(*(column.tolist() for column in columns), strict=True)
    return [
        [
            _ScoredBlock(block, *stats)
            for block, stats in zip(
                blocks, islice(block_stats, len(blocks)), strict=True
            )
        ]
        for blocks in blocks_by_page
    ]


def _select_article_blocks(
    scored_blocks: list[_ScoredBlock], rules: BoilerplateRules
) -> list[_ScoredBlock]:
    """Select the body blocks and any non-repeated blocks outside the body, within the most specific markup region."""
    region = narrowest_region(scored.block for scored in scored_blocks)
    eligible = [
        scored
        for scored in scored_blocks
        if scored.block.region == region and not scored.block.is_furniture
    ]
    unique_scores, total_scores = Counter(), Counter()
    for scored in eligible:
        unique_scores[scored.block.container] += scored.unique_words * (
            1 - scored.block.link_share
        )
        total_scores[scored.block.container] += (
            scored.words
            * (1 - scored.block.link_share)
            * (0.01 if scored.is_template else 1)
        )
    # Include repeated text in the score so the body is still found when the page has a duplicate on the same host.
    body = max(
        total_scores,
        key=lambda container: unique_scores[container] + total_scores[container],
        default=None,
    )
    return [
        scored
        for scored in eligible
        if region == ARTICLE
        or (
            scored.block.link_share <= rules.max_link_share
            and (scored.block.container == body or not scored.is_repeated)
        )
    ]
