"""Extract the main text of web pages using tag-path ratios.

Main content tends to sit under a few tag paths with long, punctuated blocks, while menus and
notices have short blocks (Wu et al., "Web News Extraction via Path Ratios", 2013). For each page:

1. Compute the total and per-block average of text length and punctuation count for each path.
2. Combine the four features into one score.
3. Smooth scores over neighbouring paths, so headings and lists are kept with their paragraphs.
4. Select the blocks of all paths that reach a given fraction of the highest score.

Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import Counter, defaultdict
from math import sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.html_blocks import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Page,
    TagPath,
)

THRESHOLD = 0.5

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar search
    masthead footer contentinfo sidebar aside complementary widget related recommended
    cookie cookies consent notice alert popup modal newsletter subscribe signup login
    share sharing social copyright disclaimer
    comment comments reply replies discussion""".split()
)

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")
_ARTICLE_TAGS = ("article", "main")
_ARTICLE_NAMES = frozenset(("article", "post", "entry"))

# Fraction of a score that propagates through a container, inside an article and elsewhere.
_WITHIN_ARTICLE, _BETWEEN_REGIONS = 0.75, 0.15
# Score multiplier for text outside the article elements, on pages that have them.
_NON_ARTICLE_WEIGHT = 0.1


def main_text(html: Column, threshold: float = THRESHOLD) -> Column:
    """Return the content blocks in page order, joined by blank lines, or "" if there are none."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        blocks = (select_blocks(Page(page.as_py() or ""), threshold) for page in pages)
        return pa.array(map("\n\n".join, blocks), pa.string())

    return extract(html)


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add a ``text`` column by applying ``main_text`` to each row's full ``html``.

    Null or empty HTML yields an empty string, and malformed markup is parsed on a best-effort
    basis. Rows are processed independently, so ids and duplicates have no effect, and empty input
    yields empty output. Tied paths are all kept. An existing ``text`` column is overwritten.
    """
    return pages.withColumn("text", main_text(F.col("html"), threshold))


def select_blocks(page: Page, threshold: float = THRESHOLD) -> list[str]:
    """Return the text of blocks whose path scores at least ``threshold`` times the top score."""
    block_counts = Counter()
    text_lengths = Counter()
    link_lengths = Counter()
    punctuation_counts = Counter()
    for path, text, link_length in page.blocks:
        block_counts[path] += 1
        text_lengths[path] += len(text)
        link_lengths[path] += link_length
        punctuation_counts[path] += len(_PUNCTUATION.findall(text))

    boilerplate_paths, article_paths = _classify_paths(page, text_lengths)
    has_article = any(
        path in article_paths and path not in boilerplate_paths for path in block_counts
    )
    non_link_ratios = {
        path: 1 - link_lengths[path] / text_lengths[path]
        for path in block_counts
        if path not in boilerplate_paths
    }
    scores = {}
    for path, ratio in non_link_ratios.items():
        text = ratio * text_lengths[path]
        punctuation = ratio * punctuation_counts[path]
        text_ratio = text / block_counts[path]
        punctuation_ratio = punctuation / block_counts[path]
        scores[path] = sqrt(
            text * text_ratio * (1 + punctuation) * (1 + punctuation_ratio)
        )
        if path.parent and path.parent.tag not in ("section", "tr"):
            # An article's paragraphs share a parent; teasers and comments each have their own.
            scores[path] /= sqrt(max(path.parent.elements, 1))
        if has_article and path not in article_paths:
            scores[path] *= _NON_ARTICLE_WEIGHT

    smoothed = _smooth_scores(page, scores, article_paths)
    cutoff = threshold * max(scores.values(), default=0)
    content_paths = {
        path
        for path, ratio in non_link_ratios.items()
        if smoothed[path] * ratio >= cutoff > 0
    }

    # Also keep a heading if the block that follows it is kept.
    selected, next_selected = [], False
    for path, text, _ in reversed(page.blocks):
        if path not in boilerplate_paths:
            next_selected = (
                path in content_paths or next_selected and path.tag in HEADING_TAGS
            )
            if next_selected:
                selected.append(text)
    return selected[::-1]


def _classify_paths(
    page: Page, text_lengths: Counter
) -> tuple[set[TagPath], set[TagPath]]:
    """Return the sets of boilerplate paths and article paths, based on the markup."""
    subtree_lengths = Counter(text_lengths)
    title_ancestors = set()
    for path in reversed(page.paths[1:]):
        subtree_lengths[path.parent] += subtree_lengths[path]
        if path.tag in ("h1", "main") or path in title_ancestors:
            title_ancestors.add(path.parent)

    boilerplate_paths, article_paths = set(), set()
    for path in page.paths[1:]:
        if path.tag in _ARTICLE_TAGS or path.parent in article_paths:
            article_paths.add(path)
        is_article = path in article_paths or not _ARTICLE_NAMES.isdisjoint(path.names)
        is_header = "header" in (path.tag, *path.names) and not is_article
        is_flagged = (
            is_header
            or path.tag in BOILERPLATE_TAGS
            or not BOILERPLATE_NAMES.isdisjoint(path.names)
        )
        # Some pages wrap everything in a form, or in a class such as "with-sidebar".
        wraps_page = (
            path in title_ancestors
            and 2 * subtree_lengths[path] > subtree_lengths[page.paths[0]]
        )
        if (
            path.parent in boilerplate_paths
            or is_flagged
            and (is_header or not wraps_page)
        ):
            boilerplate_paths.add(path)
    return boilerplate_paths, article_paths


def _smooth_scores(
    page: Page, scores: dict, article_paths: set[TagPath]
) -> dict[TagPath, float]:
    """Propagate scores through the tree, decaying at containers, and keep the maximum per path."""

    def decay_factor(path: TagPath) -> float:
        if path.tag in PROSE_TAGS:
            return 1.0
        return _WITHIN_ARTICLE if path.parent in article_paths else _BETWEEN_REGIONS

    smoothed = defaultdict(float, scores)
    for path in reversed(page.paths[1:]):
        # A table cell may be a layout column, and a repeated container acts as a paragraph.
        upward_score = smoothed[path] * (
            _BETWEEN_REGIONS if path.tag == "td" else decay_factor(path)
        )
        paragraph_score = scores.get(path, 0.0) if path.elements > 1 else 0.0
        smoothed[path.parent] = max(
            smoothed[path.parent], upward_score, paragraph_score
        )
    for path in page.paths[1:]:
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * decay_factor(path))
    return smoothed
