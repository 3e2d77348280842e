"""Extract a web page's main text as the maximum-scoring subsequence of its words and tags.

Based on Pasternack and Roth (2009). Words get positive scores and tags negative ones, according to
how often similar tokens occur inside the article on labelled pages. A single linear scan then finds
the contiguous region with the highest sum. A token's features are its category, tag name and class
words; whether it is inside a marked-up article is not a feature. The scan alone determines the
article boundaries. Afterwards, only embedded boilerplate, such as an ad or a form, is removed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from statistics import geometric_mean
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import require_columns
from skyreckon.llm.frames import (
    add_columns_from_text,
    column,
    hash_uniform,
    sanitize_text,
)
from skyreckon.llm.markup import BLOCK_TAGS, Page, Token, parse_page

# Prior probability that a token of each category belongs to the article.
_PRIOR_PROBABILITIES = {
    "word": 0.9,
    "linked word": 0.02,
    "loose word": 0.005,
    "menu word": 0.0001,
    "furniture word": 0.05,
    "prose tag": 0.5,
    "frame tag": 0.5,
    "layout tag": 0.9,
    "menu tag": 0.998,
    "furniture tag": 0.9,
}
# Tag penalties are capped at one word's score unless overridden here. Embedded boilerplate must
# not split an article.
_MAX_PENALTIES = {"frame tag": math.inf, "furniture tag": 0.1}
_LAYOUT_TAGS = frozenset("article center div form header main section".split())
_IGNORED_TAGS = frozenset("base body head html link meta".split())
_NON_PROSE_CATEGORIES = ("menu word", "furniture word")
_MIN_MENU_LINKS = 3
_WORD_CHAR_RE = re.compile(r"\w")


def fit_token_weights(
    pages: DataFrame,
    html: str = "html",
    article: str | None = None,
    max_pages: int = 10_000,
    max_features: int = 50_000,
) -> TokenWeights:
    """Fit the ``max_features`` most frequent features on a hash sample of about ``max_pages``.

    ``article`` names a column with each page's ground-truth text, one block per line; rows where it
    is null are skipped. If it is omitted, labels come from the pages whose own markup identifies
    the article.
    """
    require_columns(pages, [html, article] if article else [html])
    if article:
        pages = pages.filter(column(article).isNotNull())
    ground_truth = column(article) if article else F.lit(None)
    sample_df = pages.filter(hash_uniform(column(html)) * pages.count() < max_pages)
    counts = (
        sample_df.select(
            sanitize_text(html).alias("html"),
            ground_truth.cast("string").alias("article"),
        )
        .mapInArrow(
            _count_features_in_batches,
            "sort string, detail string, within long, total long",
        )
        .groupBy("sort", "detail")
        .agg(F.sum("within").alias("within"), F.sum("total").alias("total"))
        .orderBy(F.desc("total"), "sort", "detail")
        .head(max_features)
    )
    return TokenWeights(
        {(row.sort, row.detail): (row.within, row.total) for row in counts}
    )


def extract_main_text(
    df: DataFrame, weights: TokenWeights, html: str = "html"
) -> DataFrame:
    """Add the article's ``text`` and ``n_chars`` columns. Long pages are not truncated.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with newlines. Null or empty pages, and pages with only menus and boilerplate, yield
    an empty string. Ties between regions go to the first. Duplicate rows get the same result, and
    empty input gives empty output.
    """
    require_columns(df, [html])

    def extract_batch(sources: pa.Array) -> tuple[list[str], list[int]]:
        texts = [weights.extract(source) for source in sources.to_pylist()]
        return texts, [len(text) for text in texts]

    return add_columns_from_text(df, html, extract_batch, "text string, n_chars long")


class TokenFeatures(NamedTuple):
    """The features that determine a token's weight.

    ``sort`` is the token category. For a word, ``name`` is the tag name of its enclosing block.
    """

    sort: str
    name: str
    labels: frozenset[str]

    def features(self) -> list[tuple[str, str]]:
        details = ["", f"<{self.name}>", *sorted(self.labels)]
        return [(self.sort, detail) for detail in details]


@dataclass(frozen=True)
class TokenWeights:
    """A token scoring model based on each feature's in-article and total token counts."""

    counts: dict[tuple[str, str], tuple[int, int]]

    def weight(self, kind: TokenFeatures) -> float:
        """Return a word's probability of being article text, or a tag's negative score.

        A tag's penalty is the capped odds against it being in the article. The category's odds are
        updated with the tag name, and then with each class word seen in training.
        """
        (category, name, *labels), prior = (
            kind.features(),
            _PRIOR_PROBABILITIES[kind.sort],
        )
        odds = self._refined(self._refined(prior / (1 - prior), category), name)
        if label_odds := [
            self._refined(odds, label) for label in labels if label in self.counts
        ]:
            odds = geometric_mean(label_odds)
        if kind.sort.endswith("word"):
            return odds / (1 + odds)
        return -min(1 / odds, _MAX_PENALTIES.get(kind.sort, 1.0))

    def extract(self, source: str) -> str:
        tokens = parse_page(source).tokens
        token_features = list(_extract_token_features(tokens))
        weights = {
            features: self.weight(features) if features else 0
            for features in set(token_features)
        }
        scores = (
            weights[features] * _effective_token_count(token)
            for token, features in zip(tokens, token_features)
        )
        region = range(len(tokens))[best_region(scores)]
        prose_positions = [
            i
            for i in region
            if tokens[i].words and token_features[i].sort not in _NON_PROSE_CATEGORIES
        ]
        if not prose_positions:
            return ""
        for i, token in enumerate(tokens):
            if token.words and token.element.furniture:
                if i not in region or prose_positions[0] < i < prose_positions[-1]:
                    tokens[i] = token._replace(text="")
        return "\n".join(
            text
            for text, block in _iter_text_blocks(tokens)
            if block[0] <= region[-1] and region[0] <= block[-1]
        )

    def _refined(self, odds: float, feature: tuple[str, str]) -> float:
        """Return a feature's smoothed odds, using ``odds`` as a prior with a pseudocount of one."""
        in_article, total = self.counts.get(feature, (0, 0))
        return (in_article + odds / (1 + odds)) / (total - in_article + 1 / (1 + odds))


def best_region(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm), which is empty if no score is positive."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best, best_sum = slice(start, i + 1), running_sum
    return best


def _extract_token_features(tokens: list[Token]) -> Iterator[TokenFeatures | None]:
    """Yield each token's features, or None for whitespace, ignored tags and tags in boilerplate."""
    menu_positions = _find_menu_positions(tokens)
    for i, (tag, _, word_count, element) in enumerate(tokens):
        if word_count:
            category = (
                "linked word"
                if element.link
                else "loose word" if element.loose else "word"
            )
            category = (
                "furniture word"
                if element.furniture
                else "menu word" if i in menu_positions else category
            )
        elif not tag or tag in _IGNORED_TAGS:
            category = None
        elif element.furniture:
            category = "furniture tag" if element.furniture is element else None
        elif element.frame and tag == element.name:
            category = "frame tag"
        else:
            category = "layout tag" if tag in _LAYOUT_TAGS else "prose tag"
            category = "menu tag" if i in menu_positions else category
        yield category and TokenFeatures(category, tag or element.block, element.labels)


def _effective_token_count(token: Token) -> float:
    """Return the multiplier for a token's weight: its word count, or 1 if it has no words.

    A whole boilerplate element counts as one word, so long comments cannot outweigh the article.
    """
    boilerplate = token.element.furniture
    return (
        token.words / boilerplate.words
        if token.words and boilerplate
        else token.words or 1
    )


def _find_menu_positions(tokens: list[Token]) -> set[int]:
    """Return the token positions in menus: consecutive link-only blocks with several links."""

    def count_links(positions: Iterable[int]) -> int:
        elements = (tokens[i].element for i in positions)
        return len(
            {element.link for element in elements if not element.furniture} - {None}
        )

    def has_only_links(block: list[int]) -> bool:
        text_elements = (
            tokens[i].element for i in block if _WORD_CHAR_RE.search(tokens[i].text)
        )
        return all(element.link and not element.furniture for element in text_elements)

    menu_positions = set()
    if count_links(range(len(tokens))) >= _MIN_MENU_LINKS:
        for is_link_only, blocks in groupby(
            (block for _, block in _iter_text_blocks(tokens)), has_only_links
        ):
            positions = [i for block in blocks for i in block]
            if is_link_only and count_links(positions) >= _MIN_MENU_LINKS:
                menu_positions.update(range(positions[0], positions[-1] + 1))
    return menu_positions


def _iter_text_blocks(tokens: list[Token]) -> Iterator[tuple[str, list[int]]]:
    """Yield the text and token positions of each non-empty block."""
    for is_boundary, positions in groupby(
        range(len(tokens)), lambda i: tokens[i].tag in BLOCK_TAGS
    ):
        positions = list(positions)
        if not is_boundary and (
            words := "".join(tokens[i].text for i in positions).split()
        ):
            yield " ".join(words), positions


def _locate_article_by_markup(page: Page) -> set[int]:
    """Return the token positions in the best ``article``, or else in the last content container.

    Articles with a title are preferred, followed by those with the most prose.
    """
    containers = [
        element for element in page.elements if element.frame and element.prose
    ]
    if not containers:
        return set()
    articles = (container for container in containers if container.name == "article")
    article_elements = {
        max(articles, key=lambda e: (e.has_title, e.prose), default=containers[-1])
    }
    for element in page.elements:
        if element.parent in article_elements:
            article_elements.add(element)
    return {
        i for i, token in enumerate(page.tokens) if token.element in article_elements
    }


def _locate_article_by_text(page: Page, article: str) -> set[int]:
    """Return the token positions of blocks matching an article line, and of tags between them."""
    lines = {" ".join(line.split()) for line in article.splitlines()}
    matched = {
        i
        for text, block in _iter_text_blocks(page.tokens)
        if text in lines
        for i in block
    }
    span = range(min(matched, default=0), max(matched, default=0))
    return matched | {i for i in span if page.tokens[i].tag}


def count_features(pages: Iterable[tuple[str, str | None]]) -> dict:
    """Compute :class:`TokenWeights` counts from (HTML, ground-truth text or None) pairs."""
    article_counts = Counter()
    total_counts = Counter()
    for source, article in pages:
        page, page_counts = parse_page(source), Counter()
        article_positions = (
            _locate_article_by_markup(page)
            if article is None
            else _locate_article_by_text(page, article)
        )
        # Markup-derived labels are unreliable for container tags, menus and boilerplate.
        excluded = (*_NON_PROSE_CATEGORIES, "frame tag") if article is None else ()
        for i, token_features in enumerate(
            _extract_token_features(page.tokens) if article_positions else ()
        ):
            if token_features:
                page_counts[
                    token_features,
                    i in article_positions and token_features.sort not in excluded,
                ] += (
                    page.tokens[i].words or 1
                )
        for (token_features, is_article), count in page_counts.items():
            for feature in token_features.features():
                total_counts[feature] += count
                article_counts[feature] += count * is_article
    return {
        feature: (article_counts[feature], count)
        for feature, count in total_counts.items()
    }


def _count_features_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in zip(*batch.to_pydict().values()))
    if rows := [
        (*feature, *counts) for feature, counts in count_features(pages).items()
    ]:
        yield pa.record_batch(
            list(map(list, zip(*rows))), ["sort", "detail", "within", "total"]
        )
