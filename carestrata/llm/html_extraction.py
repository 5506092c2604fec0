"""Extract the main text of web pages using tag-path ratios.

Blocks with the same root-to-leaf tag path have the same role in a page, and article blocks tend to be long
and punctuated (Wu, Li, Hu and Wu, "Web news extraction via path ratios", 2013). Text and punctuation counts
are aggregated per path, then smoothed over the path tree so that headings and short lists benefit from
neighbouring paragraphs. The two ratios are combined into one score and compared with the page's top score.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import inf, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm.blocks import map_texts
from carestrata.llm.html_blocks import PROSE_TAGS, Block, Element, parse_blocks

THRESHOLD = 0.35
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？،؟।]")
# Fraction of its parent's ratios that a container inherits, inside and outside an article respectively.
_INTO_ARTICLE_BOX, _INTO_BOX = 0.8, 0.2
# Score weight for paths outside the article, on pages with explicit article markup.
_OUTSIDE_ARTICLE_WEIGHT = 0.05
# Distance from the headline (in characters) at which a path's weight is halved, and the minimum weight.
_HALVING_CHARS, _FAR_FROM_HEADLINE = 300, 0.1


@dataclass(eq=False)
class _TagPath:
    example: Element
    parent: _TagPath | None
    n_elements: int = 0
    n_records: int = 0
    nearness: float = _FAR_FROM_HEADLINE
    n_blocks: int = 0
    n_chars: int = 0
    link_chars: int = 0
    n_marks: int = 0
    text_ratio: float = 0.0
    mark_ratio: float = 0.0

    def raise_to(self, text_ratio: float, punctuation_ratio: float) -> None:
        self.text_ratio = max(self.text_ratio, text_ratio)
        self.mark_ratio = max(self.mark_ratio, punctuation_ratio)


def extract_main_text(
    pages: DataFrame,
    keep: Sequence[str] = ("page_id", "url"),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the ``keep`` columns and the article ``text`` extracted from each row's ``html``.

    A path is content if it scores at least ``threshold`` times the top score, so ties are all retained. Content
    blocks are joined with newlines in document order, with character references decoded and whitespace collapsed.
    Null or empty HTML and pages without an article produce empty text. Long pages are not truncated,
    duplicate rows and null ids get no special handling, and empty input returns no rows.
    """

    def extract_batch(htmls: pa.Array) -> list[list[str]]:
        return [[extract_page_text(html, threshold) for html in htmls.to_pylist()]]

    return map_texts(pages, extract_batch, "text string", keep, column="html")


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the article text from a single page."""
    elements, blocks = parse_blocks(html)
    headline = _find_headline(blocks)
    paths, element_paths = _build_tag_paths(elements, headline)
    _aggregate_path_stats(blocks, element_paths, headline)
    _smooth_path_ratios(paths)
    scores = {
        path: _score_path(path) for path in paths if path.n_chars > path.link_chars
    }
    min_score = threshold * max(scores.values(), default=0)
    content = {path for path, score in scores.items() if score >= min_score}
    return "\n".join(
        block.text
        for block in blocks
        if block is headline or element_paths.get(block.element) in content
    )


def _find_headline(blocks: list[Block]) -> Block | None:
    """Return the first ``h1`` block in an article, falling back to the first link-free one outside boilerplate."""
    headings = [block for block in blocks if block.element.tag == "h1"]
    article_headings = [block for block in headings if block.element.in_article]
    fallback_headings = [
        block
        for block in headings
        if not block.link_chars and not block.element.in_furniture
    ]
    return next(iter(article_headings + fallback_headings), None)


def _build_tag_paths(
    elements: list[Element], headline: Block | None
) -> tuple[list[_TagPath], dict[Element, _TagPath]]:
    """Return the non-boilerplate tag paths, parents first, and a mapping from element to path."""
    paths_by_key: dict[tuple, _TagPath] = {}
    element_paths: dict[Element, _TagPath] = {}
    for element in elements:
        if not element.in_furniture:
            key = (
                element_paths.get(element.parent),
                element.tag,
                _get_sibling_qualifier(element, headline),
            )
            path = element_paths[element] = paths_by_key.get(
                key
            ) or paths_by_key.setdefault(key, _TagPath(element, key[0]))
            path.n_elements += 1
            path.n_records += element.n_blocks > 1
    return list(paths_by_key.values()), element_paths


def _get_sibling_qualifier(element: Element, headline: Block | None) -> object:
    """Return a key that distinguishes same-tag siblings. Unnamed layout columns differ only by position."""
    if element.tag in PROSE_TAGS or element.tag == "section":
        return None
    is_headline_sibling = headline and element.parent is headline.element.parent
    is_column = element.n_blocks > 1 and not element.names and not is_headline_sibling
    needs_unique_path = is_column or element.holds_headline or element.tag == "article"
    return element if needs_unique_path else (element.names, element.classes)


def _aggregate_path_stats(
    blocks: list[Block], element_paths: dict[Element, _TagPath], headline: Block | None
) -> None:
    chars_since_headline = inf if headline else 0
    for block in blocks:
        if block is headline:
            chars_since_headline = 0
        if path := element_paths.get(block.element):
            path.n_blocks += 1
            path.n_chars += len(block.text)
            path.link_chars += block.link_chars
            path.n_marks += len(_PUNCTUATION.findall(block.text))
            path.nearness = max(
                path.nearness, _HALVING_CHARS / (_HALVING_CHARS + chars_since_headline)
            )
            chars_since_headline += (
                len(block.text) - block.link_chars if headline else 0
            )


def _smooth_path_ratios(paths: list[_TagPath]) -> None:
    """Propagate each path's ratios up to the container of all its blocks, then down to that container's descendants."""
    container_by_path: dict[_TagPath, _TagPath] = {}
    article_by_path: dict[_TagPath, _TagPath | None] = {}
    n_records: dict[_TagPath, int] = {}
    for path in paths:
        tag = path.example.tag
        container_by_path[path] = (
            path
            if path.n_elements == 1 and tag not in PROSE_TAGS
            else container_by_path[path.parent]
        )
        article_by_path[path] = (
            path if tag == "article" else article_by_path.get(path.parent)
        )
        # Repeated multi-block containers are records (e.g. comments), so normalize by the record count.
        n_records[path] = max(path.n_records, n_records.get(path.parent, 1))
        if path.n_blocks:
            # Use the geometric mean of the total and the per-block average: many tiny blocks suggest a menu or list.
            weight = (1 - path.link_chars / path.n_chars) / sqrt(path.n_blocks)
            for target in filter(
                None, (path, container_by_path[path], article_by_path[path])
            ):
                target.raise_to(
                    weight * path.n_chars * path.nearness / n_records[path],
                    weight * path.n_marks,
                )
    for path in paths[1:]:
        decay = _get_propagation_weight(path.example)
        path.raise_to(decay * path.parent.text_ratio, decay * path.parent.mark_ratio)


def _get_propagation_weight(element: Element) -> float:
    if element.tag in PROSE_TAGS or element.tag in ("section", "td"):
        return 1.0
    return (
        _INTO_ARTICLE_BOX
        if element.in_article and element.tag != "article"
        else _INTO_BOX
    )


def _score_path(path: _TagPath) -> float:
    non_link_ratio = 1 - path.link_chars / path.n_chars
    article_weight = 1.0 if path.example.in_article else _OUTSIDE_ARTICLE_WEIGHT
    return path.text_ratio * (1 + path.mark_ratio) * non_link_ratio * article_weight
