"""Classify a page's text blocks into regions using HTML markup and text density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from enum import Enum, auto
from itertools import pairwise

from salesmart.llm.html_blocks import ARTICLE, HEADINGS, MAIN_AREA, Block, Element

# Weight of a block's non-link text in the scores of its parent, grandparent and great-grandparent.
_ANCESTOR_WEIGHTS = (1.0, 0.45, 0.22)
_TITLE_BONUS = 2
_WRAPPER_TAGS = ("form", "div", "section", "article", "table")
# Common headings of the boilerplate sections that follow an article.
_BOILERPLATE_HEADING = re.compile(
    r"\d*\s*(reader )?(comments?|replies|responses?|leave a (comment|reply)|related( \w+)?|read more)[\W\d]*",
    re.IGNORECASE,
)


class Region(Enum):
    ARTICLE = auto()
    UNMARKED = auto()
    BESIDE_ARTICLE = auto()
    FURNITURE = auto()


def classify_regions(blocks: list[Block]) -> list[Region]:
    """Return the region of each block.

    The article is identified by the most specific markup level that covers over a third of the non-boilerplate
    text, or over a tenth if it includes an `h1`. An `h1` anywhere in the main area counts as the article's title.
    """
    boilerplate_flags = _is_boilerplate(blocks)
    content_blocks = [
        block
        for block, flagged in zip(blocks, boilerplate_flags, strict=True)
        if not flagged
    ]

    def has_min_coverage(level: int) -> bool:
        marked = [block for block in content_blocks if block.element.marking >= level]
        factor = 10 if any(block.element.tag == "h1" for block in marked) else 3
        return factor * sum(len(block.text) for block in marked) > sum(
            len(block.text) for block in content_blocks
        )

    article_level = next(filter(has_min_coverage, (ARTICLE, MAIN_AREA)), None)

    def classify_element(element: Element) -> Region:
        if article_level is None:
            return Region.UNMARKED
        min_level = MAIN_AREA if element.tag == "h1" else article_level
        return Region.ARTICLE if element.marking >= min_level else Region.BESIDE_ARTICLE

    pairs = zip(blocks, boilerplate_flags, strict=True)
    return [
        Region.FURNITURE if flagged else classify_element(block.element)
        for block, flagged in pairs
    ]


def in_main_container(blocks: list[Block], regions: list[Region]) -> list[bool]:
    """Return whether each block is inside the main content container.

    Containers are scored by the amount of non-link text in their nearest descendants, with a bonus for an `h1`.
    """
    scores: Counter[Element] = Counter()
    h1_containers = set()
    for (text, link_density, element), region in zip(blocks, regions, strict=True):
        if region in (Region.ARTICLE, Region.UNMARKED):
            container = element
            for weight in _ANCESTOR_WEIGHTS:
                container = container.parent or container
                scores[container] += weight * len(text) * (1 - link_density)
                if element.tag == "h1":
                    h1_containers.add(container)
                if not container.parent:
                    break
    best = max(
        scores,
        key=lambda el: scores[el] * (_TITLE_BONUS if el in h1_containers else 1),
        default=None,
    )
    return _in_containers(blocks, [best] if best else [])


def _is_boilerplate(blocks: list[Block]) -> list[bool]:
    """Return whether each block is boilerplate, based on its markup or section heading.

    A form or similar element that contains the title and most of the text is a page wrapper, not boilerplate.
    """
    char_counts: Counter[Element | None] = Counter()
    for block in blocks:
        char_counts[block.element.furniture] += len(block.text)
    with_h1 = {block.element.furniture for block in blocks if block.element.tag == "h1"}
    half = char_counts.total() / 2
    non_boilerplate = {
        None,
        *(
            el
            for el in with_h1
            if el and el.tag in _WRAPPER_TAGS and char_counts[el] > half
        ),
    }

    boilerplate_sections = [
        heading.element.parent
        for previous, heading in pairwise(blocks)
        if heading.element.tag in HEADINGS
        and _BOILERPLATE_HEADING.fullmatch(heading.text[:100])
        and not _in_containers([previous], [heading.element.parent])[0]
    ]
    pairs = zip(blocks, _in_containers(blocks, boilerplate_sections), strict=True)
    return [
        in_section or block.element.furniture not in non_boilerplate
        for block, in_section in pairs
    ]


def _in_containers(blocks: list[Block], containers: Iterable[Element]) -> list[bool]:
    """Return whether each block is inside any of `containers`.

    Results are memoised, so each element is visited at most once regardless of nesting depth.
    """
    is_inside: dict[Element | None, bool] = {
        None: False,
        **dict.fromkeys(containers, True),
    }
    for _, _, element in blocks:
        visited = []
        while element not in is_inside:
            visited.append(element)
            element = element.parent
        is_inside.update(dict.fromkeys(visited, is_inside[element]))
    return [is_inside[block.element] for block in blocks]
