"""Extract the main text of web pages using a minimum cut over each page's text blocks.

A classifier scores each block with its log odds of being content. The score sets the capacity of the block's edge
from the source (content) or to the sink (boilerplate). Blocks that are adjacent or close in the DOM tree are
connected by smoothness edges that penalise differing labels. The minimum cut is then the lowest-cost labelling:
it keeps a short line inside an article and drops a long one inside a list of links.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from salesmart.llm.expressions import text_or_empty
from salesmart.llm.html_blocks import HEADINGS, Block, Element, parse_text_blocks
from salesmart.llm.logistic import fit_logistic
from salesmart.llm.min_cut import solve_min_cut
from salesmart.llm.page_regions import Region, in_main_container, classify_regions
from salesmart.llm.sampling import sample_short_texts
from salesmart.llm.tasks import map_rows

# Log-odds weight of each structural block feature before any training.
PRIOR_WEIGHTS = {
    "constant": -4.0,
    "log_words": 0.6,
    "link_share": -7.0,
    "ends_sentence": 0.7,
    "is_heading": 1.2,
    "is_paragraph": 0.8,
    "in_main_container": 4.5,
    "is_notice": -5.0,
}
_PRIOR_STRENGTH = 0.05
# Offset added to a block's log odds based on the region inferred from its markup.
_REGION_LOG_ODDS = {
    Region.ARTICLE: 4.5,
    Region.UNMARKED: 0.0,
    Region.BESIDE_ARTICLE: -6.0,
    Region.FURNITURE: -20.0,
}
# Penalty, in log odds, for labelling adjacent siblings differently. It decays with tree distance.
_SMOOTHNESS = 1.2
_MAX_TREE_DISTANCE = 8
_CAPACITY_SCALE = 100
_NOTICE = re.compile(
    r"©|all rights reserved|use[sd]? cookies|privacy policy|^advertisement$",
    re.IGNORECASE,
)
_MAX_NOTICE_CHARS = 300


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = 500,
    max_blocks: int = 50_000,
    max_page_bytes: int = 500_000,
) -> dict[str, float]:
    """Fit the block classifier's feature weights on at most `max_blocks` blocks from at most `max_pages` pages.

    No manual labels are needed: labels are derived from article markup and boilerplate markup (menus, footers, etc.).
    The features don't require that markup, so the model generalises to pages without it. If either class is
    missing, the prior weights are returned. A single task reads the sample, so pages larger than `max_page_bytes`
    are excluded from training; `extract_main_text` has no such limit.
    """
    sample_df = sample_short_texts(
        _select_page_columns(pages), "page_id", "html", max_pages, max_page_bytes
    ).select("html")
    labelled_df = map_rows(
        sample_df, _label_blocks, "features array<double>, content boolean"
    )
    examples = (
        labelled_df.orderBy(xxhash64("features"), "content").limit(max_blocks).collect()
    )
    is_content = np.array([example["content"] for example in examples], bool)
    if is_content.all() or not is_content.any():
        return PRIOR_WEIGHTS
    features = np.array([example["features"] for example in examples])
    sample_weights = 1 / np.where(is_content, is_content.sum(), (~is_content).sum())
    weights = fit_logistic(
        features,
        is_content,
        sample_weights,
        np.array([*PRIOR_WEIGHTS.values()]),
        _PRIOR_STRENGTH,
    )
    return dict(zip(PRIOR_WEIGHTS, weights.tolist(), strict=True))


def extract_main_text(
    pages: DataFrame, weights: dict[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Extract the main text from each row's `html`, returning `page_id`, `url` and `text`.

    `text` contains the content blocks in page order, separated by blank lines. It is empty if there are none or
    `html` is null. Malformed HTML is parsed on a best-effort basis, and long pages are not truncated. A block tied
    between the two labels is dropped. Rows are processed independently, so null ids and duplicate rows are
    preserved. Empty input gives empty output, and other columns are ignored.
    """
    extract_partition = partial(
        _extract_partition_text, np.array([weights[name] for name in PRIOR_WEIGHTS])
    )
    return map_rows(
        _select_page_columns(pages),
        extract_partition,
        "page_id long, url string, text string",
    )


def _select_page_columns(pages: DataFrame) -> DataFrame:
    url = make_valid_utf8(col("url").cast("string")).alias("url")
    return pages.select(
        col("page_id").cast("long"), url, text_or_empty("html").alias("html")
    )


def _label_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (html,) in rows:
        blocks = parse_text_blocks(html)
        regions = classify_regions(blocks)
        for features, region in zip(
            _extract_block_features(blocks, regions), regions, strict=True
        ):
            if region in (Region.ARTICLE, Region.FURNITURE):
                yield features, region == Region.ARTICLE


def _extract_partition_text(
    weights: np.ndarray, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for page_id, url, html in rows:
        blocks = parse_text_blocks(html)
        regions = classify_regions(blocks)
        log_odds = _extract_block_features(blocks, regions) @ weights + [
            _REGION_LOG_ODDS[region] for region in regions
        ]
        content_mask = solve_min_cut(
            (log_odds * _CAPACITY_SCALE).astype(int).tolist(),
            _build_smoothness_edges(blocks, regions),
        )
        yield page_id, url, "\n\n".join(
            block.text
            for block, is_content in zip(blocks, content_mask, strict=True)
            if is_content
        )


def _extract_block_features(blocks: list[Block], regions: list[Region]) -> np.ndarray:
    """Return a feature matrix with one row per block and columns in `PRIOR_WEIGHTS` order.

    Link density is squared because body text often contains a few links.
    """
    annotated_blocks = zip(
        blocks, regions, in_main_container(blocks, regions), strict=True
    )
    rows = [
        (
            1,
            math.log(text.count(" ") + 2),
            link_density**2,
            text[-1] in '.!?…。"”',
            element.tag in HEADINGS,
            element.tag in ("p", "pre", "blockquote"),
            in_container,
            len(text) <= _MAX_NOTICE_CHARS
            and region != Region.ARTICLE
            and bool(_NOTICE.search(text)),
        )
        for (text, link_density, element), region, in_container in annotated_blocks
    ]
    return np.array(rows, np.float64).reshape(len(blocks), len(PRIOR_WEIGHTS))


def _build_smoothness_edges(
    blocks: list[Block], regions: list[Region]
) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges between adjacent blocks, and between non-adjacent siblings with the same tag and region.

    Edges across regions get a low weight, so dropping an advert doesn't also drop the surrounding lines.
    """
    for index, (previous_block, block) in enumerate(pairwise(blocks), start=1):
        same_region = regions[index - 1] == regions[index]
        distance = (
            _tree_distance(previous_block.element, block.element)
            if same_region
            else _MAX_TREE_DISTANCE
        )
        yield index - 1, index, int(
            _CAPACITY_SCALE * _SMOOTHNESS * 2 / max(distance, 2)
        )
    last_sibling_index: dict[tuple, int] = {}
    for index, (_, _, element) in enumerate(blocks):
        sibling_key = (element.parent, element.tag, regions[index])
        if last_sibling_index.get(sibling_key, index) < index - 1:
            yield last_sibling_index[sibling_key], index, int(
                _CAPACITY_SCALE * _SMOOTHNESS / 2
            )
        last_sibling_index[sibling_key] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
