"""Main text extraction from web pages, using a minimum cut to separate content from boilerplate.

A logistic regression classifier scores each block on shallow features, and the surrounding markup adjusts the score.
The resulting log-odds become the block's capacity to the source (content) or the sink (boilerplate). Smoothness edges
penalise different labels on blocks that are adjacent or close in the element tree. The cut therefore keeps a
short line inside an article and drops a long one inside a menu.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import iter_text_slices
from clickweir.llm.html_blocks import HEADINGS, Block, Element, Page, Region
from clickweir.llm.mincut import min_cut_source_side
from clickweir.llm.sampling import bounded_sample

# Block features and their prior weights. Training starts from these weights and is regularised towards them.
PRIOR_WEIGHTS = {
    "bias": -4.0,
    "length": 2.0,
    "link_share": -5.0,
    "ends_sentence": 0.7,
    "is_paragraph": 0.5,
    "is_heading": 0.5,
    "is_headline": 3.5,
    "sounds_like_notice": -2.5,
    "in_densest_part": 4.0,
}
PRIOR_STRENGTH = 0.05
NEWTON_STEPS = 8
# Log-odds added when a block's region is the highest-ranked on the page, and when another region outranks it.
REGION_LOG_ODDS = {Region.ARTICLE: 4.0, Region.MAIN: 1.5, Region.UNMARKED: 0.0}
OUTRANKED_LOG_ODDS = -2.5
BOILERPLATE_LOG_ODDS = -12.0
MAX_SHAPE_ODDS = 3.0
# Penalty, in log-odds, for labelling two adjacent siblings differently. It decreases with tree distance.
SMOOTHNESS = 1.5
MAX_TREE_DISTANCE = 6
CAPACITY_UNIT = 0.01
# Phrases typical of legal notices and calls to action.
NOTICE_PATTERN = re.compile(
    "©|all rights reserved|cookies|privacy policy|terms of|subscribe|sign up|log in|advertisement|sponsored"
)
NOTICE_CHARS = 300
PARAGRAPH_CHARS = 400
# Score multiplier for text in the headline's container when searching for the densest subtree.
HEADLINE_BONUS = 4


@dataclass(frozen=True)
class TextExtractor:
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        html_col: str = "html",
        sample_pages: int = 500,
        sample_bytes: int = 32 << 20,
    ) -> "TextExtractor":
        """Train the block classifier, using article and boilerplate markup as weak labels.

        No manual labels are needed. Training uses at most ``sample_pages`` distinct, untruncated pages totalling
        at most ``sample_bytes``. Falls back to the prior weights unless the sample contains both classes.
        """
        html_df = pages.select(F.col(html_col).alias("html"))
        sample = bounded_sample(
            html_df, "html", sample_pages, (F.octet_length("html"), sample_bytes)
        )
        examples = [
            (features, block.region is Region.ARTICLE)
            for page in map(Page, sorted(sample.toArrow()["html"].to_pylist()))
            for block, features in zip(
                page.blocks, _extract_block_features(page), strict=True
            )
            if block.region in (Region.ARTICLE, Region.BOILERPLATE)
        ]
        if len({label for _, label in examples}) < 2:
            return cls()
        features, labels = map(np.array, zip(*examples, strict=True))
        return cls(
            tuple(
                _fit_logistic_regression(
                    features, labels, np.array(cls.weights)
                ).tolist()
            )
        )

    def main_text(self, html: Column | str) -> Column:
        """Return a column with each page's content blocks in document order, one per line.

        Pages are not truncated. Null, empty and textless pages yield an empty string, and malformed HTML is parsed
        on a best-effort basis. Blocks tied between content and boilerplate are dropped.
        """

        @F.arrow_udf("string")
        def main_text(pages: pa.Array) -> pa.Array:
            texts = (
                [self.extract(page or "") for page in pages[chunk].to_pylist()]
                for chunk in iter_text_slices(pages)
            )
            return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in texts])

        return main_text(html)

    def extract(self, markup: str) -> str:
        """Extract the main text from a single page."""
        page = Page(markup)
        features = _extract_block_features(page)
        logits = np.clip(
            features @ self.weights, -MAX_SHAPE_ODDS, MAX_SHAPE_ODDS
        ) + _markup_log_odds(page, features)
        content_mask = min_cut_source_side(
            np.rint(logits / CAPACITY_UNIT).astype(int).tolist(),
            _smoothness_edges(page.blocks),
        )
        return "\n".join(
            block.text
            for block, is_content in zip(page.blocks, content_mask, strict=True)
            if is_content
        )


def _extract_block_features(page: Page) -> np.ndarray:
    """Return a feature matrix with one row per block and columns in ``PRIOR_WEIGHTS`` order."""
    densest_subtree = _find_densest_subtree(page)
    rows = [
        (
            1.0,
            min(math.log1p(len(block.text)) / math.log1p(PARAGRAPH_CHARS), 1.0),
            block.link_share,
            block.text.rstrip("\"'”’»)").endswith((".", "!", "?", "。")),
            block.box.tag == "p",
            block.box.tag in HEADINGS,
            block.box.tag == "h1" or _matches_title(block, page),
            len(block.text) < NOTICE_CHARS
            and NOTICE_PATTERN.search(block.text.lower()) is not None,
            block.box in densest_subtree,
        )
        for block in page.blocks
    ]
    return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))


def _matches_title(block: Block, page: Page) -> bool:
    return block.box.tag in HEADINGS and page.title.startswith(block.text)


def _find_densest_subtree(page: Page) -> set[Element]:
    """Return the element whose children have the most non-link text, its same-named siblings and their descendants."""
    candidates = [
        block
        for block in page.blocks
        if block.region is not Region.BOILERPLATE and block.link_share < 1
    ]
    if not candidates:
        return set()
    headline_containers = {
        block.container for block in candidates if _matches_title(block, page)
    }
    scores = Counter()
    for block in candidates:
        container = block.container
        score = (
            len(block.text)
            * (1 - block.link_share)
            * (1 + REGION_LOG_ODDS[block.region])
        )
        scores[container] += score * (
            HEADLINE_BONUS if container in headline_containers else 1
        )
        scores[container.parent or container] += score / 2
    best = max(scores, key=scores.get)
    signature = attrgetter("parent", "tag", "naming")
    subtree = (
        {element for element in page.elements if signature(element) == signature(best)}
        if best.naming
        else {best}
    )
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _markup_log_odds(page: Page, features: np.ndarray) -> list[float]:
    best_region = max((block.region for block in page.blocks), default=Region.UNMARKED)
    columns = dict(zip(PRIOR_WEIGHTS, features.T, strict=True))

    def score_block(
        block: Block, next_block: Block, is_headline: float, in_densest_subtree: float
    ) -> float:
        if block.region is Region.BOILERPLATE:
            return BOILERPLATE_LOG_ODDS
        if block.region is best_region or (
            is_headline and next_block.region is best_region
        ):
            return REGION_LOG_ODDS[best_region] * (1 - block.link_share)
        return 0.0 if in_densest_subtree else OUTRANKED_LOG_ODDS

    next_blocks = page.blocks[1:] + page.blocks[-1:]
    return list(
        map(
            score_block,
            page.blocks,
            next_blocks,
            columns["is_headline"],
            columns["in_densest_part"],
        )
    )


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to its predecessors on the page and in its container, if their regions match."""
    containers = [block.container for block in blocks]
    last_idx_by_container: dict[Element, int] = {}
    for idx, container in enumerate(containers):
        for prev_idx in {idx - 1, last_idx_by_container.get(container, -1)} - {-1}:
            if blocks[prev_idx].region is blocks[idx].region:
                distance = 1 + _tree_distance(containers[prev_idx], container)
                yield prev_idx, idx, round(SMOOTHNESS / distance**2 / CAPACITY_UNIT)
        last_idx_by_container[container] = idx


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Minimise the mean cross-entropy with Newton's method, using L2 regularisation towards the prior."""
    weights = prior
    for _ in range(NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = (probabilities - labels) @ features / len(
            labels
        ) + PRIOR_STRENGTH * (weights - prior)
        hessian = (
            (features.T * probabilities * (1 - probabilities)) @ features / len(labels)
        )
        weights = weights - np.linalg.solve(
            hessian + PRIOR_STRENGTH * np.eye(len(prior)), gradient
        )
    return weights
