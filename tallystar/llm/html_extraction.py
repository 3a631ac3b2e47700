"""Extract the main text of a web page using shallow text block features (Kohlschütter et al., 2010).

A decision tree classifies each block by its word count and link density, those of its neighbors, and the
surrounding markup. It keeps the article and removes boilerplate such as menus, ads, notices and comments.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from tallystar.llm.columns import apply_in_slices, sanitize_text
from tallystar.llm.decision_tree import SplitNode, classify, fit_tree
from tallystar.llm.html_blocks import extract_text_blocks
from tallystar.llm.html_features import FEATURES, compute_block_features
from tallystar.llm.html_layouts import generate_labelled_pages

MAX_DEPTH, MIN_LEAF = 14, 5


@dataclass(frozen=True)
class ContentExtractor:
    """Classifies a page's text blocks as content or boilerplate using a decision tree."""

    tree: SplitNode | bool

    @classmethod
    def for_common_layouts(cls) -> ContentExtractor:
        """Train on the labelled layouts bundled with the library."""
        return cls._from_pages(generate_labelled_pages())

    @classmethod
    def train(cls, training_df: DataFrame, max_pages: int = 1_000) -> ContentExtractor:
        """Train on at most `max_pages` rows, each with a page's `html` and its main `text` (one block per line)."""
        pages = training_df.select(
            sanitize_text("html").alias("html"), sanitize_text("text").alias("text")
        )
        return cls._from_pages(
            pages.orderBy(xxhash64("html", "text")).limit(max_pages).collect()
        )

    @classmethod
    def _from_pages(cls, pages: Iterable[tuple[str, str]]) -> ContentExtractor:
        features, labels = [], []
        for html, main_text in pages:
            blocks, content_lines = extract_text_blocks(html), set(
                main_text.split("\n")
            )
            features += compute_block_features(blocks)
            labels += [block.text in content_lines for block in blocks]
        return cls(
            fit_tree(
                _to_feature_matrix(features),
                np.array(labels, bool),
                MAX_DEPTH,
                MIN_LEAF,
            )
        )

    def main_text(self, html: Column | str) -> Column:
        """Return all content blocks of a page in order, one per line; empty if the page is null or has none.

        Character references are decoded and whitespace is collapsed to single spaces. A single `<br>` counts as
        whitespace, and two in a row end a block. Pages are processed independently, so ids, duplicate rows and
        other columns do not affect the result. Empty input produces empty output.
        """
        return apply_in_slices(self._extract, sanitize_text(html), "string")

    def _extract(self, html_batch: pa.Array) -> pa.Array:
        pages = [extract_text_blocks(html) for html in html_batch.to_pylist()]
        features = _to_feature_matrix(
            [row for blocks in pages for row in compute_block_features(blocks)]
        )
        is_content = iter(classify(self.tree, features).tolist())
        texts = [
            "\n".join([block.text for block in blocks if next(is_content)])
            for blocks in pages
        ]
        return pa.array(texts, pa.string())


def _to_feature_matrix(rows: list[tuple[float, ...]]) -> np.ndarray:
    return np.array(rows, float).reshape(-1, len(FEATURES))
