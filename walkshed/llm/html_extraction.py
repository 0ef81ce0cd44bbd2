"""Main text extraction from web pages using gradient-boosted trees over DOM nodes.

The model predicts the probability that a node contains main text, given that its parent does.
Decoding multiplies these along the path from the root, so a node is kept only if its ancestors are.
A paragraph in a comment section is therefore dropped with the section, even if it looks like prose,
while an advert can still be removed from within an article.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walkshed.llm.arrays import logistic
from walkshed.llm.boosting import BoostedTrees, fit_boosted_trees
from walkshed.llm.corpus import Columns, annotate, ensure_min_partitions
from walkshed.llm.dom import Forest
from walkshed.llm.dom_features import Tree, node_features
from walkshed.llm.page_layouts import MAIN_TEXT_ATTRIBUTE, generate_training_pages


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add a ``text`` column with the main text blocks of each page's ``html``, joined by blank lines.

    Character references are decoded, and whitespace within a block, including line breaks, collapses
    to one space. Null HTML and pages without an article produce an empty string. Malformed, deeply
    nested and long pages are parsed in full. Each row is processed independently, using only its
    HTML. The default model is trained on ``page_layouts.generate_training_pages``. Nodes with a
    probability of exactly 0.5 are excluded. Empty input produces empty output, and an existing
    ``text`` column is overwritten.
    """
    extract = partial(main_texts, model=model or default_extractor())
    return annotate(ensure_min_partitions(pages), extract, "text string", ["html"])


def train_extractor(labelled_pages: Sequence[str]) -> BoostedTrees:
    """Train boosted trees on sample pages whose main blocks have the ``data-main-text`` attribute.

    Inline elements named like an advert, a notice or a comment must be labelled explicitly.
    """
    forest = Forest(list(labelled_pages))
    tree = Tree(forest)
    is_labelled = np.array(
        [MAIN_TEXT_ATTRIBUTE in start_tag for start_tag in forest.openings]
    )
    forest.openings = [
        start_tag.replace(f" {MAIN_TEXT_ATTRIBUTE}", "")
        for start_tag in forest.openings
    ]
    is_main = is_labelled[tree.above] & np.array([bool(text) for text in forest.texts])
    contains_main = tree.below(is_main) > 0
    train_mask = contains_main[tree.above] | (tree.parents < 0)
    return fit_boosted_trees(
        node_features(forest, tree)[:, train_mask], contains_main[train_mask]
    )


@cache
def default_extractor() -> BoostedTrees:
    """Return the default model for unseen sites. Training takes a few seconds, once per process."""
    return train_extractor(generate_training_pages())


def main_texts(pages: pa.Array, model: BoostedTrees) -> Columns:
    """Extract the main text of each page in a batch."""
    raw_html = pages.cast(pa.binary()).fill_null(b"").to_pylist()
    forest = Forest([page.decode(errors="replace") for page in raw_html])
    tree = Tree(forest)
    conditional_probs = logistic(model.log_odds(node_features(forest, tree)))
    main_mask = (path_probabilities(tree.parents, conditional_probs) > 0.5).tolist()
    blocks: list[dict[int, list[str]]] = [{} for _ in raw_html]
    for page, line, text, is_main in zip(
        tree.pages.tolist(), forest.lines, forest.texts, main_mask
    ):
        if is_main and text:
            blocks[page].setdefault(line, []).append(text)
    return [["\n\n".join(map(_join_text_runs, page.values())) for page in blocks]]


def _join_text_runs(runs: list[str]) -> str:
    return runs[0].strip() if len(runs) == 1 else " ".join("".join(runs).split())


def path_probabilities(
    parents: np.ndarray, conditional_probs: np.ndarray
) -> np.ndarray:
    """Multiply the probabilities along the path from each node to its root. Roots have parent -1."""
    products = np.append(conditional_probs, 1.0)
    ancestors = np.append(parents, -1)
    while (ancestors >= 0).any():
        products = products * products[ancestors]
        ancestors = ancestors[ancestors]
    return products[:-1]
