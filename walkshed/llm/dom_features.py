"""DOM node features for the tree models: subtree statistics, traits, position and siblings."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from walkshed.llm import arrays
from walkshed.llm.dom import TRAIT_FLAGS, Forest

# Phrases commonly found in notices, footers and comment controls.
_BOILERPLATE_PATTERN = (
    r"©|\b(copyright|all rights reserved|cookie|privacy|subscribe|newsletter|sign up|log in|"
    r"advertisement|sponsored|comment|repl(y|ies)|share|read more|related|posted by|says:|wrote:)"
)
_INHERITED_TRAITS = (
    ("article",),
    ("main", "named_content"),
    ("nav", "aside", "footer"),
    ("header", "named_header"),
    ("form",),
    ("title",),
    ("heading",),
    ("paragraph",),
    ("list",),
    ("table",),
    ("quote",),
    ("named_menu", "named_footer", "named_sidebar", "named_links"),
    ("named_advert", "named_notice", "named_comment"),
    ("id_is_phrase",),
)


class Tree:
    """Array representation of a forest's structure, with subtree and ancestor aggregations."""

    def __init__(self, forest: Forest) -> None:
        self.parents = np.array(forest.parents)
        self.ends = np.array(forest.ends)
        self.nodes = np.arange(len(self.parents))
        self.roots = np.flatnonzero(self.parents < 0)
        self.pages = np.cumsum(self.parents < 0) - 1
        self.above = np.where(self.parents < 0, self.nodes, self.parents)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = arrays.offsets_of(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def along(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including itself, for which ``mask`` is true."""
        end_counts = np.bincount(self.ends[mask], minlength=len(mask) + 1)
        return np.cumsum(mask - end_counts[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each page."""
        prefix_sums = arrays.offsets_of(values)
        return prefix_sums[:-1] - prefix_sums[self.roots][self.pages]

    def of_page(self, values: np.ndarray) -> np.ndarray:
        """Return the value at each node's page root."""
        return values[self.roots][self.pages]

    def best(self, values: np.ndarray) -> np.ndarray:
        """Return a mask selecting each page's argmax node, taking the last one on ties."""
        argmax_nodes = (
            np.maximum.reduceat(values.astype(int) << 32 | self.nodes, self.roots)
            % 2**32
        )
        return self.nodes == argmax_nodes[self.pages]


def node_features(forest: Forest, tree: Tree) -> np.ndarray:
    """Build the feature matrix, with shape ``(n_features, n_nodes)``."""
    traits = np.array(forest.traits)
    texts = pa.array(forest.texts, pa.string())

    def has_trait(*names: str) -> np.ndarray:
        return traits & sum(TRAIT_FLAGS[name] for name in names) > 0

    node_chars = pc.utf8_length(texts).to_numpy()
    node_prose_chars = node_chars - np.array(forest.link_lengths)
    n_chars = tree.below(node_chars)
    n_prose_chars = tree.below(node_prose_chars)
    n_runs = tree.below(has_trait("text"))
    page_prose_chars = tree.of_page(n_prose_chars) + 1
    subtree_size = tree.ends - tree.nodes
    ends_sentence = np.array(
        [text.endswith((".", "!", "?", "。")) for text in forest.texts]
    )
    has_boilerplate_phrase = pc.match_substring_regex(
        texts, _BOILERPLATE_PATTERN, ignore_case=True
    ).to_numpy(False)
    density_features = [
        n_chars,
        subtree_size,
        n_chars / subtree_size,
        n_prose_chars / (n_chars + 1),
        n_prose_chars / (n_runs + 0.1),
        n_prose_chars / page_prose_chars,
        tree.below(ends_sentence) / (n_runs + 0.1),
        tree.below(has_boilerplate_phrase) / (n_runs + 0.1),
        tree.below(has_boilerplate_phrase) / (n_chars + 1),
        tree.below(node_prose_chars < node_chars / 2) / (n_runs + 0.1),
        tree.below(np.array(forest.controls)) / (n_runs + 1),
    ]

    # The content root is the element whose direct paragraphs contain the most non-link text, with
    # text inside boilerplate elements down-weighted.
    is_boilerplate = has_trait("nav", "aside", "footer", "form")
    is_boilerplate |= has_trait("named_comment", "named_advert", "named_notice")
    is_boilerplate |= has_trait("named_sidebar", "named_footer") & ~has_trait(
        "named_content"
    )
    is_boilerplate &= (tree.below(has_trait("title", "main")) == 0) & ~(
        has_trait("section") & has_trait("id_is_phrase")
    )
    is_boilerplate &= (n_chars < tree.of_page(n_chars)) | has_trait(
        "named_comment", "nav", "aside", "footer"
    )
    weights = np.where(
        tree.along(is_boilerplate) > 0, node_prose_chars // 20, node_prose_chars
    )
    containers = np.where(n_runs == 1, tree.above, tree.nodes)
    while (containers != containers[containers]).any():
        containers = containers[containers]
    is_content_root = tree.best(np.bincount(containers, weights, len(node_chars)))
    position_features = [
        np.array(forest.depths),
        tree.before(node_prose_chars) / page_prose_chars,
        tree.below(weights) / (tree.of_page(tree.below(weights)) + 1),
        tree.along(is_boilerplate),
        tree.below(weights) / (n_prose_chars + 1),
        *(tree.along(has_trait(*names)) for names in _INHERITED_TRAITS),
    ]
    for landmark in (
        is_content_root,
        has_trait("title"),
        has_trait("article") & (tree.along(is_boilerplate) == 0),
        has_trait("main"),
    ):
        n_landmarks = tree.below(landmark)
        position_features += [
            n_landmarks,
            n_landmarks[tree.above],
            tree.of_page(n_landmarks),
            tree.before(landmark),
        ]
    in_content = tree.along(is_content_root)
    position_features += [
        in_content,
        tree.of_page(tree.below(in_content * has_trait("title"))),
        tree.of_page(tree.below(in_content * node_prose_chars)) / page_prose_chars,
    ]

    start_tags = pa.array(forest.openings, pa.string()).dictionary_encode()
    # Group siblings whose start tags differ only by a serial number.
    normalized_tags = [
        re.sub(r"\d\d+", "", start_tag)
        for start_tag in start_tags.dictionary.to_pylist()
    ]
    tag_ids = (
        pa.array(normalized_tags, pa.string())
        .dictionary_encode()
        .indices.take(start_tags.indices)
    )
    _, sibling_groups, group_sizes = np.unique(
        tree.above << 32 | tag_ids.to_numpy(), return_inverse=True, return_counts=True
    )
    n_paragraphs = np.bincount(tree.above, has_trait("paragraph"), len(node_chars))
    sibling_features = [
        np.bincount(tree.above)[tree.above],
        group_sizes[sibling_groups],
        tree.along(np.isin(sibling_groups, sibling_groups[is_content_root])),
        tree.along(
            np.isin(sibling_groups, sibling_groups[tree.above[has_trait("title")]])
        ),
        n_paragraphs,
        n_paragraphs[tree.above],
        n_chars / (n_chars[tree.above] + 1),
        tree.ends == tree.ends[tree.above],
    ]
    return np.array(
        [
            *density_features,
            *map(has_trait, TRAIT_FLAGS),
            *position_features,
            *sibling_features,
        ],
        np.float32,
    )
