"""Compute DOM node features for a batch of pages. Features depend on structure and text lengths, not on language."""

from collections.abc import Sequence

import numpy as np

from forumlake.llm.extraction.dom import CUES, BOILERPLATE_MASK, TEXT, Node

_TAG_GROUPS = (
    "h1",
    "h2 h3 h4 h5 h6",
    "p",
    "li dd dt",
    "ul ol dl",
    "table tbody tr td th",
    "blockquote pre figcaption",
)
_GROUP_BY_TAG = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_TITLE, _SUBTITLE = 0, 1
# Weight of text that is marked up as boilerplate, used when locating a page's headline and body.
_BOILERPLATE_WEIGHT = 0.01


def node_features(pages: Sequence[list[Node]]) -> np.ndarray:
    """Return a feature matrix with one row per node of each page, in input order."""
    forest = _Forest(pages)
    parent, element = forest.parent, forest.holder
    is_boilerplate = forest.cues & BOILERPLATE_MASK > 0
    boilerplate_depth = forest.along_path(is_boilerplate)
    weighted_chars = forest.prose * _BOILERPLATE_WEIGHT**boilerplate_depth
    # Score each element by the non-link text directly in it or in its children.
    content_score = forest.among_children(weighted_chars)
    content_score = 0.9 * content_score + forest.among_children(content_score)
    body = forest.highest_in_page(content_score)
    heading_weight = np.select(
        [forest.tag_group == _TITLE, forest.tag_group == _SUBTITLE], [1000.0, 1.0]
    )
    in_masthead = forest.along_path(forest.cues & CUES["masthead"] > 0) > 0
    headline = forest.highest_in_page(
        heading_weight * weighted_chars * np.where(in_masthead, 0.1, 1)
    )

    columns = [forest.is_text, forest.depth, boilerplate_depth, is_boilerplate[element]]
    columns += [forest.tag_group == group for group in range(len(_TAG_GROUPS))]
    columns += _attribute_features(forest, is_boilerplate, headline)
    density = _density_features(forest)
    ancestors = (parent[element], parent[parent[element]])
    columns += [
        feature[node] for node in (forest.number, *ancestors) for feature in density
    ]
    columns += _sibling_features(forest)
    columns += [
        content_score[node] / (content_score[body] + 1e-9)
        for node in (element, *ancestors)
    ]
    for reference_node in (
        body,
        parent[body],
        parent[parent[headline]],
        parent[parent[parent[headline]]],
    ):
        columns += _position_features(forest, reference_node)
    columns += [
        np.sign(forest.number + forest.size - 1 - headline),
        forest.holds(body, headline),
    ]
    return np.column_stack(columns).astype(np.float32)


class _Forest:
    """The nodes of several pages as columnar arrays. A text node is described by `holder`, its enclosing element."""

    def __init__(self, pages: Sequence[list[Node]]):
        nodes = [node for page in pages for node in page]
        lengths = np.array([len(page) for page in pages])
        self.number = np.arange(len(nodes))
        self.root = np.repeat(np.cumsum(lengths) - lengths, lengths)
        rows = [
            (n.parent, n.size, n.cues, len(n.text), n.link_chars, n.controls)
            for n in nodes
        ]
        parent, self.size, self.cues, self.chars, link_chars, self.controls = np.array(
            rows
        ).T
        self.parent = parent + self.root
        self.prose = self.chars - link_chars
        self.is_text = np.array([node.tag == TEXT for node in nodes])
        self.holder = np.where(self.is_text, self.parent, self.number)
        self.tag_group = np.array([_GROUP_BY_TAG.get(node.tag, -1) for node in nodes])[
            self.holder
        ]
        self.depth = self.along_path(np.ones(len(nodes)))

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.number + self.size] - prefix_sums[self.number]

    def along_path(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        subtree_end_sums = np.bincount(self.number + self.size, values, len(values) + 1)
        return np.cumsum(values - subtree_end_sums[:-1])

    def among_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parent, values * (self.number != self.root), len(values)
        )

    def highest_in_page(self, values: np.ndarray) -> np.ndarray:
        return np.lexsort((-values, self.root))[self.root]

    def nearest(self, is_match: np.ndarray) -> np.ndarray:
        """Return each node's closest matching ancestor, including the node itself, or its root if none matches."""
        ancestor = np.where(is_match, self.number, self.parent)
        while (ancestor[ancestor] != ancestor).any():
            ancestor = ancestor[ancestor]
        return ancestor

    def holds(self, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        return (outer <= inner) & (inner < outer + self.size[outer])


def _attribute_features(
    forest: _Forest, is_boilerplate: np.ndarray, headline: np.ndarray
) -> list[np.ndarray]:
    """Compute features for ancestor and descendant cues, and whether enclosing boilerplate is just a page wrapper."""
    is_content = forest.cues & (CUES["article"] | CUES["content"]) > 0
    nearest_boilerplate = forest.nearest(is_boilerplate)
    non_link_chars = forest.in_subtree(forest.prose)
    article_counts = forest.in_subtree(forest.cues & CUES["article"] > 0)
    return [
        *(forest.along_path(forest.cues & bit > 0) for bit in CUES.values()),
        forest.along_path(is_boilerplate & ~forest.holds(forest.number, headline)),
        forest.depth[forest.nearest(is_content)] - forest.depth[nearest_boilerplate],
        non_link_chars[nearest_boilerplate] / (1 + non_link_chars[forest.root]),
        forest.holds(nearest_boilerplate, headline),
        article_counts,
        article_counts[forest.root],
        forest.in_subtree(is_content)[forest.root] > 0,
        forest.in_subtree(is_boilerplate)[forest.root] > 0,
    ]


def _density_features(forest: _Forest) -> list[np.ndarray]:
    chars, non_link_chars, text_node_counts = map(
        forest.in_subtree, (forest.chars, forest.prose, forest.is_text)
    )
    return [
        chars,
        text_node_counts,
        non_link_chars / forest.size,
        1 - non_link_chars / np.maximum(chars, 1),
        non_link_chars / (1 + non_link_chars[forest.root]),
        forest.in_subtree(forest.controls) / np.maximum(text_node_counts, 1),
    ]


def _sibling_features(forest: _Forest) -> list[np.ndarray]:
    """Compute features that detect similarly structured siblings, typical of comments, teasers and menu entries."""
    parent = forest.parent
    chars = forest.in_subtree(forest.chars)
    sibling_counts = np.maximum(forest.among_children(np.ones(len(parent)))[parent], 1)
    _, group, group_sizes = np.unique(
        parent * len(parent) + forest.size, return_inverse=True, return_counts=True
    )
    position = (forest.number - parent) / forest.size[parent]
    features = (
        sibling_counts,
        group_sizes[group],
        chars * sibling_counts / (1 + chars[parent]),
        position,
    )
    return [
        feature[node]
        for node in (forest.holder, parent[forest.holder])
        for feature in features
    ]


def _position_features(forest: _Forest, reference_node: np.ndarray) -> list[np.ndarray]:
    is_inside = forest.holds(reference_node, forest.number)
    return [
        np.where(
            is_inside, forest.depth[forest.holder] - forest.depth[reference_node], -1
        ),
        np.where(is_inside, 0, np.sign(forest.number - reference_node)),
        forest.holds(forest.number, reference_node),
    ]
