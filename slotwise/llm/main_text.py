"""Main text extraction from web pages using a graphical model over each page's HTML tree.

Each node is classified as boilerplate, content, or a frame (an ancestor of the content subtree). Evidence propagates
through each subtree, so a one-word article paragraph is kept while a long reader comment is dropped. The model is
trained on a bounded sample, and inference runs map-side with no shuffle.
"""

import random
import re
from collections.abc import Sequence
from difflib import SequenceMatcher
from itertools import batched, chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.arrays import reduce_over_runs, iter_slices
from slotwise.llm.frames import null_to_empty
from slotwise.llm.html_specimens import specimen_page
from slotwise.llm.html_tree import Hint, Kind, Node, blocks, parse
from slotwise.llm.tree_model import Forest, TreeModel, group_nodes_by_depth

BOILERPLATE, CONTENT, FRAME = STATES = range(3)

_BOILERPLATE_PATTERN = re.compile(
    "©|cookie|newsletter|advertisement|sponsored|rights reserved|privacy policy"
)
_BOILERPLATE_LENGTH_LIMIT = 400
_TEXT_NODE_KINDS = (
    Kind.PARAGRAPH,
    Kind.HEADLINE,
    Kind.HEADING,
    Kind.ITEM,
    Kind.INLINE,
    Kind.LIST,
    Kind.TEXT,
)
# Bin edges for discretizing numeric metrics into categorical features.
_LINK_DENSITY_BINS = (0.01, 0.2, 0.5, 0.8, 0.97)
_PAGE_FRACTION_BINS = (1e-9, 0.05, 0.2, 0.5, 0.8, 0.999)
_RUN_LENGTH_BINS = (12, 30, 80, 200)
_FEATURE_GROUPS = 10
_VALUES_PER_GROUP = 128
_PAGES_PER_STEP = 32
_SLICE_BYTES = 2**19


class LabelledPage(NamedTuple):
    """A page's nodes and a mask of the text nodes that belong to its main text."""

    nodes: list[Node]
    is_main: list[bool]

    @classmethod
    def by_text(cls, html: str, main_text: str) -> "LabelledPage":
        """Label a page by aligning its text blocks with the lines of the ground-truth main text."""
        nodes = parse(html)
        text_nodes = [node for node in nodes if node.text]
        block_ids = sorted({text_node.block for text_node in text_nodes})
        lines = [" ".join(line.split()) for line in main_text.split("\n")]
        matches = SequenceMatcher(
            None, blocks(text_nodes), lines, autojunk=False
        ).get_matching_blocks()
        matched_ids = {
            block_id
            for start, _, size in matches
            for block_id in block_ids[start : start + size]
        }
        return cls(
            nodes, [bool(node.text) and node.block in matched_ids for node in nodes]
        )

    @classmethod
    def by_markup(cls, html: str) -> "LabelledPage | None":
        """Label a page from its ``<article>`` element. Return None unless exactly one lies outside boilerplate."""
        nodes = parse(html)
        trees = _TreeBatch([nodes])
        is_article = (trees.kind == Kind.ARTICLE) & ~trees.in_furniture
        if is_article.sum() != 1:
            return None
        return cls(
            nodes,
            (
                trees.inherited(is_article) & ~trees.in_furniture & trees.is_text
            ).tolist(),
        )


def fit_content_model(
    pages: DataFrame,
    label_column: str | None = None,
    max_pages: int = 256,
    max_page_bytes: int = 200_000,
    specimens: int = 768,
) -> TreeModel:
    """Train a model on the ``html`` column plus ``specimens`` labelled synthetic pages with common layouts.

    Samples at most ``max_pages`` pages of up to ``max_page_bytes`` each, based on a hash of their HTML.

    :param label_column: column with the ground-truth main text; rows where it is null are skipped. If omitted, pages
        are labelled from their ``<article>`` element, if they have one.
    """
    small_pages_df = pages.where(F.octet_length("html") <= max_page_bytes)
    valid_df = (
        small_pages_df.select("html", label_column).dropna()
        if label_column
        else small_pages_df.select("html")
    )
    # Filter on the sample key first; otherwise every task would send its own top max_pages rows.
    sample_key = (
        F.shiftrightunsigned(F.xxhash64("html"), 11) / 2.0**53 * valid_df.count()
    )
    sample = (
        valid_df.where(sample_key < max_pages)
        .distinct()
        .orderBy(sample_key, *valid_df.columns)
        .take(max_pages)
    )
    label_page = LabelledPage.by_text if label_column else LabelledPage.by_markup
    labelled_pages = [page for row in sample if (page := label_page(*row))]
    return fit_labelled(
        labelled_pages
        + [LabelledPage.by_text(*specimen_page(seed)) for seed in range(specimens)]
    )


def fit_labelled(pages: Sequence[LabelledPage]) -> TreeModel:
    """Train a model on in-memory labelled pages."""
    if not pages:
        raise ValueError("there is no labelled page to learn from")
    batches = []
    for batch in batched(random.Random(0).sample(pages, len(pages)), _PAGES_PER_STEP):
        trees = _TreeBatch([page.nodes for page in batch])
        batches.append(
            (
                trees.forest(),
                trees.states(np.concatenate([page.is_main for page in batch])),
            )
        )
    return TreeModel.fit(batches, (_FEATURE_GROUPS * _VALUES_PER_GROUP, 2, len(STATES)))


def extract_main_text(pages: Sequence[str], model: TreeModel) -> list[str]:
    """Return each page's text with a content probability above 0.5, one block per line."""
    parsed = [parse(html) for html in pages]
    trees = _TreeBatch(parsed)
    is_content = trees.is_text & (model.marginals(trees.forest())[0][:, CONTENT] > 0.5)
    return [
        "\n".join(blocks(compress(nodes, mask)))
        for nodes, mask in zip(parsed, np.split(is_content, trees.roots[1:]))
    ]


def main_text(html: str | Column, model: TreeModel) -> Column:
    """Extract the main text from a page of any size, decoding character references and collapsing whitespace.

    Returns an empty string if the page is null, empty or has no content. Malformed HTML is parsed on a best-effort
    basis. Rows are processed independently, so identical pages produce identical text.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        results = (
            extract_main_text(batch.to_pylist(), model)
            for batch in iter_slices(pages, _SLICE_BYTES)
        )
        return pa.array(chain.from_iterable(results), pa.string())

    return extract(null_to_empty(html))


def _is_boilerplate(text: str) -> bool:
    return (
        0 < len(text) < _BOILERPLATE_LENGTH_LIMIT
        and _BOILERPLATE_PATTERN.search(text.lower()) is not None
    )


class _TreeBatch:
    """Columnar node arrays for a batch of pages. Nodes are in document order, so each subtree is a contiguous range."""

    def __init__(self, pages: Sequence[Sequence[Node]]) -> None:
        node_counts = [len(nodes) for nodes in pages]
        *numeric_fields, _, texts = zip(*chain.from_iterable(pages))
        parent, depth, self.kind, self.hint, self.characters, self.link_characters = (
            np.array(numeric_fields, int)
        )
        self.roots = np.cumsum([0, *node_counts[:-1]])
        self.root = np.repeat(self.roots, node_counts)
        self.parent = np.where(parent < 0, -1, parent + self.root)
        self.levels = group_nodes_by_depth(depth)
        self.index = np.arange(len(parent))
        self.end = self.index + self.summed(np.ones_like(parent))
        self.is_text = self.kind == Kind.TEXT
        self.is_notice = np.fromiter(map(_is_boilerplate, texts), bool)

        subtree_chars = self.summed(self.characters)
        is_under_half_page = 2 * subtree_chars < subtree_chars[self.root]
        self.in_furniture = self._furniture(is_under_half_page)
        if (has_misleading_hint := self._misnamed(is_under_half_page)).any():
            self.hint[has_misleading_hint] = Hint.NONE
            self.in_furniture = self._furniture(is_under_half_page)

    def _furniture(self, is_under_half_page: np.ndarray) -> np.ndarray:
        """Flag boilerplate subtrees, except forms wrapping most of the page and article headers (for the headline)."""
        in_article = self.inherited(
            (self.kind == Kind.ARTICLE) | (self.hint == Hint.CONTENT)
        )
        is_header = (self.kind == Kind.HEADER) | (self.hint == Hint.HEADER)
        is_ambiguous = (self.kind == Kind.FORM) | (self.hint == Hint.MIXED)
        is_boilerplate = (self.kind == Kind.FURNITURE) | (self.hint >= Hint.COMMENT)
        return self.inherited(
            is_boilerplate
            | (is_ambiguous & is_under_half_page)
            | (is_header & ~in_article)
        )

    def _misnamed(self, is_under_half_page: np.ndarray) -> np.ndarray:
        """Flag article wrappers with a misleading hint, such as ``sidebar-right``, on pages with no other content."""
        is_main = self.kind == Kind.MAIN
        is_article = self.kind == Kind.ARTICLE
        has_content_hint = self.hint == Hint.CONTENT
        is_content = (
            self.is_text
            & self.inherited(is_main | is_article | has_content_hint)
            & ~self.in_furniture
        )
        has_headline = self.summed(self.kind == Kind.HEADLINE) > 0
        has_article = (
            self.summed(
                is_main
                | has_headline & (is_article | has_content_hint & ~is_under_half_page)
            )
            > 0
        )
        return (
            has_article
            & (self.hint > Hint.CONTENT)
            & ~reduce_over_runs(np.logical_or, is_content, self.roots)
        )

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        totals = values.astype(int)
        for nodes in reversed(self.levels):
            np.add.at(totals, self.parent[nodes], totals[nodes])
        return totals

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        flags = flags.copy()
        for nodes in self.levels:
            flags[nodes] |= flags[self.parent[nodes]]
        return flags

    def states(self, is_main: np.ndarray) -> np.ndarray:
        """Return each node's state. Content starts at the main text's lowest common container; ancestors are frames."""
        main_counts = self.summed(is_main)
        states = np.where(main_counts > 0, CONTENT, BOILERPLATE)
        has_all_content = (
            (main_counts > 0)
            & (main_counts == main_counts[self.root])
            & (self.parent >= 0)
            & ~np.isin(self.kind, _TEXT_NODE_KINDS)
        )
        states[self.parent[has_all_content]] = FRAME
        return states

    def forest(self) -> Forest:
        """Compute the features of every node and return the batch as a ``Forest``."""
        n_chars, n_link_chars, n_text_nodes = map(
            self.summed, (self.characters, self.link_characters, self.is_text)
        )
        prose_chars = (self.characters - self.link_characters) * ~self.in_furniture
        subtree_prose = self.summed(prose_chars)
        link_density = np.digitize(
            n_link_chars / np.maximum(n_chars, 1), _LINK_DENSITY_BINS
        )
        page_fraction = np.digitize(
            subtree_prose / np.maximum(subtree_prose[self.root], 1), _PAGE_FRACTION_BINS
        )
        mean_length = np.digitize(
            n_chars / np.maximum(n_text_nodes, 1), _RUN_LENGTH_BINS
        )

        # Assign each text node to its nearest ancestor that is not just a wrapper around a single block.
        is_text_kind = np.isin(self.kind, _TEXT_NODE_KINDS)
        container = self.index.copy()
        for nodes in self.levels:
            container[nodes] = np.where(
                is_text_kind[nodes] | (n_text_nodes[nodes] == 1),
                container[self.parent[nodes]],
                nodes,
            )
        relative_to_body = self._place(
            np.bincount(container, prose_chars, len(container))
        )
        is_headline = (self.kind == Kind.HEADLINE) & (subtree_prose > 0)
        relative_to_headline = self._place(
            np.bincount(container, is_headline, len(container)).astype(bool)
            * subtree_prose
        )

        role = np.where(self.is_text, 0, np.where(is_text_kind, 1, 2))
        has_notice = 2 * self.summed(self.is_notice) >= np.maximum(n_text_nodes, 1)
        # Encode the content markers enclosing each node, and those present anywhere on its page, as a bitmask.
        in_main = self.inherited((self.kind == Kind.MAIN) | (self.hint == Hint.CONTENT))
        node_markers = self.inherited(self.kind == Kind.ARTICLE) + 2 * in_main
        marker_bits = (
            4
            * reduce_over_runs(
                np.bitwise_or, node_markers * ~self.in_furniture, self.roots
            )
            + node_markers
        )

        positions = 6 * relative_to_body + relative_to_headline
        role_features = (
            self.hint,
            link_density,
            page_fraction,
            mean_length,
            has_notice,
            positions,
            self.in_furniture,
            marker_bits,
        )
        feature_groups = [
            self.kind,
            6 * self.kind + relative_to_body,
            *(3 * values + role for values in role_features),
        ]
        features = np.stack(feature_groups, axis=1) + _VALUES_PER_GROUP * np.arange(
            _FEATURE_GROUPS
        )
        return Forest(self.parent, self.is_text.astype(int), features, self.levels)

    def _place(self, scores: np.ndarray) -> np.ndarray:
        """Encode each node's relation to its page's top-scoring node: none, self, descendant, ancestor, before, after."""
        max_score = reduce_over_runs(np.maximum, scores, self.roots)
        top_node = reduce_over_runs(
            np.minimum,
            np.where(scores == max_score, self.index, len(scores)),
            self.roots,
        )
        is_descendant = (top_node < self.index) & (self.index < self.end[top_node])
        is_ancestor = (self.index < top_node) & (top_node < self.end)
        return np.select(
            [
                max_score == 0,
                self.index == top_node,
                is_descendant,
                is_ancestor,
                self.index < top_node,
            ],
            range(5),
            5,
        )
