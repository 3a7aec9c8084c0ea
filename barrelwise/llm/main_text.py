"""Extract the main text from HTML using a graphical model over each page's DOM tree.

Each node is classified as *frame* (enclosing the article), *content* (inside the article) or
*clutter* (containing no article text). Short paragraphs are kept because their parent is content,
and a long reader comment is dropped because its parent is clutter.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.llm import tree_model
from barrelwise.llm.batches import RaggedArray, iter_chunks
from barrelwise.llm.columns import with_derived_columns
from barrelwise.llm.dom import KINDS, Node, PageTree

STATES = FRAME, CONTENT, CLUTTER = range(3)

# A page whose highest content probability is well below this is treated as having no article.
_MIN_PROBABILITY = 0.1


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 1000, max_nodes: int = 2000
) -> np.ndarray:
    """Fit the weights for `extract_main_text` on pages with labelled `html`.

    Text is content if its nearest enclosing `data-label` attribute is `content`. Training uses a
    hash sample of at most `max_pages` pages, then drops those with more than `max_nodes` nodes.
    """

    @F.arrow_udf("array<long>")
    def flatten_nodes(html_batch: pa.Array) -> pa.Array:
        trees = (np.ravel(PageTree(html).nodes) for html in html_batch.to_pylist())
        return pa.array(trees, pa.list_(pa.int64()))

    trees = (
        hash_sample(labelled_pages.select("html"), max_pages)
        .select(F.explode(F.array(flatten_nodes("html"))).alias("nodes"))
        .where(F.size("nodes") <= max_nodes * len(Node._fields))
        .toArrow()
    )
    if not trees.num_rows:
        raise ValueError("there are no labelled pages to learn from")
    pages = _PageBatch(
        RaggedArray.from_arrow(trees["nodes"]).values.reshape(-1, len(Node._fields))
    )
    return tree_model.fit(pages.forest, pages.features(), pages.labels(), len(STATES))


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the main `text` of each full `html` page and the model's `confidence` in its predictions.

    A block is kept if it is at least half as likely to be content as the page's most probable block.
    Blocks are joined with spaces in page order, with character references decoded and whitespace
    collapsed. Scripts, styles, form controls and hidden elements are always excluded. Rows are
    processed independently, so other columns may contain nulls or duplicates. Null or empty HTML
    produces empty text with a confidence of 1.
    """

    @F.arrow_udf("text string, confidence double")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_extract(html_batch[chunk], weights) for chunk in iter_chunks(html_batch)]
        )

    return with_derived_columns(
        pages,
        extract("html"),
        lambda result: {name: result[name] for name in ("text", "confidence")},
    )


def hash_sample(pages: DataFrame, size: int) -> DataFrame:
    """Return the `size` pages with the smallest hashes. Prefiltering avoids most of the sorting."""
    fraction = min(1.0, (2 * size + 20) / max(1, pages.count()))
    sampling_hash = F.pmod(F.xxhash64("html"), F.lit(2**52))
    return (
        pages.where(sampling_hash < fraction * 2**52).orderBy(sampling_hash).limit(size)
    )


def _extract(html_batch: pa.Array, weights: np.ndarray) -> pa.Array:
    trees = [PageTree(html) for html in html_batch.to_pylist()]
    pages = _PageBatch(np.array([node for tree in trees for node in tree.nodes]))
    marginals = tree_model.state_marginals(pages.forest, pages.features(), weights)
    content_probs = RaggedArray.of_sizes(
        marginals[pages.is_a("text"), CONTENT], [len(t.texts) for t in trees]
    )
    texts, confidences = [], []
    for tree, probs in zip(trees, content_probs.lists()):
        is_content = probs > probs.max(initial=_MIN_PROBABILITY) / 2
        texts.append(" ".join(compress(tree.texts, is_content)))
        confidences.append(np.where(is_content, probs, 1 - probs).min(initial=1.0))
    return pa.record_batch({"text": texts, "confidence": confidences}).to_struct_array()


class _PageBatch:
    """DOM nodes of several pages, concatenated in columnar form."""

    def __init__(self, rows: np.ndarray):
        self.nodes = Node(*rows.T)
        is_root = self.nodes.parent < 0
        self.roots = np.flatnonzero(is_root)
        self.page = np.cumsum(is_root) - 1
        self.root = self.roots[self.page]
        parents = np.where(is_root, -1, self.root + self.nodes.parent)
        self.forest = tree_model.Forest(parents, self.nodes.depth)
        self.parent = np.maximum(parents, self.root)

    def is_a(self, *kinds: str) -> np.ndarray:
        return np.isin(self.nodes.kind, [list(KINDS).index(kind) for kind in kinds])

    def labels(self) -> np.ndarray:
        """Return each node's state. The frame ends at the deepest container of all labelled text."""
        n_labelled = self.forest.sum_below(
            self.is_a("text") & (self.nodes.is_labelled > 0)
        )
        has_all_content = (n_labelled == n_labelled[self.root]) & self.is_a(
            "page", "box", "table", "article", "main"
        )
        is_frame = self.forest.sum_below(has_all_content) > has_all_content
        is_clutter = (n_labelled == 0) & ~self.is_a("page")
        return np.select(
            [is_clutter, is_frame | (n_labelled == 0)], [CLUTTER, FRAME], CONTENT
        )

    def features(self) -> np.ndarray:
        subtree_sum = self.forest.sum_below
        nodes = self.nodes
        leaf_counts = subtree_sum(self.is_a("text"))
        # Forms and elements with class names such as "has-sidebar" can also wrap an entire page.
        has_title_and_body = (subtree_sum(self.is_a("headline")) > 0) & (
            leaf_counts > 2
        )
        is_wrapper = (
            self.is_a("page")
            | (subtree_sum(self.is_a("main")) > 0)
            | has_title_and_body
        )
        has_clutter_hint = (nodes.clutter_hint > 0) | self.is_a("form")
        is_likely_clutter = self.is_a("margin") | (has_clutter_hint & ~is_wrapper)
        is_candidate = ~self.forest.any_above(is_likely_clutter)
        return np.column_stack(
            [
                np.ones(len(leaf_counts)),
                *(nodes.kind == kind for kind in range(len(KINDS))),
                nodes.content_hint * ~is_likely_clutter,
                nodes.clutter_hint,
                is_likely_clutter,
                ~is_candidate,
                *self._landmark_features(is_candidate),
                *self._text_features(is_candidate, leaf_counts),
            ]
        )

    def _landmark_features(self, is_candidate: np.ndarray) -> list[np.ndarray]:
        """Encode each node's position relative to `<article>`, `<main>` and `<h1>` elements."""
        subtree_sum = self.forest.sum_below
        any_above = self.forest.any_above
        is_landmark = self.is_a("article", "main")
        is_article = self.is_a("article")
        in_article = any_above(is_article & is_candidate)
        contains_article = subtree_sum(is_article & is_candidate) > 0
        has_headline = (
            np.bincount(self.parent, self.is_a("headline"), len(is_candidate)) > 0
        )
        return [
            subtree_sum(is_landmark) > is_landmark,
            any_above(is_landmark),
            is_article & any_above(is_article)[self.parent],
            in_article & is_candidate,
            contains_article & ~in_article,
            contains_article[self.root] & ~contains_article & ~in_article,
            subtree_sum(self.is_a("headline")) > 0,
            any_above(has_headline),
        ]

    def _text_features(
        self, is_candidate: np.ndarray, leaf_counts: np.ndarray
    ) -> list[np.ndarray]:
        """Encode each node's text, link and prose lengths and its position relative to the densest node."""
        subtree_sum = self.forest.sum_below
        nodes = self.nodes
        non_link_chars = nodes.chars - nodes.link_chars
        chars = subtree_sum(nodes.chars)
        prose_chars = subtree_sum(non_link_chars * is_candidate)
        link_density = 1 - subtree_sum(non_link_chars) / np.maximum(chars, 1)
        sibling_group = np.unique(self.parent << 32 | nodes.look, return_inverse=True)[
            1
        ]
        is_repeated = (np.bincount(sibling_group)[sibling_group] > 1) & self.is_a(
            "box", "article"
        )
        is_densest = self._densest(non_link_chars * is_candidate, leaf_counts)
        in_densest = self.forest.any_above(is_densest)
        densest_cumsum = np.cumsum(is_densest)
        return [
            np.log1p(chars) / 5,
            chars == 0,
            link_density,
            (link_density > 0.5) & ~self.is_a("text", "paragraph"),
            self._share_of_page(subtree_sum(non_link_chars)),
            self._share_of_page(prose_chars),
            is_repeated
            * self._share_of_page(
                np.bincount(sibling_group, prose_chars)[sibling_group]
            ),
            is_repeated & (leaf_counts > 1),
            is_densest,
            in_densest & is_candidate,
            (subtree_sum(is_densest) > 0) & ~is_densest,
            (densest_cumsum > (densest_cumsum - is_densest)[self.root]) & ~in_densest,
        ]

    def _share_of_page(self, counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(counts[self.root], 1)

    def _densest(self, prose_chars: np.ndarray, leaf_counts: np.ndarray) -> np.ndarray:
        """Flag the element of each page with the most prose in its direct child paragraphs.

        Any element containing a single text run counts as a paragraph.
        """
        is_paragraph = self.is_a("paragraph") | (leaf_counts == 1)
        container = np.arange(len(prose_chars))
        for level in self.forest.levels[1:]:
            container[level] = np.where(
                is_paragraph[level], container[self.parent[level]], level
            )
        totals = np.bincount(container, prose_chars, len(prose_chars))
        return (totals > 0) & (
            totals == np.maximum.reduceat(totals, self.roots)[self.page]
        )
