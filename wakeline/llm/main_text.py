"""Extract the main text of web pages with a gradient-boosted tree classifier over DOM nodes.

The model predicts the log-odds that each node contains main text. Independent predictions can be
inconsistent, such as keeping a paragraph inside a dropped comment section, so each page is decoded
jointly. Decoding maximizes the total log-odds subject to two constraints: every kept node has a kept
parent, and every kept element has a kept child.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.llm.arrays import concat_ranges, row_sums, find_run_offsets
from wakeline.llm.boosting import BoostedTrees
from wakeline.llm.dom import CUE_WORDS, FLAGS, DomForest
from wakeline.llm.tasks import (
    map_text_batches,
    sample_by_hash,
    share,
    split_batches,
    sanitize_text,
)
from wakeline.llm.words import text_bytes, translate
from wakeline.session import materialize, configure_session

IS_PUNCTUATION = bytes(byte in b".,;?!" for byte in range(256))
# Bitmasks for content, boilerplate and UI elements (a weaker boilerplate signal), and flags counted per subtree.
CONTENT_MASK = FLAGS["article"] | FLAGS["main"] | FLAGS["content_cue"]
BOILERPLATE_MASK = sum(
    FLAGS[name] for name in {"nav", "footer", "aside", *CUE_WORDS} - {"content_cue"}
)
UI_ELEMENT_MASK = FLAGS["header"] | FLAGS["form"] | FLAGS["control"] | FLAGS["hidden"]
COUNTED_MARKS = (
    "article",
    "main",
    "title",
    "heading",
    "paragraph",
    "item",
    "control",
    "content_cue",
)


def _text_densities(forest: DomForest, page_roots: np.ndarray) -> dict[str, np.ndarray]:
    """Compute text length and text, link and punctuation density for each subtree."""
    content, offsets = text_bytes(pa.array(forest.texts, pa.large_string()))
    chars, link_chars, runs = (
        forest.below(values)
        for values in (forest.chars, forest.link_chars, forest.chars > 0)
    )
    non_link_chars = chars - link_chars
    return {
        "chars": chars,
        "runs": runs,
        "link_share": link_chars / np.maximum(chars, 1),
        "page_share": non_link_chars / np.maximum(non_link_chars[page_roots], 1),
        "parent_share": non_link_chars / np.maximum(non_link_chars[forest.parents], 1),
        "chars_per_run": chars / np.maximum(runs, 1),
        "chars_per_node": chars / (forest.ends - np.arange(len(chars))),
        "punctuation": forest.below(
            row_sums(translate(content, IS_PUNCTUATION), offsets)
        )
        / np.maximum(chars, 1),
    }


def _sibling_features(
    forest: DomForest, densities: dict[str, np.ndarray]
) -> list[np.ndarray]:
    """Compute each node's sibling position, count of siblings with the same flags, and neighbour text statistics."""
    num_nodes = len(forest.parents)
    group_ids = np.where(
        forest.depths == 0, num_nodes + np.arange(num_nodes), forest.parents
    )
    order = np.argsort(group_ids, kind="stable")
    sizes = np.diff(find_run_offsets(group_ids[order]))
    num_before, prev_ids, next_ids = np.empty((3, num_nodes), np.int64)
    num_before[order], prev_ids[order], next_ids[order] = (
        concat_ranges(0, sizes),
        np.roll(order, 1),
        np.roll(order, -1),
    )
    num_siblings = np.bincount(group_ids)[group_ids]
    num_after = num_siblings - num_before - 1

    _, flag_group_ids = np.unique(
        group_ids << len(FLAGS) | forest.marks, return_inverse=True
    )
    num_similar = np.bincount(flag_group_ids)[flag_group_ids]
    num_paragraphs = np.bincount(group_ids, forest.marks & FLAGS["paragraph"] > 0)[
        group_ids
    ]
    features = [
        num_before,
        num_after,
        num_similar,
        num_similar / num_siblings,
        num_paragraphs / num_siblings,
    ]
    for exists, neighbour in ((num_before > 0, prev_ids), (num_after > 0, next_ids)):
        features += [
            np.where(exists, densities[name][neighbour], -1)
            for name in ("chars", "link_share")
        ]
    return features


def _landmark_features(
    forest: DomForest, page_roots: np.ndarray, element_ids: np.ndarray
) -> list[np.ndarray]:
    """Compute node positions relative to the page title and the element with the most non-link text in its children."""
    node_ids = np.arange(len(page_roots))
    title_counts = np.cumsum(forest.marks & FLAGS["title"] > 0)
    non_link_chars = np.bincount(
        forest.parents[element_ids], forest.chars - forest.link_chars, len(page_roots)
    )
    features = [
        title_counts - title_counts[page_roots],
        (node_ids - page_roots) / (forest.ends[page_roots] - page_roots),
    ]
    for scores in (
        non_link_chars,
        np.where(forest.marks & FLAGS["title"], node_ids, 0),
    ):
        landmark = np.lexsort([-scores, page_roots])[page_roots]
        on_path = (node_ids <= landmark) & (landmark < forest.ends)
        common_depth = forest.above(on_path) - 1
        features += [
            forest.depths[landmark] - common_depth,
            forest.depths - common_depth,
            node_ids > landmark,
        ]
    return features


def node_features(forest: DomForest) -> np.ndarray:
    """Build one feature row per node. A text node that is its parent's only child inherits the parent's features."""
    node_ids = np.arange(len(forest.parents))
    is_text = forest.chars > 0
    page_roots = np.repeat(forest.roots, forest.ends[forest.roots] - forest.roots)
    element_ids = np.where(
        is_text & (forest.ends[forest.parents] - forest.parents == 2),
        forest.parents,
        node_ids,
    )
    densities = _text_densities(forest, page_roots)
    parent = forest.parents
    grandparent = forest.parents[forest.parents]

    features = [forest.depths, *densities.values()]
    for ancestor in (parent, grandparent):
        features += [
            densities[name][ancestor]
            for name in ("link_share", "page_share", "chars_per_run", "runs")
        ]
    for mask in (*FLAGS.values(), BOILERPLATE_MASK):
        # Encode as 2 if the node has the flag, or 1 if only an ancestor has it.
        has_flag = forest.marks & mask > 0
        features.append(np.minimum(forest.above(has_flag), 1) + has_flag)
    # Exclude page-level wrappers, whose class names may mention a sidebar or header.
    is_boilerplate = (forest.marks & BOILERPLATE_MASK > 0) & (
        forest.below(forest.marks & FLAGS["title"] > 0) == 0
    )
    features.append(forest.above(is_boilerplate & (densities["page_share"] < 0.9)))
    # The nearest enclosing element with a semantic role is a stronger signal than more distant ones.
    closest = forest.nearest(
        forest.marks & (CONTENT_MASK | BOILERPLATE_MASK | UI_ELEMENT_MASK) > 0
    )
    in_content, in_other = (
        forest.marks[closest] & role_mask > 0
        for role_mask in (CONTENT_MASK, BOILERPLATE_MASK | UI_ELEMENT_MASK)
    )
    features += [in_content, in_content & ~in_other, in_other & ~in_content]
    features.append(forest.above(forest.marks & CONTENT_MASK > 0))
    features += [densities["page_share"][closest], densities["runs"][page_roots]]
    counts = {
        name: forest.below(forest.marks & FLAGS[name] > 0) for name in COUNTED_MARKS
    }
    features += [*counts.values(), counts["title"][parent]]
    features += [counts[name][page_roots] for name in ("article", "main", "title")]
    for name in ("article", "main"):
        is_outside = (counts[name] == 0) & (
            forest.above(forest.marks & FLAGS[name] > 0) == 0
        )
        features.append(is_outside & (counts[name][page_roots] > 0))
    siblings = _sibling_features(forest, densities)
    features += [
        *siblings,
        *(values[parent] for values in siblings[:4]),
        *_landmark_features(forest, page_roots, element_ids),
    ]
    return np.array([is_text, *features], np.float32).T[element_ids].copy()


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the mask of nodes to keep that maximizes total log-odds under the parent-child constraints."""
    parents = forest.parents.tolist()
    scores = log_odds.tolist()
    best_child = [None] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] is not None:
            scores[node] += min(scores[best_child[node]], 0)
        parent = parents[node]
        if parent != node:
            scores[parent] += max(scores[node], 0)
            if best_child[parent] is None or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    is_selected = np.array(scores) > 0
    is_selected[[child for child in best_child if child is not None]] = True
    return forest.above(~is_selected) == 0


def extract_pages(model: BoostedTrees, pages: list[str]) -> list[str]:
    """Extract the main text from each HTML page in a batch."""
    forest = DomForest(pages)
    selected_nodes = np.flatnonzero(
        decode(forest, model.log_odds(node_features(forest))) & (forest.chars > 0)
    )
    blocks = [forest.texts[node] for node in selected_nodes.tolist()]
    offsets = [
        *np.searchsorted(selected_nodes, forest.roots).tolist(),
        len(selected_nodes),
    ]
    return ["\n".join(blocks[start:end]) for start, end in zip(offsets, offsets[1:])]


def _labelled_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        forest, is_main = DomForest(batch["text"].to_pylist()), []
        for root, target_text in zip(forest.roots, batch["wanted"].to_pylist()):
            blocks = set(target_text.split("\n")) - {""}
            is_main += [
                text in blocks for text in forest.texts[root : forest.ends[root]]
            ]
        features = [row.tobytes() for row in node_features(forest)]
        yield pa.record_batch(
            {
                "features": features,
                "holds_main_text": forest.below(np.array(is_main)) > 0,
            }
        )


def train_extractor(examples: DataFrame, max_nodes: int = 100_000) -> BoostedTrees:
    """Train the model on a hash-based sample of at most `max_nodes` nodes from labelled pages.

    `examples` has an `html` column and a `text` column with one block per line. If it is empty, the
    resulting model extracts no text.
    """
    configure_session(examples.sparkSession)
    pages = examples.select(
        sanitize_text("html").alias("text"), sanitize_text().alias("wanted")
    )
    nodes = pages.mapInArrow(
        _labelled_nodes, "features binary, holds_main_text boolean"
    ).distinct()
    sample = sample_by_hash(materialize(nodes), max_nodes)
    num_features = node_features(DomForest([""])).shape[1]
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(-1, num_features)
    return BoostedTrees(features, sample["holds_main_text"].to_numpy().astype(float))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Replace `html` with a `text` column containing the article's blocks in document order, one per line.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Pages
    are parsed in full regardless of length, nesting depth or malformed markup. Null, empty and
    boilerplate-only pages produce an empty string. All rows are preserved, including duplicates, and
    empty input produces empty output. Other columns pass through, except that an existing `text` column
    is replaced.
    """
    shared_model = share(pages.sparkSession, model)
    input_df = pages.drop("text").withColumn("text", sanitize_text("html")).drop("html")

    def extract_batch(html: pa.Array) -> list[pa.Array]:
        return [
            pa.array(extract_pages(shared_model.value, html.to_pylist()), pa.string())
        ]

    return map_text_batches(input_df, extract_batch, "text string")
