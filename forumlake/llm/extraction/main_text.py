"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

The model predicts the log odds that each node contains main text. These independent predictions can conflict, as when
a long paragraph is accepted inside a rejected comment box. Each page is therefore decoded jointly, selecting the most
likely set of nodes that includes the parent of every selected node and at least one child of every selected element.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from forumlake.llm.extraction.dom import CUES, BOILERPLATE_MASK, Node, parse
from forumlake.llm.extraction.features import node_features
from forumlake.llm.extraction.layouts import composed_page
from forumlake.llm.extraction.trees import BoostedTrees, export_trees
from forumlake.llm.text import text_or_empty

SYNTHETIC_PAGES = 900
MAX_PAGES = 150
BLOCK_SEPARATOR = "\n\n"

_NODES_PER_BATCH = 1 << 14
_GENERATION_TASKS = 5

# A page's DOM nodes, with a label for each that is true for main-text nodes.
Example = tuple[list[Node], list[bool]]


def fit_extractor(
    pages: DataFrame,
    max_pages: int = MAX_PAGES,
    n_synthetic: int = SYNTHETIC_PAGES,
    n_trees: int = 16,
    depth: int = 7,
) -> BoostedTrees:
    """Train the extractor on synthetic pages and up to `max_pages` rows of `pages`, sampled by a hash of `html`.

    Labels come from `main_text` if that column exists and is not null. Otherwise they are inferred from the markup,
    provided it has a single <article> with a headline. Such pages are augmented with a copy stripped of every markup
    cue except "hidden", so the model generalises to the rest of the crawl. Pages that cannot be labelled are skipped.
    """
    spark = pages.sparkSession
    main_text = col("main_text") if "main_text" in pages.columns else lit(None)
    candidates = pages.select(
        text_or_empty("html").alias("html"), main_text.cast("string").alias("main_text")
    )
    sample_key = pmod(xxhash64("html"), lit(max(1, pages.count())))
    sample = (
        candidates.filter(sample_key < max_pages)
        .orderBy(sample_key, "html", "main_text")
        .limit(max_pages)
    )

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(zip(*map(composed_page, batch["id"].to_pylist()))),
                ["html", "main_text"],
            )

    synthetic = spark.range(n_synthetic, numPartitions=_GENERATION_TASKS).mapInArrow(
        generate_pages, sample.schema
    )
    nodes = synthetic.union(sample).mapInArrow(
        _labelled_nodes, "features array<float>, label double"
    )
    training = nodes.withColumn("features", array_to_vector(nodes.features)).cache()
    try:
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, stepSize=0.4, minInstancesPerNode=8, seed=0
        )
        return export_trees(spark, classifier.fit(training))
    finally:
        training.unpersist()


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return page_id, url and the main `text` extracted from each row's `html`, with a blank line between blocks.

    Character references are decoded, and whitespace within a block is collapsed to one space. Pages that are null,
    empty or have no main text yield an empty string. Malformed markup is parsed on a best-effort basis, with no limit
    on length or depth. Duplicate rows are preserved.
    """

    @arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        parsed = (parse(html.as_py()) for html in htmls)
        return pa.array(
            chain.from_iterable(
                _predict_main_texts(batch, model) for batch in _batch_pages(parsed)
            ),
            pa.string(),
        )

    return pages.select(
        "page_id", "url", extract_text(text_or_empty("html")).alias("text")
    )


def decode(nodes: Sequence[Node], log_odds: Sequence[float]) -> list[bool]:
    """Return a mask of the nodes that maximise the total log odds.

    Selecting a node requires selecting its parent, and selecting an element requires selecting at least one child.
    """
    scores = list(log_odds)
    best_child = [None] * len(nodes)
    for index in reversed(range(len(nodes))):
        # Positive child scores are already included. If there were none, the element must still keep its best child.
        if not nodes[index].text:
            scores[index] += (
                -np.inf
                if best_child[index] is None
                else min(0, scores[best_child[index]])
            )
        parent = nodes[index].parent
        if index:
            scores[parent] += max(0, scores[index])
            if (
                best_child[parent] is None
                or scores[index] >= scores[best_child[parent]]
            ):
                best_child[parent] = index
    selected = [scores[0] > 0]
    for index, node in enumerate(nodes[1:], 1):
        selected.append(
            selected[node.parent]
            and (scores[index] > 0 or best_child[node.parent] == index)
        )
    return selected


def _batch_pages(pages: Iterator[list[Node]]) -> Iterator[list[list[Node]]]:
    batch, n_nodes = [], 0
    for page in pages:
        batch.append(page)
        n_nodes += len(page)
        if n_nodes >= _NODES_PER_BATCH:
            yield batch
            batch, n_nodes = [], 0
    if batch:
        yield batch


def _predict_main_texts(pages: list[list[Node]], model: BoostedTrees) -> Iterator[str]:
    log_odds = np.split(
        model.log_odds(node_features(pages)), np.cumsum([len(page) for page in pages])
    )
    for nodes, page_log_odds in zip(pages, log_odds):
        mask = decode(nodes, page_log_odds.tolist())
        yield BLOCK_SEPARATOR.join(
            node.text
            for node, is_selected in zip(nodes, mask)
            if is_selected and node.text
        )


def _labelled_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = [
            example for page in batch.to_pylist() for example in _build_examples(**page)
        ]
        if examples:
            features = node_features([nodes for nodes, _ in examples])
            rows = pa.FixedSizeListArray.from_arrays(
                features.ravel(), features.shape[1]
            ).cast(pa.list_(pa.float32()))
            yield pa.record_batch(
                {
                    "features": rows,
                    "label": np.concatenate(
                        [_subtree_contains_main(*e) for e in examples]
                    ),
                }
            )


def _build_examples(html: str, main_text: str | None) -> list[Example]:
    nodes = parse(html)
    if main_text is not None:
        blocks = set(main_text.split(BLOCK_SEPARATOR)) - {""}
        return (
            [(nodes, [node.text in blocks for node in nodes])]
            if blocks & {node.text for node in nodes}
            else []
        )
    article_indices = [
        index for index, node in enumerate(nodes) if node.tag == "article"
    ]
    if len(article_indices) != 1:
        return []
    in_article = [False] * len(nodes)
    for index, node in enumerate(nodes):
        in_article[index] = (
            index == article_indices[0] or in_article[node.parent]
        ) and not node.cues & BOILERPLATE_MASK
    if not any(
        node.tag == "h1" for node, is_inside in zip(nodes, in_article) if is_inside
    ):
        return []
    is_main = [
        is_inside and bool(node.text) for node, is_inside in zip(nodes, in_article)
    ]
    return [
        (nodes, is_main),
        ([replace(node, cues=node.cues & CUES["hidden"]) for node in nodes], is_main),
    ]


def _subtree_contains_main(nodes: list[Node], is_main: list[bool]) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(is_main)])
    subtree_ends = np.arange(len(nodes)) + [node.size for node in nodes]
    return (prefix_sums[subtree_ends] > prefix_sums[:-1]).astype(float)
