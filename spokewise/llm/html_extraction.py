"""Extract the main text of web pages with a graphical model over their DOM trees.

Every node has a hidden label: whether it contains any main text. Parent-child potentials couple the labels,
so long paragraphs in a menu or comment section are dropped as boilerplate, while short lines in an article
are kept. Sum-product message passing computes each text block's probability of being content. The
potentials are learned from pages labelled with their main text.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from spokewise.llm.corpus import hash_sample, null_to_empty
from spokewise.llm.dom import Page, parse
from spokewise.llm.node_features import (
    FEATURE_BUCKETS,
    FEATURES_PER_NODE,
    extract_node_features,
)
from spokewise.llm.tasks import map_rows, split_batch_by_bytes
from spokewise.llm.tree_model import Forest, edge_marginals, fit_weights

_PAGES_PER_BATCH = 16
# Approximate bytes of HTML per inference batch within a task.
_BYTES_PER_BATCH = 2**20
_EXAMPLE_SCHEMA = (
    "parents array<int>, depths array<int>, features array<short>, labels array<byte>"
)


@dataclass(frozen=True, eq=False)
class ContentModel:
    """Log potentials indexed by feature, parent label and node label."""

    weights: np.ndarray

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        nonzero_features = np.flatnonzero(self.weights.any(axis=(1, 2)))
        return json.dumps(
            dict(
                zip(nonzero_features.tolist(), self.weights[nonzero_features].tolist())
            )
        )

    @classmethod
    def from_json(cls, text: str) -> ContentModel:
        """Deserialize a model written by ``to_json``."""
        weights = np.zeros((FEATURE_BUCKETS, 2, 2))
        for feature, potentials in json.loads(text).items():
            weights[int(feature)] = potentials
        return cls(weights)


def _featurize_page(page: Page) -> tuple[list[int], list[int], list[int]]:
    return (
        [node.parent for node in page.nodes],
        [node.depth for node in page.nodes],
        extract_node_features(page),
    )


def _build_forest(
    parents: Iterable[int], depths: Iterable[int], features: Iterable[int]
) -> Forest:
    return Forest(
        np.asarray(parents),
        np.asarray(depths),
        np.asarray(features).reshape(-1, FEATURES_PER_NODE),
    )


def _build_training_example(
    html: pa.Scalar, main_text: pa.Scalar
) -> tuple[list[int], ...]:
    page = parse(html.as_py())
    content_blocks = {
        " ".join(line.split()) for line in main_text.as_py().split("\n")
    } - {""}
    labels = [int(node.text in content_blocks) for node in page.nodes]
    for index in range(len(labels) - 1, 0, -1):
        labels[page.nodes[index].parent] |= labels[index]
    return *_featurize_page(page), labels


def train(
    labelled_df: DataFrame, *, max_pages: int = 2000, epochs: int = 8
) -> ContentModel:
    """Train a model on pages with ``html`` and their main ``text``, one block per line.

    At most ``max_pages`` distinct pages are sampled by hash, parsed and collected to the driver for fitting. Rows
    with a null in either column are skipped. With no training pages, the model classifies every block as content.
    """
    parallelism = labelled_df.sparkSession.sparkContext.defaultParallelism
    sample = hash_sample(
        labelled_df.select("html", "text").dropna(), max_pages
    ).repartition(parallelism)
    examples = (
        map_rows(
            sample, _build_training_example, ["html", "text"], _EXAMPLE_SCHEMA, ["lot"]
        )
        .toArrow()
        .sort_by("lot")
        .drop("lot")
    )
    pages = ([cell.values.to_numpy() for cell in row] for row in zip(*examples.columns))
    batches = [
        (
            Forest.join([_build_forest(*page[:-1]) for page in batch]),
            np.concatenate([page[-1] for page in batch]),
        )
        for batch in batched(pages, _PAGES_PER_BATCH)
    ]
    return ContentModel(fit_weights(batches, FEATURE_BUCKETS, epochs=epochs))


def _predict_main_texts(
    pages: list[Page], model: ContentModel, threshold: float
) -> Iterator[tuple[str, float]]:
    forest = Forest.join([_build_forest(*_featurize_page(page)) for page in pages])
    marginals = iter(
        edge_marginals(forest, model.weights)[..., 1].sum(axis=1).round(9).tolist()
    )
    for page in pages:
        blocks = [
            (node.text, marginal)
            for node, marginal in zip(page.nodes, marginals)
            if node.text
        ]
        error = sum(
            len(text) * min(marginal, 1 - marginal) for text, marginal in blocks
        )
        num_chars = sum(len(text) for text, _ in blocks)
        yield "\n".join(
            text for text, marginal in blocks if marginal >= threshold
        ), 1 - error / max(num_chars, 1)


def extract_main_text(
    pages: DataFrame, model: ContentModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, its ``n_chars`` and a ``confidence`` for each row of ``pages``.

    The text consists of all blocks in the ``html`` whose marginal is at least the threshold, in document order, one
    per line, with character references decoded and whitespace collapsed. ``confidence`` is the expected fraction of
    the page's characters that are classified correctly; low values indicate pages worth labelling.

    Null and empty pages produce empty text, and malformed HTML is parsed on a best-effort basis. Null and duplicate
    ids pass through, and other columns are ignored. No shuffle is required.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_bytes(batch, "html", _BYTES_PER_BATCH):
                texts, confidences = zip(
                    *_predict_main_texts(
                        list(map(parse, chunk["html"].to_pylist())), model, threshold
                    )
                )
                columns = [
                    chunk["page_id"],
                    chunk["url"],
                    pa.array(texts),
                    pa.array(confidences),
                ]
                yield pa.record_batch(columns, ["page_id", "url", "text", "confidence"])

    input_df = pages.select(
        col("page_id").cast("long"), "url", null_to_empty("html").alias("html")
    )
    extracted_df = input_df.mapInArrow(
        extract_partition, "page_id long, url string, text string, confidence double"
    )
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "confidence",
    )
