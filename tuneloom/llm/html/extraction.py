"""Train the DOM node classifier and apply it to DataFrames of pages without a shuffle.

Each page must be many times smaller than a Python worker's memory, since every block takes a few kilobytes.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, xxhash64

from tuneloom.llm.arrays import list_array, chunk_texts
from tuneloom.llm.corpus import wrap_in_struct, field, unwrap_struct
from tuneloom.llm.html.boosting import BoostedTrees
from tuneloom.llm.html.forest import N_NAME_FEATURES, Forest
from tuneloom.llm.html.layouts import LAYOUT_FAMILIES, compose_page
from tuneloom.runtime.scratch import ship_package

_BLOCK_SEPARATOR = "\n\n"
_FOREST_CHUNK_BYTES = 2 << 20
# Cost of dropping an article block, relative to keeping a boilerplate block.
_FALSE_NEGATIVE_COST = 2


def extract_main_text(
    pages_df: DataFrame,
    model: BoostedTrees | None = None,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add each page's main text as `text_column`, keeping all rows and replacing any existing column of that name.

    Article blocks are joined in document order with blank lines, with character references decoded and whitespace
    collapsed. Null HTML and pages without an article yield an empty string. Malformed markup is parsed on a
    best-effort basis, and the output is deterministic. `model` defaults to the starter model.
    """
    ship_package(pages_df.sparkSession)
    model = model or starter_model()

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        chunks = (
            html[chunk].to_pylist() for chunk in chunk_texts(html, _FOREST_CHUNK_BYTES)
        )
        return pa.array(
            [text for chunk in chunks for text in extract_main_texts(chunk, model)],
            pa.string(),
        )

    return unwrap_struct(
        wrap_in_struct(pages_df),
        **{text_column: extract(make_valid_utf8(field(html_column)))},
    )


def extract_main_texts(pages: Sequence[str | None], model: BoostedTrees) -> list[str]:
    forest = Forest(pages)
    # A single-child element has the same text as its child, so scoring both would double-count the evidence.
    is_wrapper = ~forest.is_text & (forest.end == np.append(forest.end[1:], 0))
    log_odds = np.where(
        is_wrapper, 0, model.log_odds(forest.features()) + np.log(_FALSE_NEGATIVE_COST)
    )
    is_main = (forest.decode(log_odds) & forest.is_text).tolist()
    bounds = pairwise(forest.offsets.tolist())
    return [
        _BLOCK_SEPARATOR.join(compress(forest.texts[start:stop], is_main[start:stop]))
        for start, stop in bounds
    ]


def train_extractor(labelled_df: DataFrame, max_nodes: int = 200_000) -> BoostedTrees:
    """Fit a model on rows of `html` and ground-truth main `text`, skipping rows where either is null.

    Node features are computed on the executors. The model is fitted on a deterministic sample of up to `max_nodes`.
    """
    ship_package(labelled_df.sparkSession)
    nodes_df = (
        labelled_df.select("html", "text")
        .dropna()
        .mapInArrow(_label_nodes, "features array<float>, label boolean")
    )
    sample = nodes_df.orderBy(xxhash64("features", "label")).limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("there are no labelled pages to train on")
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    return BoostedTrees.fit(
        np.ascontiguousarray(features.T), sample["label"].to_numpy()
    )


@cache
def starter_model(
    n_pages: int = 2000, families: tuple[str, ...] = tuple(LAYOUT_FAMILIES)
) -> BoostedTrees:
    """Fit a default model on `n_pages` synthetic pages, for use when no labelled pages are available.

    Hashed class and id features are excluded, since names on real sites would only collide with the synthetic ones.
    """
    features, labels = _build_training_examples(
        *zip(*[compose_page(seed, families) for seed in range(n_pages)])
    )
    return BoostedTrees.fit(features[:-N_NAME_FEATURES], labels)


def _build_training_examples(
    pages: Sequence[str], main_blocks: Sequence[Collection[str]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return node features and labels. A node is positive if its subtree contains any main text."""
    forest = Forest(pages)
    main_block_sets = [set(blocks) - {""} for blocks in main_blocks]
    is_main = np.array(
        [
            text in main_block_sets[page]
            for text, page in zip(forest.texts, forest.page.tolist())
        ]
    )
    return forest.features(), forest.subtree_sum(is_main) > 0


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["html"], _FOREST_CHUNK_BYTES)
    ):
        blocks = [text.split(_BLOCK_SEPARATOR) for text in pages["text"].to_pylist()]
        features, labels = _build_training_examples(pages["html"].to_pylist(), blocks)
        offsets = np.arange(len(labels) + 1) * len(features)
        yield pa.record_batch(
            {"features": list_array(offsets, features.T.ravel()), "label": labels}
        )
