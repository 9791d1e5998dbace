"""Tokenize text columns into token ids and labels, and decode token ids back to text."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tuneloom.defaults import IGNORED_LABEL, MAX_TOKENS
from tuneloom.functions.chat import DEFAULT_TEMPLATE, ChatTemplate
from tuneloom.functions.tokens import mask_labels_outside_spans, mask_labels_before
from tuneloom.models.lists import count_below, truncate_lists, parent_indices
from tuneloom.models.tokenizers import Tokenizer
from tuneloom.operators.ordering import Ordering, sum_before
from tuneloom.operators.rendering import TURNS_PER_PART, split_into_parts
from tuneloom.runtime.scratch import checkpoint, ship_package, stage

_TOKEN_COLUMNS = {
    "input_ids": "array<long>",
    "starts": "array<int>",
    "n_tokens": "int",
    "tokens_before": "array<int>",
}
# Tokenization uses many times the text's size in memory, so workers process chunks of roughly this many bytes.
_CHUNK_BYTES = 1 << 19


def tokenize(
    df: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    max_tokens: int = MAX_TOKENS,
    lists: Sequence[str] = ("input_ids",),
    marks: Column | None = None,
) -> DataFrame:
    """Tokenize each text in full and add `n_tokens`, `truncated` and the array columns named in `lists`.

    The available arrays are `input_ids` and `starts` (each token's offset in code points), both truncated to
    `max_tokens`. If `marks`, an array of text offsets, is given, `tokens_before` holds the number of tokens that
    start before each offset. Null text produces nulls. Requires no shuffle and supports streaming DataFrames.
    """
    has_marks = marks is not None
    fields = (
        [*lists, "n_tokens", "tokens_before"] if has_marks else [*lists, "n_tokens"]
    )

    def encode_chunk(texts: pa.Array, offsets: pa.Array) -> pa.Array:
        if has_marks or "starts" in lists:
            ids, starts = tokenizer.encode_with_starts(texts.fill_null(""))
            arrays = {
                "starts": truncate_lists(starts, max_tokens),
                "tokens_before": count_below(starts, offsets),
            }
        else:
            ids, arrays = tokenizer.encode(texts.fill_null("")), {}
        arrays |= {
            "input_ids": truncate_lists(ids, max_tokens),
            "n_tokens": ids.value_lengths(),
        }
        return pa.StructArray.from_arrays(
            [arrays[name] for name in fields], fields, mask=texts.is_null()
        )

    @arrow_udf(", ".join(f"{name} {_TOKEN_COLUMNS[name]}" for name in fields))
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, offsets in batches:
            for start, end in pairwise(_chunk_boundaries(texts)):
                yield encode_chunk(texts[start:end], offsets[start:end])

    ship_package(df.sparkSession)
    encoded = df.withColumn(
        "_tokens", encode(text, marks if has_marks else array().cast("array<int>"))
    )
    columns = {name: col(f"_tokens.{name}") for name in fields}
    return encoded.withColumns(
        {**columns, "truncated": columns["n_tokens"] > max_tokens}
    ).drop("_tokens")


def _chunk_boundaries(texts: pa.Array) -> list[int]:
    """Return the row indices that delimit chunks. Texts are never split, so a chunk may exceed `_CHUNK_BYTES`."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    _, chunk_starts = np.unique(
        (np.cumsum(sizes) - sizes) // _CHUNK_BYTES, return_index=True
    )
    return [*chunk_starts.tolist(), len(texts)]


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "output_ids"
) -> DataFrame:
    """Decode token ids into `decoded`. Special and unknown ids are skipped and counted in `n_special`, `n_unknown`."""

    @arrow_udf("decoded string, n_special int, n_unknown int")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        token_ids = id_lists.flatten().to_numpy()
        row_indices = parent_indices(id_lists)
        skip_masks = np.isin(token_ids, tokenizer.special_ids), ~np.isin(
            token_ids, list(tokenizer.ids.values())
        )
        counts = [
            np.bincount(row_indices[mask], minlength=len(id_lists)).astype(np.int32)
            for mask in skip_masks
        ]
        fields = ["decoded", "n_special", "n_unknown"]
        return pa.StructArray.from_arrays(
            [tokenizer.decode(id_lists), *counts], fields, mask=id_lists.is_null()
        )

    ship_package(df.sparkSession)
    return (
        df.withColumn("_text", decode_batch(ids_column))
        .select("*", "_text.*")
        .drop("_text")
    )


def label_answers(
    rendered: DataFrame, tokenizer: Tokenizer, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Tokenize rendered pairs and add `labels` that mask everything except the answer and its end marker.

    The answer is located by offset, because searching for the header's token ids fails when the tokenizer
    merges the header with the following text. `has_labels` is false if truncation removes the entire answer.
    """
    tokens = tokenize(
        rendered, tokenizer, max_tokens=max_tokens, marks=array("answer_start")
    )
    n_prompt = get("tokens_before", 0)
    labels = {
        "labels": mask_labels_before("input_ids", n_prompt),
        "has_labels": n_prompt < array_size("input_ids"),
    }
    return tokens.withColumns(labels).drop("tokens_before")


def label_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_tokens: int = MAX_TOKENS,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return `input_ids`, assistant-only `labels` and `n_labels` for each conversation with no missing turns.

    The result is equivalent to tokenizing each full conversation and then truncating. Long conversations are
    first tokenized in parts, in parallel. The exact token counts determine which parts are needed to fill the
    sequence limit, and only those are collected into one task and tokenized as a single text. If token merges
    across part boundaries leave that text too short, the conversation is retried with more parts.
    """
    parts = stage(split_into_parts(turns, turns_per_part))
    # Only a full part can be followed by another, so only full parts need a token count.
    text = when(
        col("n_messages") == turns_per_part,
        replace(template, begin="").render("messages"),
    )
    counts = tokenize(parts.withColumn("text", text), tokenizer, lists=())
    counts = checkpoint(counts.select("conv_id", "part_no", "n_tokens"))
    offsets = Ordering.of(counts, ["conv_id"], ["part_no"]).measure(
        counts, earlier=sum_before("n_tokens")
    )
    pending = offsets.join(
        parts.filter(~col("is_whole")).select("conv_id").distinct(), "conv_id", "anti"
    )
    # A prefix's last tokens may merge with the following text, so it must extend well past the limit.
    needs_retry = col("may_go_on") & (2 * col("n_tokens") <= 3 * max_tokens)
    results, reach = [], 2 * max_tokens
    while True:
        labelled = stage(
            _label_leading_parts(parts, pending, reach, tokenizer, template, max_tokens)
        )
        results.append(
            labelled.filter(~needs_retry).select(
                "conv_id", "input_ids", "labels", "n_labels"
            )
        )
        if labelled.filter(needs_retry).isEmpty():
            return reduce(DataFrame.union, results)
        pending = pending.join(labelled.filter(needs_retry), "conv_id", "semi")
        reach = 4 * reach


def _label_leading_parts(
    parts: DataFrame,
    offsets: DataFrame,
    reach: int,
    tokenizer: Tokenizer,
    template: ChatTemplate,
    max_tokens: int,
) -> DataFrame:
    """Concatenate, tokenize and label each conversation's parts whose token offset (`earlier`) is below `reach`."""
    ends_beyond = (col("earlier") + zeroifnull("n_tokens") >= reach).alias(
        "ends_beyond"
    )
    leading_parts = offsets.filter(col("earlier") < reach).select(
        "conv_id", "part_no", ends_beyond
    )
    messages = flatten(
        sort_array(collect_list(struct("part_no", "messages")))["messages"]
    )
    rendered = (
        parts.join(leading_parts, ["conv_id", "part_no"])
        .groupBy("conv_id")
        .agg(messages.alias("messages"), bool_or("ends_beyond").alias("may_go_on"))
        .withColumn("text", template.render("messages"))
    )
    tokens = tokenize(
        rendered,
        tokenizer,
        max_tokens=max_tokens,
        marks=template.response_edges("messages"),
    )
    labels = mask_labels_outside_spans("input_ids", "tokens_before").alias("labels")
    labelled = tokens.select("conv_id", "may_go_on", "n_tokens", "input_ids", labels)
    return labelled.withColumn(
        "n_labels", array_size(array_remove("labels", IGNORED_LABEL))
    )


def report_truncation(
    rendered: DataFrame, tokenizer: Tokenizer, by: str, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Count the tokens and answer tokens lost to truncation for each group of rendered pairs."""
    counts = tokenize(rendered, tokenizer, lists=(), marks=array("answer_start"))
    n_tokens = col("n_tokens")
    n_prompt = get("tokens_before", 0)
    n_retained = least(n_tokens, lit(max_tokens))
    return counts.groupBy(by).agg(
        count("*").alias("n_examples"),
        F.sum(n_tokens).alias("n_tokens"),
        F.max(n_tokens).cast("long").alias("max_tokens"),
        count_if(n_tokens > n_retained).alias("n_truncated"),
        F.sum(n_tokens - n_retained).alias("n_tokens_lost"),
        F.sum(n_tokens - greatest(n_prompt, n_retained)).alias("n_answer_tokens_lost"),
        count_if(n_prompt >= n_retained).alias("n_unlabelled"),
    )
