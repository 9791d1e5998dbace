"""Model inference that generates replies for a DataFrame of requests."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from tuneloom.defaults import (
    MAX_NEW_TOKENS,
    MAX_TOKENS,
    REPLY_MARKER,
    TEMPERATURE,
    TOP_P,
    TRAINING_SEED,
)
from tuneloom.functions.chat import DEFAULT_TEMPLATE, ChatTemplate, last_reply
from tuneloom.models.base import Model, Sampler
from tuneloom.models.lists import (
    truncate_lists,
    group_by_row,
    concat_lists,
    list_lengths,
)
from tuneloom.models.tokenizers import Tokenizer
from tuneloom.operators.rendering import render_requests
from tuneloom.runtime.scratch import ship_package
from tuneloom.validation import require_positive

REPLY_SCHEMA = (
    "request_id bigint, n_prompt_tokens int, new_ids array<bigint>, reply string"
)


@dataclass(frozen=True)
class SamplingSettings:
    """Sampling parameters for generation. `max_new_tokens` is the default for requests that set no limit."""

    max_new_tokens: int = MAX_NEW_TOKENS
    temperature: float = TEMPERATURE
    top_p: float = TOP_P
    seed: int = TRAINING_SEED
    max_prompt_tokens: int = MAX_TOKENS
    template: ChatTemplate = DEFAULT_TEMPLATE
    reply_marker: str = REPLY_MARKER

    def __post_init__(self):
        require_positive(
            temperature=self.temperature, max_prompt_tokens=self.max_prompt_tokens
        )
        if not 0 < self.top_p <= 1:
            raise ValueError(f"top_p must be above 0 and at most 1, not {self.top_p}")


class ReplyGenerator:
    """Generates replies with a sampler that is initialized once and reused across DataFrames or micro-batches.

    A request's random numbers depend only on the seed and its `request_id`, so its reply is deterministic
    across batches, restarts and Spark task retries.
    """

    def __init__(
        self,
        model: Model,
        tokenizer: Tokenizer,
        sampling: SamplingSettings = SamplingSettings(),
    ):
        self.sampler = model.sampler(sampling.temperature, sampling.top_p)
        self.tokenizer = tokenizer
        self.sampling = sampling

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Generate one `REPLY_SCHEMA` row for each request with a non-null `user_input`."""
        sampler = self.sampler
        tokenizer = self.tokenizer
        sampling = self.sampling
        stop_id = tokenizer.ids.get(sampling.template.end_of_turn)

        @arrow_udf("n_prompt_tokens int, new_ids array<bigint>, decoded string")
        def generate_completions(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, limits, seeds in batches:
                prompts = truncate_lists(
                    tokenizer.encode(texts), sampling.max_prompt_tokens
                )
                limits, seeds = limits.to_numpy(), seeds.to_numpy()
                slices = [
                    slice(i, i + sampler.batch_size)
                    for i in range(0, len(prompts), sampler.batch_size)
                ]
                new_ids = pa.concat_arrays(
                    [
                        _generate_tokens(
                            sampler, prompts[s], limits[s], seeds[s], stop_id
                        )
                        for s in slices
                    ]
                )
                columns = [
                    prompts.value_lengths(),
                    new_ids,
                    tokenizer.decode(concat_lists(prompts, new_ids)),
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["n_prompt_tokens", "new_ids", "decoded"]
                )

        ship_package(requests_df.sparkSession)
        rendered_df = render_requests(
            requests_df.filter(col("user_input").isNotNull()), sampling.template
        )
        limit = coalesce("max_new_tokens", lit(sampling.max_new_tokens))
        seed = xxhash64(lit(sampling.seed), "request_id")
        return rendered_df.withColumn(
            "_done", generate_completions("prompt", limit, seed)
        ).select(
            "request_id",
            "_done.n_prompt_tokens",
            "_done.new_ids",
            last_reply(col("_done.decoded"), sampling.reply_marker).alias("reply"),
        )


def _generate_tokens(
    sampler: Sampler,
    prompts: pa.ListArray,
    limits: np.ndarray,
    seeds: np.ndarray,
    stop_id: int | None,
) -> pa.ListArray:
    """Run batched autoregressive decoding until every sequence emits `stop_id` or reaches its token limit."""
    sample_next, step = sampler.begin(prompts), 0
    active_rows = np.flatnonzero(limits > 0)
    last_tokens = prompts.flatten().to_numpy()[
        np.cumsum(list_lengths(prompts))[active_rows] - 1
    ]
    all_rows = [active_rows[:0]]
    all_tokens = [last_tokens[:0]]
    while len(active_rows):
        step += 1
        last_tokens = sample_next(
            active_rows, last_tokens, _sample_uniform(seeds[active_rows], step)
        )
        all_rows.append(active_rows)
        all_tokens.append(last_tokens)
        is_unfinished = (last_tokens != stop_id) & (limits[active_rows] > step)
        active_rows = active_rows[is_unfinished]
        last_tokens = last_tokens[is_unfinished]
    return group_by_row(
        np.concatenate(all_rows), np.concatenate(all_tokens), len(prompts)
    )


def _sample_uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Return each seed's SplitMix64 output (Steele et al., 2014) at `step`, as a 30-bit uniform sample in [0, 1)."""
    state = seeds.astype(np.uint64) + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return ((state ^ state >> 31) >> 34) / 2**30
