"""Tests comparing scoring and generation with brute-force reference implementations."""

from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import count

import numpy as np
import pytest
from pyspark import TaskContext

from tests import brute_force
from tests.helpers import frame, settings, run_duckdb_query, to_sorted_tuples
from tests.toy_model import (
    COLON,
    LOGITS,
    SAMPLING,
    STOP,
    TOKENIZER,
    TOKENS,
    make_dense_forward,
    request,
    table_model,
)
from tuneloom.models.function_model import FunctionModel
from tuneloom.operators.generation import ReplyGenerator
from tuneloom.operators.scoring import mean_loss, score_examples
from tuneloom.plans.inference import ReplyStore, run_batch_inference
from tuneloom.queries import datasets_sql, models, streams
from tuneloom.runtime.session import MAX_MODEL_BYTES
from tuneloom.sources.tables import SCHEMAS

REQUESTS_SCHEMA = SCHEMAS["chat_requests"]


def function_model(_):
    forward = make_dense_forward()
    return FunctionModel("toy", lambda: forward)


@pytest.mark.parametrize("make_model", [table_model, function_model])
def test_losses_match_brute_force(spark, make_model):
    sequences = [None, [], [4], [COLON, 4, 4, 9, STOP, 0, 5, 5, 6]]
    examples_df = frame(spark, enumerate(sequences), "id int, input_ids array<bigint>")
    losses = brute_force.losses(sequences[3], LOGITS, TOKENS)
    *unscored_rows, scored_row = to_sorted_tuples(
        score_examples(examples_df, make_model(spark), "id")
    )
    assert unscored_rows == [
        (example_id, "toy", 0, 0.0, None) for example_id in range(3)
    ]
    assert scored_row[2:] == pytest.approx((8, sum(losses), np.mean(losses)))

    labelled_df = frame(
        spark,
        [(sequences[3], [-100] * 4 + sequences[3][4:])],
        "input_ids array<bigint>, labels array<bigint>",
    )
    assert to_sorted_tuples(mean_loss(labelled_df, make_model(spark))) == [
        ("toy", 1, 5, pytest.approx(np.mean(losses[3:])))
    ]


def test_extreme_logits_do_not_overflow(spark):
    model = table_model(
        spark, {(0, 1): 5000.0, **{(2, token): -5000.0 for token in TOKENS}}
    )
    examples_df = frame(
        spark,
        [(0, [0, 1]), (1, [0, 2]), (2, [2, 3])],
        "id int, input_ids array<bigint>",
    )
    actual = to_sorted_tuples(score_examples(examples_df, model, "id"), "id", "nll")
    assert [nll for _, nll in actual] == pytest.approx([0, 5000, np.log(len(TOKENS))])


def test_sampled_tokens_follow_top_p_distribution(spark):
    requests_df = frame(
        spark,
        [request(request_id, limit=1) for request_id in range(6000)],
        REQUESTS_SCHEMA,
    )
    replies_df = ReplyGenerator(table_model(spark), TOKENIZER, SAMPLING).answer(
        requests_df
    )
    frequencies = {
        token: n / 6000
        for token, n in Counter(row.new_ids[0] for row in replies_df.collect()).items()
    }
    assert frequencies == pytest.approx(
        brute_force.choices(COLON, LOGITS, TOKENS, 0.7, 0.9), abs=0.02
    )


@pytest.mark.parametrize(
    "sampling",
    [SAMPLING, replace(SAMPLING, temperature=2.0, top_p=1.0, max_prompt_tokens=3)],
)
def test_materialized_sampling_table_matches_dense_model(spark, as_if_huge, sampling):
    rows = [
        request(request_id, limit=[None, 0, -1, 3][request_id % 4])
        for request_id in range(200)
    ]
    sparse_replies = to_sorted_tuples(
        ReplyGenerator(table_model(spark), TOKENIZER, sampling).answer(
            frame(spark, rows, REQUESTS_SCHEMA)
        )
    )
    shuffled_df = frame(spark, rows[::-1], REQUESTS_SCHEMA).repartition(3)
    assert sparse_replies == to_sorted_tuples(
        ReplyGenerator(function_model(spark), TOKENIZER, sampling).answer(shuffled_df)
    )
    for request_id, _, new_ids, _ in sparse_replies:
        limit = [20, 0, 0, 3][request_id % 4]
        assert STOP not in new_ids[:-1]
        assert len(new_ids) == limit or (len(new_ids) < limit and new_ids[-1] == STOP)


def test_sampling_is_deterministic_across_task_retries(spark):
    baseline_model = function_model(spark)
    forward = make_dense_forward()

    def load_flaky_model():
        call_counter = count()

        def flaky_forward(*batch):
            if next(call_counter) == 5 and TaskContext.get().attemptNumber() == 0:
                raise MemoryError("executor lost")
            return forward(*batch)

        return flaky_forward

    requests_df = frame(
        spark, [request(request_id) for request_id in range(40)], REQUESTS_SCHEMA
    )
    retried_df = ReplyGenerator(
        FunctionModel("toy", load_flaky_model), TOKENIZER, SAMPLING
    ).answer(requests_df)
    assert to_sorted_tuples(retried_df) == to_sorted_tuples(
        ReplyGenerator(baseline_model, TOKENIZER, SAMPLING).answer(requests_df)
    )


def test_model_is_called_once_per_batch_and_step_and_batch_size_does_not_affect_replies(
    spark,
):
    call_count = spark.sparkContext.accumulator(0)
    dense_forward = make_dense_forward()

    def forward(ids, mask, positions):
        """Compute logits from every unmasked token in the prefix, so misplaced padding changes the output."""
        call_count.add(1)
        return dense_forward(np.cumsum((ids + 1) * mask, axis=1) % 12, mask, positions)

    def generate_replies(batch_size):
        model = FunctionModel("toy", lambda: forward, batch_size)
        return to_sorted_tuples(
            ReplyGenerator(model, TOKENIZER, SAMPLING).answer(requests_df)
        )

    requests_df = frame(
        spark,
        [request(request_id, "ab" * request_id) for request_id in range(30)],
        REQUESTS_SCHEMA,
    ).coalesce(1)
    single_batch_replies = generate_replies(30)
    assert call_count.value == max(
        len(new_ids) for _, _, new_ids, _ in single_batch_replies
    )
    assert single_batch_replies == generate_replies(1) == generate_replies(7)

    call_count.value = 0
    examples_df = frame(
        spark, [([4] * length,) for length in range(2, 32)], "input_ids array<bigint>"
    ).coalesce(1)
    assert (
        mean_loss(examples_df, FunctionModel("toy", lambda: forward, 10))
        .first()
        .n_targets
        == 465
    )
    assert call_count.value == 3


def test_generation_supports_stateful_models(spark):
    dense_forward = make_dense_forward()

    class StatefulModel:
        def begin(self, ids, mask):
            return lambda row_indices, last_ids: dense_forward(
                last_ids, None, slice(None)
            )

    requests_df = frame(
        spark, [request(request_id) for request_id in range(20)], REQUESTS_SCHEMA
    )
    replies_df = ReplyGenerator(
        FunctionModel("toy", StatefulModel), TOKENIZER, SAMPLING
    ).answer(requests_df)
    assert to_sorted_tuples(replies_df) == to_sorted_tuples(
        ReplyGenerator(function_model(spark), TOKENIZER, SAMPLING).answer(requests_df)
    )


def test_model_exceeding_size_limit_raises_error(spark, as_if_huge):
    with settings(spark, {MAX_MODEL_BYTES: 100}), pytest.raises(
        ValueError, match=MAX_MODEL_BYTES
    ):
        table_model(spark).sampler(0.7, 0.9)


def test_rerun_skips_requests_with_stored_replies(spark, tmp_path):
    rows = [request(1), request(1), request(2, None), request(3), request(4)]
    job_args = str(tmp_path), function_model(spark), TOKENIZER
    first_run_rows = to_sorted_tuples(
        run_batch_inference(
            frame(spark, rows[:3], REQUESTS_SCHEMA), *job_args, SAMPLING
        )
    )
    rerun_df = run_batch_inference(
        frame(spark, rows, REQUESTS_SCHEMA),
        *job_args,
        replace(SAMPLING, max_new_tokens=0),
        instalments=2
    )
    assert first_run_rows[0][2] != []
    assert to_sorted_tuples(rerun_df, "request_id", "new_ids") == [
        (1, first_run_rows[0][2]),
        (3, []),
        (4, []),
    ]
    assert to_sorted_tuples(
        ReplyStore(spark, str(tmp_path)).rejected.read(), "request_id"
    ) == [(2,)]


def test_batch_and_streaming_generate_identical_valid_replies(spark, data_dir):
    replies = to_sorted_tuples(models.batch_generate(spark, data_dir))
    assert replies == to_sorted_tuples(streams.stream_generate(spark, data_dir))

    vocab = run_duckdb_query(data_dir, "FROM token_vocab")
    pieces_by_id = {
        row["token_id"]: "" if row["is_special"] else row["piece"] for row in vocab
    }
    weights = run_duckdb_query(
        data_dir, "FROM model_weights WHERE model_name = 'tuned'"
    )
    logits = {(row["prev_id"], row["next_id"]): row["logit"] for row in weights}
    get_top_p_candidates = cache(
        lambda token: brute_force.choices(token, logits, pieces_by_id, 0.7, 0.9)
    )
    padded_prompts = run_duckdb_query(data_dir, datasets_sql.ENCODE_PROMPT_BATCHES)
    prompts = {
        row["request_id"]: row["padded_ids"][row["attention_mask"].index(1) :]
        for row in padded_prompts
    }
    assert [row[0] for row in replies] == sorted(prompts)
    for request_id, n_prompt_tokens, new_ids, reply in replies:
        ids = prompts[request_id] + new_ids
        assert n_prompt_tokens == len(prompts[request_id])
        assert all(
            token in get_top_p_candidates(prev_token)
            for prev_token, token in zip(ids[n_prompt_tokens - 1 :], new_ids)
        )
        assert (
            reply
            == "".join(map(pieces_by_id.get, ids)).rpartition("assistant")[2].strip()
        )
