"""Test the training loop with a scripted learner, and evaluate the real learners on held-out data."""

import math
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import (
    frame,
    make_memory_limited_tokenizer,
    settings,
    to_sorted_tuples,
    write_file,
)
from tests.toy_model import LOGITS, TEMPLATE, TOKENS, table_model
from tuneloom.models import adapters
from tuneloom.models.adapters import AdapterLearner, AdapterSettings, apply_adapter
from tuneloom.models.table_model import TableModel
from tuneloom.models.training import Losses, Schedule, train
from tuneloom.operators.packing import unpack_examples
from tuneloom.operators.scoring import mean_loss
from tuneloom.plans.datasets import DatasetSettings, read_packs
from tuneloom.plans.training import finetune_on_csv, train_from_token_rows
from tuneloom.sources.tables import SCHEMAS
from tuneloom.sources.versions import VersionedOutput


class ScriptedLearner:
    """Fake learner that returns the given validation losses in order, then raises IndexError."""

    def __init__(self, spark, losses):
        self.spark = spark
        self.losses = losses
        self.steps_taken = []

    def start(self, folder):
        return self._save(0, folder)

    def advance(self, previous_folder, folder, steps):
        self.steps_taken += steps
        return self._save(int(Path(previous_folder).read_text()) + 1, folder)

    def export(self, folder):
        return frame(self.spark, [(int(Path(folder).read_text()),)], "evaluation int")

    def _save(self, eval_index, folder):
        Path(folder).parent.mkdir(parents=True, exist_ok=True)
        Path(folder).write_text(str(eval_index))
        return Losses(1.0, self.losses[eval_index])


def generate_markov_chains(n_rows, seed):
    rng = random.Random(seed)
    return [
        (np.cumsum(rng.choices([1, 2, 5], [12, 4, 1], k=12)) % len(TOKENS)).tolist()
        for _ in range(n_rows)
    ]


def compute_validation_loss(sequences, logits):
    return np.mean(
        [loss for ids in sequences for loss in brute_force.losses(ids, logits, TOKENS)]
    )


@pytest.mark.parametrize(
    ("losses", "steps", "best"),
    [
        ([3, 2, 2, 4, 2, 1], [0, 10, 20, 30, 40], 1),
        ([math.nan, 5, -math.inf, 4, 3, 2], [0, 10, 20, 30, 40, 45], 5),
        ([None] * 6, [0, 10, 20, 30], 0),
    ],
)
def test_training_stops_and_restores_the_best_checkpoint(
    spark, tmp_path, losses, steps, best
):
    result = train(
        spark, ScriptedLearner(spark, losses), str(tmp_path), Schedule(45, 10), "inputs"
    )
    assert [step for (step,) in to_sorted_tuples(result.log, "step")] == steps
    assert (result.best_step, to_sorted_tuples(result.model)) == (
        steps[best],
        [(best,)],
    )


def test_training_resumes_unless_its_inputs_changed(spark, tmp_path):
    with pytest.raises(IndexError):
        train(
            spark,
            ScriptedLearner(spark, [4, 1]),
            str(tmp_path),
            Schedule(6, 2),
            "inputs",
        )
    resumed, restarted = (ScriptedLearner(spark, [9, 9, 2, 3]) for _ in range(2))
    assert train(spark, resumed, str(tmp_path), Schedule(6, 2), "inputs").best_step == 2
    assert resumed.steps_taken == [3, 4, 5, 6]
    assert (
        train(spark, restarted, str(tmp_path), Schedule(6, 2), "other inputs").best_step
        == 4
    )


def test_training_retains_best_and_latest_checkpoints_without_pruning_earlier_runs(
    spark, tmp_path
):
    checkpoints = VersionedOutput(spark, f"{tmp_path}/checkpoints")

    def list_checkpoints() -> set[str]:
        return {
            path.name for path in (tmp_path / "checkpoints" / "_versions").iterdir()
        }

    train(
        spark,
        ScriptedLearner(spark, [4, 1, 3, 2, 5]),
        str(tmp_path),
        Schedule(8, 2),
        "inputs",
    )
    first_run = list_checkpoints()
    assert first_run == set(checkpoints.latest().folders) and sorted(
        name[:7] for name in first_run
    ) == ["v000002", "v000005"]
    train(
        spark,
        ScriptedLearner(spark, [3, 2, 1]),
        str(tmp_path),
        Schedule(4, 2),
        "other inputs",
    )
    assert (
        list_checkpoints() == first_run | set(checkpoints.latest().folders)
        and len(list_checkpoints()) == 3
    )


def test_next_token_model_generalizes_to_held_out_test_split(spark, tmp_path):
    splits = {
        "train": [*generate_markov_chains(60, 1), None, [], [3], [3, 99]],
        "validation": generate_markov_chains(30, 2),
        "test": generate_markov_chains(100, 3),
    }
    rows = [
        (example_id, name, ids)
        for name, sequences in splits.items()
        for example_id, ids in enumerate(sequences)
    ]
    vocab_df = table_model(spark).vocab
    schedule = Schedule(max_steps=4, eval_steps=2)
    result = train_from_token_rows(
        frame(spark, rows, SCHEMAS["token_rows"]),
        vocab_df,
        str(tmp_path / "a"),
        schedule,
    )
    logits = {
        (prev_id, next_id): logit
        for prev_id, next_id, logit in to_sorted_tuples(result.model)
    }

    bigram_counts = Counter(
        bigram for ids in splits["train"] for bigram in pairwise(ids or [])
    )
    smoothed_logits = {
        bigram: math.log(1 + 100 * n) for bigram, n in bigram_counts.items()
    }
    assert compute_validation_loss(
        splits["test"], logits
    ) <= 1.05 * compute_validation_loss(splits["test"], smoothed_logits)
    log = to_sorted_tuples(result.log)
    assert log[-1][1] < log[0][1]
    assert min(loss for _, _, loss, _ in log) == pytest.approx(
        compute_validation_loss(splits["validation"], logits), abs=1e-5
    )

    train_val_df = frame(
        spark, [row for row in rows[::-1] if row[1] != "test"], SCHEMAS["token_rows"]
    )
    assert to_sorted_tuples(
        train_from_token_rows(
            train_val_df, vocab_df, str(tmp_path / "b"), schedule
        ).model
    ) == to_sorted_tuples(result.model)


def test_finetuning_stops_early_and_reduces_test_loss(spark, tmp_path):
    # The QA pairs and malformed records are synthetic.
    records = [f"{'ab' * (1 + i % 3)},{'cdefg' * (1 + i % 4)}" for i in range(40)]
    (tmp_path / "pairs.csv").write_text(
        "\n".join(["question,answer", *records, "a,", 'a,"cut'])
    )
    base_model = table_model(spark)
    result = finetune_on_csv(
        spark,
        str(tmp_path / "pairs.csv"),
        str(tmp_path),
        base_model,
        DatasetSettings("", TEMPLATE),
    )
    assert [is_best for *_, is_best in to_sorted_tuples(result.log)[-4:]] == [
        True,
        False,
        False,
        False,
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result/tokenizer")
    ) == to_sorted_tuples(base_model.vocab)

    _, down_proj, up_proj = map(np.array, zip(*to_sorted_tuples(result.model)))
    tuned_logits = {
        bigram: LOGITS.get(bigram, 0) + delta
        for bigram, delta in np.ndenumerate(down_proj @ up_proj.T)
    }
    packs_df = read_packs(spark, f"{tmp_path}/dataset/packs")
    examples = unpack_examples(packs_df, "id", "split").collect()
    val_sequences, test_sequences = (
        [row.input_ids for row in examples if row.split == split]
        for split in ("val", "test")
    )
    val_loss_by_step = {step: loss for step, _, loss, _ in to_sorted_tuples(result.log)}
    assert val_loss_by_step[0] == pytest.approx(
        compute_validation_loss(val_sequences, LOGITS), rel=1e-5
    )
    assert val_loss_by_step[result.best_step] == pytest.approx(
        compute_validation_loss(val_sequences, tuned_logits), rel=1e-5
    )
    assert compute_validation_loss(
        test_sequences, tuned_logits
    ) < 0.8 * compute_validation_loss(test_sequences, LOGITS)

    test_df = frame(
        spark, [(ids,) for ids in test_sequences], "input_ids array<bigint>"
    )
    metrics = mean_loss(test_df, apply_adapter(base_model, result.model)).first()
    assert metrics.eval_loss == pytest.approx(
        compute_validation_loss(test_sequences, tuned_logits)
    )


def test_finetuning_tokenizes_all_pairs_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    # The QA pairs are synthetic.
    records = [(i, "pairs.csv", "ab," + "cdefg" * 4000) for i in range(150)]
    source = write_file(tmp_path / "records.parquet", records, SCHEMAS["csv_records"])
    base_model = table_model(spark)
    dataset_settings = DatasetSettings("", TEMPLATE)
    monkeypatch.setitem(
        vars(base_model),
        "tokenizer",
        make_memory_limited_tokenizer(base_model.tokenizer.ids),
    )
    result = finetune_on_csv(
        spark,
        source,
        f"{tmp_path}/out",
        base_model,
        dataset_settings,
        schedule=Schedule(1, 1),
    )
    assert (
        to_sorted_tuples(
            read_packs(spark, f"{tmp_path}/out/dataset/packs"), "seq_lengths"
        )
        == [([1024],)] * 150
    )
    assert result.best_step == 1


def test_training_worker_receives_contexts_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    vocab_size = 2000
    real_task_sums = adapters._task_sums
    ids_df = spark.range(vocab_size)
    vocab_df = ids_df.selectExpr(
        "id AS token_id", "string(id) AS piece", "false AS is_special"
    )
    counts_df = ids_df.selectExpr(
        "id AS prev_id",
        f"id * 7 % {vocab_size} AS next_id",
        "1 + id % 3 AS n_train",
        "1L AS n_val",
    )
    base_model = TableModel(
        frame(spark, [("base", 1, 7, 2.0)], SCHEMAS["model_weights"]), vocab_df
    )
    learner = AdapterLearner(counts_df, base_model, None, AdapterSettings(rank=2))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": vocab_size}):
        expected = learner.start(f"{tmp_path}/whole")

    def check_batch_size(batch):
        if len(batch) * vocab_size > 1 << 20:
            raise MemoryError(f"{len(batch)} contexts at once")
        return batch

    def memory_limited_task_sums(token_ids, adapter, batches):
        return real_task_sums(token_ids, adapter, map(check_batch_size, batches))

    monkeypatch.setattr(adapters, "_task_sums", memory_limited_task_sums)
    assert learner.start(f"{tmp_path}/blocks") == expected
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/blocks")
    ) == to_sorted_tuples(spark.read.parquet(f"{tmp_path}/whole"))
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", None) is None


def test_adapter_resumed_from_checkpoint_matches_uninterrupted_run(spark, tmp_path):
    bigram_rows = [(4, 5, 7, 2), (5, 4, 1, 0), (5, 99, 3, 3)]
    counts_df = frame(
        spark,
        bigram_rows,
        "prev_id bigint, next_id bigint, n_train bigint, n_val bigint",
    )
    uninterrupted, resumed = (
        AdapterLearner(counts_df, table_model(spark), 2, AdapterSettings(rank=2))
        for _ in range(2)
    )
    uninterrupted.start(f"{tmp_path}/0")
    uninterrupted.advance(f"{tmp_path}/0", f"{tmp_path}/1", range(1, 2))
    expected = uninterrupted.advance(f"{tmp_path}/1", f"{tmp_path}/2", range(2, 3))
    assert (
        resumed.advance(f"{tmp_path}/1", f"{tmp_path}/again", range(2, 3)) == expected
    )
