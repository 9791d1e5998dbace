"""Loss curve, checkpoint and early stopping queries over all training runs."""

from pyspark.sql import DataFrame, SparkSession

from tuneloom.operators import training_log
from tuneloom.plans.metrics import (
    CurveTable,
    log_from_states,
    read_series,
    report_metrics,
)
from tuneloom.plans.retention import plan_retention
from tuneloom.runtime.scratch import scratch_path
from tuneloom.sources.tables import read_repartitioned_table, read_table


def training_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training, validation and combined loss series of all runs, and return the combined one."""
    report_dir = report_metrics(
        read_table(spark, data_dir, "train_log"), scratch_path(spark, "metrics")
    )
    return read_series(spark, f"{report_dir}/combined")


def train_loss_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log records that have a training loss and no validation loss."""
    log_df = read_table(spark, data_dir, "train_log")
    return log_df.filter(training_log.is_training_point()).select(
        "log_id", "run_id", "step", "loss"
    )


def eval_loss_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log records that have a validation loss."""
    log_df = read_table(spark, data_dir, "train_log")
    return log_df.filter(training_log.is_evaluation()).select(
        "log_id", "run_id", "step", "eval_loss"
    )


def loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each run's training and validation loss by step."""
    return training_log.curves(read_table(spark, data_dir, "train_log"))


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the step with the lowest validation loss in each run's full log."""
    return training_log.best_evaluations(read_table(spark, data_dir, "train_log"))


def early_stop_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the step at which each run would stop after three consecutive evaluations without improvement."""
    early_stop_df = training_log.early_stopping(
        read_table(spark, data_dir, "train_log")
    )
    return early_stop_df.select("run_id", "stop_step", "n_evals_used")


def prune_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each checkpoint is deleted if a run retains only two, always including the best and the latest."""
    return plan_retention(
        read_table(spark, data_dir, "train_log"), scratch_path(spark, "retention")
    ).lifetimes


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what early stopping would restore and save in each registered run."""
    runs = read_table(spark, data_dir, "training_runs")
    return training_log.summarize_runs(runs, read_table(spark, data_dir, "train_log"))


def train_eval_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each validation loss with the training loss as of that step to detect overfitting."""
    return training_log.evaluation_gaps(read_table(spark, data_dir, "train_log"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs within each recipe and base model to select the model to publish."""
    runs = read_table(spark, data_dir, "training_runs")
    return training_log.rank_runs(runs, read_table(spark, data_dir, "train_log"))


def loss_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps at which a run's training loss spikes or diverges."""
    return training_log.spikes(read_table(spark, data_dir, "train_log"))


def approx_loss_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate training loss quartiles across runs for each recipe and step."""
    runs = read_table(spark, data_dir, "training_runs")
    return training_log.loss_bands(runs, read_table(spark, data_dir, "train_log"))


def read_trainer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a flattened log from each run's latest valid trainer state file."""
    return log_from_states(
        read_repartitioned_table(spark, data_dir, "trainer_states"),
        scratch_path(spark, "quarantine"),
    )


def merge_train_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the loss curves, then use the trainer state files to backfill records the collector dropped."""
    table = CurveTable(spark, scratch_path(spark, "curves"))
    table.add_log(read_table(spark, data_dir, "train_log"))
    table.backfill(read_trainer_states(spark, data_dir))
    return table.read()
