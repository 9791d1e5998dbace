"""Model training, evaluation and inference queries."""

from pyspark.sql import DataFrame, SparkSession

from tuneloom.functions.tokens import truncate
from tuneloom.operators.rendering import render_pairs
from tuneloom.operators.scoring import mean_loss, score_examples
from tuneloom.operators.tokenizing import label_answers
from tuneloom.plans.evaluation import evaluate_on_csv
from tuneloom.plans.inference import run_batch_inference
from tuneloom.plans.training import finetune_on_csv, train_from_token_rows
from tuneloom.queries.inputs import load_models
from tuneloom.runtime.scratch import scratch_path
from tuneloom.sources.tables import read_repartitioned_table, read_table, table_path


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's mean loss per token on the CSV pairs."""
    source_path = table_path(data_dir, "csv_records")
    quarantine_dir = scratch_path(spark, "quarantine")
    models = load_models(spark, data_dir)
    return evaluate_on_csv(spark, source_path, quarantine_dir, models, models.tokenizer)


def split_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's mean loss per token on each split of the tokenized examples."""
    return mean_loss(
        _read_truncated_token_rows(spark, data_dir),
        load_models(spark, data_dir),
        by=["split_name"],
    )


def example_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's loss per example, to identify which examples improved with fine-tuning."""
    return score_examples(
        _read_truncated_token_rows(spark, data_dir),
        load_models(spark, data_dir),
        "example_id",
    )


def response_only_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's mean loss on answer tokens only, per dataset split."""
    pairs = read_repartitioned_table(spark, data_dir, "qa_dataset").dropna(
        subset=["question", "answer"]
    )
    models = load_models(spark, data_dir)
    return mean_loss(
        label_answers(render_pairs(pairs), models.tokenizer), models, by=["split_name"]
    )


def batch_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch inference on all pending requests with the fine-tuned model."""
    requests = read_table(spark, data_dir, "chat_requests")
    model = load_models(spark, data_dir).named("tuned")
    return run_batch_inference(
        requests, scratch_path(spark, "inference"), model, model.tokenizer
    )


def train_next_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-token model on tokenized examples, and return the checkpoint with the lowest validation loss."""
    examples = read_repartitioned_table(spark, data_dir, "token_rows")
    vocab = read_table(spark, data_dir, "token_vocab")
    return train_from_token_rows(examples, vocab, scratch_path(spark, "training")).model


def finetune_chat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune a base model adapter on the packed CSV pairs with early stopping, and return the best checkpoint."""
    base_model = load_models(spark, data_dir).named("base")
    return finetune_on_csv(
        spark,
        table_path(data_dir, "csv_records"),
        scratch_path(spark, "tuning"),
        base_model,
    ).model


def _read_truncated_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned_table(spark, data_dir, "token_rows").withColumn(
        "input_ids", truncate("input_ids")
    )
