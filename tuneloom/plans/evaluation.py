"""Model evaluation on a CSV test set."""

from pyspark.sql import DataFrame, SparkSession

from tuneloom.models.base import Model
from tuneloom.models.tokenizers import Tokenizer
from tuneloom.operators.scoring import mean_loss
from tuneloom.operators.tokenizing import tokenize
from tuneloom.plans.datasets import DatasetSettings
from tuneloom.sources.csv_records import (
    complete_pairs,
    read_parsed_records,
    rejected_records,
)
from tuneloom.sources.parquet import write_parquet
from tuneloom.sources.versions import publish
from tuneloom.validation import require_paths


def evaluate_on_csv(
    spark: SparkSession,
    csv_path: str,
    quarantine_path: str,
    model: Model,
    tokenizer: Tokenizer,
    settings: DatasetSettings = DatasetSettings(),
) -> DataFrame:
    """Return each model's mean per-token loss on the rendered pairs, quarantining malformed and incomplete records."""
    require_paths(csv_path=csv_path, quarantine_path=quarantine_path)
    records = read_parsed_records(spark, csv_path)
    publish(rejected_records(records), quarantine_path, write_parquet)
    rendered = settings.render(complete_pairs(records))
    return mean_loss(
        tokenize(rendered, tokenizer, max_tokens=settings.max_tokens), model
    )
