"""Schemas and readers for the tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tuneloom.sources.parquet import repartition_if_needed

SCHEMAS = {
    "qa_pairs": (
        "row_id bigint, question string, answer string, topic string, "
        "asked_month bigint, rating double, collected_at timestamp"
    ),
    "qa_dataset": "pair_id bigint, split_name string, question string, answer string",
    "csv_records": "record_id bigint, file_name string, raw_text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, html string",
    "token_rows": "example_id bigint, split_name string, input_ids array<bigint>",
    "token_vocab": "token_id bigint, piece string, is_special boolean",
    "model_weights": "model_name string, prev_id bigint, next_id bigint, logit double",
    "chat_requests": (
        "request_id bigint, requested_at timestamp, instruction string, user_input string, max_new_tokens int"
    ),
    "model_outputs": (
        "output_id bigint, prompt_id bigint, model_name string, "
        "finished_at timestamp, output_ids array<bigint>"
    ),
    "training_runs": (
        "run_id bigint, recipe string, base_model string, learning_rate double, started_at timestamp"
    ),
    "train_log": "log_id bigint, run_id bigint, step bigint, epoch double, loss double, eval_loss double",
    "trainer_states": "state_id bigint, run_id bigint, saved_at timestamp, state_json string",
}

#: The columns of `qa_pairs` stored as period ordinals (periods since 1970), mapped to their frequencies.
PAIR_PERIODS = {"asked_month": "month"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, repartitioning if needed for expensive per-row work such as word counting or tokenization."""
    return repartition_if_needed(read_table(spark, data_dir, name))
