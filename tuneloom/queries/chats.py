"""Queries that render chats and extract replies from model output."""

from pyspark.sql import DataFrame, SparkSession

from tuneloom.functions.chat import first_reply, last_reply, marker_count
from tuneloom.operators.ordering import row_at
from tuneloom.operators.rendering import (
    render_pairs,
    render_parts,
    render_requests,
    render_turns,
)
from tuneloom.operators.replies import profile_replies, compare_model_replies
from tuneloom.operators.tokenizing import decode
from tuneloom.queries.inputs import load_tokenizer
from tuneloom.sources.tables import read_repartitioned_table, read_table


def build_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each pair in the dataset to system, user and assistant messages."""
    return render_pairs(read_table(spark, data_dir, "qa_dataset")).select(
        "pair_id", "messages"
    )


def render_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's messages and the training text rendered from them."""
    return render_pairs(read_table(spark, data_dir, "qa_dataset")).select(
        "pair_id", "messages", "text"
    )


def rendered_row_at(spark: SparkSession, data_dir: str, position: int = 3) -> DataFrame:
    """Return the training text at `position` in the dataset, as a spot check."""
    pair = row_at(read_table(spark, data_dir, "qa_dataset"), "pair_id", position)
    return render_pairs(pair).select("pair_id", "text")


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render full conversations with any number and order of roles."""
    return render_turns(read_table(spark, data_dir, "conversations"))


def render_conversation_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations of any length as numbered parts of up to 100 turns."""
    return render_parts(read_table(spark, data_dir, "conversations"))


def render_generation_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each distinct request's prompt, which ends with an open assistant header."""
    requests = read_table(spark, data_dir, "chat_requests").dropDuplicates(
        ["request_id"]
    )
    return render_requests(requests).select("request_id", "prompt")


def decode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct model output to text."""
    return _decode_distinct_outputs(spark, data_dir).select(
        "output_id", "decoded", "n_special", "n_unknown"
    )


def extract_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the replies after the first and last markers of each output, with a marker count to explain mismatches."""
    return _decode_distinct_outputs(spark, data_dir).select(
        "output_id",
        marker_count("decoded").alias("n_markers"),
        last_reply("decoded").alias("last_reply"),
        first_reply("decoded").alias("first_reply"),
    )


def last_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed text after the last marker in each output."""
    return _decode_distinct_outputs(spark, data_dir).select(
        "output_id", last_reply("decoded").alias("reply")
    )


def first_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untrimmed text after the first marker in each output."""
    return _decode_distinct_outputs(spark, data_dir).select(
        "output_id", first_reply("decoded").alias("reply")
    )


def compare_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the base and fine-tuned models' replies to each prompt."""
    return compare_model_replies(_decode_all_outputs(spark, data_dir))


def reply_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model's reply lengths with the same statistics used for the training answers."""
    return profile_replies(_decode_all_outputs(spark, data_dir))


def _decode_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(
        read_repartitioned_table(spark, data_dir, "model_outputs"),
        load_tokenizer(spark, data_dir),
    )


def _decode_distinct_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs = read_table(spark, data_dir, "model_outputs").dropDuplicates(["output_id"])
    return decode(outputs, load_tokenizer(spark, data_dir))
