"""Training data queries: splitting, tokenization, labelling, batching and sequence packing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.defaults import CLEAN_FIRST_HOLDOUTS, MAX_TOKENS
from tuneloom.models.tokenizers import FileTokenizer
from tuneloom.operators.batching import (
    pad_in_batches,
    shuffle_epochs,
    filter_and_truncate_examples,
)
from tuneloom.operators.packing import (
    compare_with_padding,
    pack_examples,
    unpack_examples,
)
from tuneloom.operators.rendering import render_pairs, render_requests
from tuneloom.operators.splitting import assign_splits
from tuneloom.operators.tokenizing import (
    label_conversations,
    report_truncation,
    tokenize,
)
from tuneloom.plans import datasets
from tuneloom.queries.inputs import load_public_tokenizer, load_tokenizer
from tuneloom.runtime.scratch import scratch_path
from tuneloom.sources.tables import (
    PAIR_PERIODS,
    read_repartitioned_table,
    read_table,
    table_path,
)


def build_sft_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rendered and packed splits from CSV pairs, and return each example's split and pack assignment."""
    source_path = table_path(data_dir, "csv_records")
    output_dir = scratch_path(spark, "packed")
    dataset = datasets.build_packed_dataset(
        spark, source_path, output_dir, load_tokenizer(spark, data_dir), with_text=True
    )
    return unpack_examples(dataset.packs, "record_id", "split", carry=["text"])


def build_masked_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-split and tokenize the published dataset, with labels on the answer tokens only."""
    source_path = table_path(data_dir, "qa_dataset")
    output_dir = scratch_path(spark, "labelled")
    dataset_dir = datasets.build_labelled_dataset(
        spark,
        source_path,
        output_dir,
        load_tokenizer(spark, data_dir),
        file_format="parquet",
    )
    df = spark.read.schema(datasets.MASKED_SCHEMA).parquet(dataset_dir)
    return df.select(
        "pair_id", "split", "input_ids", "attention_mask", "labels", "has_labels"
    )


def build_masked_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build shuffled, padded batches of token IDs, masks and answer-only labels from the published dataset."""
    source_path = table_path(data_dir, "qa_dataset")
    output_dir = scratch_path(spark, "batches")
    batches_dir = datasets.build_labelled_batches(
        spark,
        source_path,
        output_dir,
        load_tokenizer(spark, data_dir),
        file_format="parquet",
    )
    df = spark.read.schema(datasets.BATCH_SCHEMA).parquet(batches_dir)
    return df.select("pair_id", "split", *df.drop("pair_id", "split").columns)


def raw_to_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Go from raw pairs to packed shards in one restartable job, and show where each example went."""
    source_path = table_path(data_dir, "qa_pairs")
    output_dir = scratch_path(spark, "shards")
    shards_dir = datasets.build_shards_from_raw(
        spark,
        source_path,
        output_dir,
        load_tokenizer(spark, data_dir),
        periods=PAIR_PERIODS,
    )
    return unpack_examples(datasets.read_packs(spark, shards_dir), "row_id", "split")


def split_train_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dataset exactly 80/20 into train and validation sets."""
    pairs = read_table(spark, data_dir, "qa_dataset")
    return assign_splits(pairs, "pair_id", CLEAN_FIRST_HOLDOUTS).select(
        "pair_id", "split"
    )


def split_train_val_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dataset into train, validation and test sets with exact row counts, in a ratio of about 75/15/10."""
    return assign_splits(read_table(spark, data_dir, "qa_dataset"), "pair_id").select(
        "pair_id", "split"
    )


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the shuffle order, batches and optimizer steps for three training epochs."""
    examples = filter_and_truncate_examples(read_table(spark, data_dir, "token_rows"))
    return shuffle_epochs(examples.filter(col("split_name") == "train"), "example_id")


def tokenize_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the rendered dataset, truncate to the maximum sequence length, and keep each token's offset."""
    rendered = render_pairs(read_repartitioned_table(spark, data_dir, "qa_dataset"))
    tokens = tokenize(
        rendered, load_tokenizer(spark, data_dir), lists=("input_ids", "starts")
    )
    return tokens.select("pair_id", "input_ids", "starts", "n_tokens", "truncated")


def tokenize_subword(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Tokenize documents with a tokenizer file, defaulting to the public byte-level tokenizer (50,257 tokens)."""
    tokenizer = (
        FileTokenizer.from_file(spark, tokenizer_file)
        if tokenizer_file
        else load_public_tokenizer()
    )
    tokens = tokenize(
        read_repartitioned_table(spark, data_dir, "documents"),
        tokenizer,
        max_tokens=max_tokens,
    )
    return tokens.select("doc_id", "input_ids", "n_tokens", "truncated")


def response_only_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label conversations so that only the assistant's turns count towards the loss."""
    return label_conversations(
        read_table(spark, data_dir, "conversations"), load_tokenizer(spark, data_dir)
    )


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total tokens and answer tokens lost to truncation in each split."""
    pairs = read_repartitioned_table(spark, data_dir, "qa_dataset").dropna(
        subset=["question", "answer"]
    )
    return report_truncation(
        render_pairs(pairs), load_tokenizer(spark, data_dir), by="split_name"
    )


def pad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the tokenized examples in each split, and right-pad each batch."""
    examples = filter_and_truncate_examples(read_table(spark, data_dir, "token_rows"))
    padded = pad_in_batches(examples, order=["example_id"], by=["split_name"])
    return padded.select(
        "example_id", "split_name", "batch_no", "padded_ids", "attention_mask"
    )


def encode_prompt_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize pending requests, batch them in arrival order, and left-pad each batch."""
    requests = read_table(spark, data_dir, "chat_requests").filter(
        col("user_input").isNotNull()
    )
    prompts = render_requests(requests.dropDuplicates(["request_id"]))
    tokens = tokenize(prompts, load_tokenizer(spark, data_dir), text="prompt")
    padded = pad_in_batches(tokens, order=["requested_at", "request_id"], side="left")
    return padded.select(
        "request_id", "batch_no", "padded_ids", "attention_mask", "truncated"
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each split's tokenized examples up to the maximum sequence length. No example spans multiple packs."""
    return pack_examples(
        filter_and_truncate_examples(read_table(spark, data_dir, "token_rows")),
        "example_id",
        "split_name",
    )


def packing_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the efficiency of sequence packing and padded batching, to decide whether to pack."""
    examples = filter_and_truncate_examples(read_table(spark, data_dir, "token_rows"))
    return compare_with_padding(examples, "example_id", "split_name")
