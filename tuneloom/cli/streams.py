"""CLI commands for streaming jobs. Each monitors a directory for new Parquet files."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tuneloom.cli import options as opt
from tuneloom.cli.options import command
from tuneloom.operators.generation import ReplyGenerator
from tuneloom.sources.tables import SCHEMAS
from tuneloom.streaming import pairs, requests, training_logs
from tuneloom.streaming.runner import JobFolder, read_file_stream

_INTERVAL = {
    "--interval": {
        "help": 'keep running, with a batch every "1 minute" or so; else stop when caught up'
    }
}


@command("input", "output", options=_INTERVAL)
def stream_first_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally deduplicate Q&A pairs, keeping the first row for each question."""
    return pairs.track_first_rows(*_set_up_stream(spark, args, "qa_pairs")).wait()


@command("input", "output", "fit-on", options=_INTERVAL | opt.PROMPT_OPTIONS)
def stream_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append incoming Q&A pairs to chat files, filtered by IQR fences fitted on a table of training answers."""
    fences = pairs.fit_answer_fences(spark.read.parquet(args.fit_on))
    return pairs.export_chats(
        *_set_up_stream(spark, args, "qa_pairs"), fences, args.system_prompt
    ).wait()


@command(
    "input", "output", options=_INTERVAL | opt.TOKENIZER_OPTIONS | opt.RENDERING_OPTIONS
)
def stream_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenize and label incoming CSV records."""
    tokenizer = opt.tokenizer(spark, args)
    settings = opt.build_dataset_settings(args)
    return pairs.tokenize_records(
        *_set_up_stream(spark, args, "csv_records"), tokenizer, settings
    ).wait()


@command("input", "output", options=_INTERVAL)
def stream_intake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute daily counts of missing values and short answers in incoming Q&A pairs."""
    return pairs.profile_intake(*_set_up_stream(spark, args, "qa_pairs")).wait()


@command("input", "output", options=_INTERVAL)
def stream_curves(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the loss curves of all runs."""
    return training_logs.track_curves(*_set_up_stream(spark, args, "train_log")).wait()


@command("input", "output", options=_INTERVAL | opt.EARLY_STOPPING_OPTIONS)
def stream_stops(spark: SparkSession, args: Namespace) -> DataFrame:
    """Track each run's early stopping signal and best checkpoint."""
    return training_logs.watch_early_stopping(
        *_set_up_stream(spark, args, "train_log"), args.patience
    ).wait()


@command(
    "input", "output", options=_INTERVAL | opt.MODEL_OPTIONS | opt.SAMPLING_OPTIONS
)
def stream_replies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate replies for incoming requests."""
    generator = ReplyGenerator(
        *opt.load_model_and_tokenizer(spark, args), opt.sampling(args)
    )
    return requests.answer_arrivals(
        *_set_up_stream(spark, args, "chat_requests"), generator
    ).wait()


def _set_up_stream(
    spark: SparkSession, args: Namespace, table: str
) -> tuple[DataFrame, JobFolder]:
    return read_file_stream(spark, args.input, SCHEMAS[table]), JobFolder(
        args.output, args.interval
    )
