"""CLI commands for batch jobs. Each returns a DataFrame to show or a string to print."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tuneloom import defaults
from tuneloom.cli import options as opt
from tuneloom.cli.options import command
from tuneloom.operators.training_log import to_log_records
from tuneloom.plans import datasets, training
from tuneloom.plans.analysis import analyse_pairs
from tuneloom.plans.deliveries import PreparedTable
from tuneloom.plans.evaluation import evaluate_on_csv
from tuneloom.plans.export import export_as_csv
from tuneloom.plans.inference import run_batch_inference
from tuneloom.plans.metrics import CurveTable, log_from_states, report_metrics
from tuneloom.plans.prepare import prepare_chat_files, prepare_prompt_files
from tuneloom.plans.retention import plan_retention
from tuneloom.queries.catalog import named_queries
from tuneloom.sources.parquet import write_parquet
from tuneloom.sources.versions import VersionedOutput, publish

_DATASET = opt.TOKENIZER_OPTIONS | opt.RENDERING_OPTIONS | opt.SEED_OPTIONS
_FORMAT = {"--format": {"choices": ["json", "csv", "parquet"], "default": "json"}}
_TUNING = (
    opt.BASE_MODEL_OPTIONS
    | opt.RENDERING_OPTIONS
    | opt.SEED_OPTIONS
    | opt.build_schedule_options(training.ADAPTER_SCHEDULE)
)
_BATCHING = {
    "--batch-size": {"type": int, "default": defaults.MASKED_BATCH_SIZE},
    "--pad-id": {"type": int, "default": defaults.PAD_ID},
}
_INSTALMENTS = {
    "--instalments": {
        "type": int,
        "default": 1,
        "help": "commit the replies in this many parts",
    }
}
_FILE_NAME = {
    "--file-name": {
        "metavar": "NAME",
        "help": "write just this one file, in the order of the source",
    }
}
_RETENTION = {
    "--store": {
        "metavar": "PATH",
        "help": "the folder that holds RUN/checkpoint-STEP; it is only listed",
    },
    "--save-steps": {"type": int, "default": defaults.SAVE_STEPS},
    "--limit": {"type": int, "default": defaults.CHECKPOINT_LIMIT},
}


@command(
    "input",
    "train",
    "val",
    "csv",
    options=opt.PERIOD_OPTIONS | opt.PROMPT_OPTIONS | opt.SEED_OPTIONS,
)
def prepare(spark: SparkSession, args: Namespace) -> str:
    """Clean raw Q&A pairs and write a CSV table plus train and validation chat files."""
    paths = args.input, args.train, args.val, args.csv
    prepared = prepare_chat_files(
        spark, *paths, opt.periods(args), args.system_prompt, args.seed
    )
    return "\n".join(prepared.folders.values())


@command("input", "train", "val", options=opt.PERIOD_OPTIONS | opt.SEED_OPTIONS)
def prepare_prompts(spark: SparkSession, args: Namespace) -> str:
    """Filter Q&A pairs by raw text length and write train and validation prompt/response files."""
    prepared = prepare_prompt_files(
        spark, args.input, args.train, args.val, opt.periods(args), args.seed
    )
    return "\n".join(prepared.folders.values())


@command("input", "output")
def analyse(spark: SparkSession, args: Namespace) -> str:
    """Profile raw Q&A pairs and write chart data for their length distributions."""
    return analyse_pairs(spark, args.input, args.output)


@command("input", "table")
def merge(spark: SparkSession, args: Namespace) -> str:
    """Idempotently merge raw Q&A files into the prepared table."""
    return (
        f"new files merged: {PreparedTable(spark, args.table).merge_files(args.input)}"
    )


@command("input", "output", options=opt.PERIOD_OPTIONS | _FILE_NAME)
def export_csv(spark: SparkSession, args: Namespace) -> str:
    """Export a Parquet table as CSV, formatting period columns as date strings."""
    export_as_csv(spark, args.input, args.output, opt.periods(args), args.file_name)
    return args.output


@command("input", "output", options=_DATASET)
def pack(spark: SparkSession, args: Namespace) -> str:
    """Build rendered splits and packed token sequences from CSV Q&A pairs."""
    tokenizer = opt.tokenizer(spark, args)
    settings = opt.build_dataset_settings(args)
    return datasets.build_packed_dataset(
        spark, args.input, args.output, tokenizer, settings
    ).folder


@command("input", "output", options=_DATASET | _FORMAT)
def label(spark: SparkSession, args: Namespace) -> str:
    """Tokenize a dataset directory, masking labels so that only answers contribute to the loss."""
    tokenizer = opt.tokenizer(spark, args)
    settings = opt.build_dataset_settings(args)
    return datasets.build_labelled_dataset(
        spark, args.input, args.output, tokenizer, settings, args.format
    )


@command("input", "output", options=_DATASET | _FORMAT | _BATCHING)
def batches(spark: SparkSession, args: Namespace) -> str:
    """Build shuffled, padded batches with answer-only labels from a dataset directory."""
    job_args = (
        args.input,
        args.output,
        opt.tokenizer(spark, args),
        opt.build_dataset_settings(args),
    )
    return datasets.build_labelled_batches(
        spark, *job_args, args.format, args.batch_size, args.pad_id
    )


@command("input", "output", options=_DATASET | opt.PERIOD_OPTIONS)
def shards(spark: SparkSession, args: Namespace) -> str:
    """Go from raw pairs to packed shards, reusing finished stages."""
    tokenizer = opt.tokenizer(spark, args)
    settings = opt.build_dataset_settings(args)
    return datasets.build_shards_from_raw(
        spark, args.input, args.output, tokenizer, settings, opt.periods(args)
    )


@command(
    "input",
    "vocab",
    "output",
    options=opt.build_schedule_options(training.NEXT_TOKEN_SCHEDULE),
)
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a next-token model on tokenized examples."""
    examples_df = opt.read(spark, "token_rows", args.input)
    vocab_df = opt.read(spark, "token_vocab", args.vocab)
    return training.train_from_token_rows(
        examples_df, vocab_df, args.output, opt.build_schedule(args)
    ).log


@command("input", "output", options=_TUNING)
def finetune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fine-tune a model with a low-rank adapter on CSV Q&A pairs."""
    base_model = opt.base_model(spark, args)
    settings = opt.build_dataset_settings(args)
    return training.finetune_on_csv(
        spark,
        args.input,
        args.output,
        base_model,
        settings,
        schedule=opt.build_schedule(args),
    ).log


@command("input", "quarantine", options=opt.MODEL_OPTIONS | opt.RENDERING_OPTIONS)
def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each model's loss on a CSV test set."""
    model, tokenizer = opt.load_model_and_tokenizer(spark, args)
    return evaluate_on_csv(
        spark,
        args.input,
        args.quarantine,
        model,
        tokenizer,
        opt.build_dataset_settings(args),
    )


@command(
    "input", "output", options=opt.MODEL_OPTIONS | opt.SAMPLING_OPTIONS | _INSTALMENTS
)
def generate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run batch inference on requests that have no stored reply."""
    requests_df, (model, tokenizer) = opt.read(
        spark, "chat_requests", args.input
    ), opt.load_model_and_tokenizer(spark, args)
    return run_batch_inference(
        requests_df, args.output, model, tokenizer, opt.sampling(args), args.instalments
    )


@command("input", "output")
def metrics(spark: SparkSession, args: Namespace) -> str:
    """Build loss series for plotting from a multi-run log or a log saved by train or finetune."""
    log_df = spark.read.parquet(args.input)
    return report_metrics(
        log_df if "run_id" in log_df.columns else to_log_records(log_df), args.output
    )


@command("log", "output", options=_RETENTION)
def retention(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find checkpoints that exceed each run's retention limit and list their directories for deletion."""
    plan = plan_retention(
        opt.read(spark, "train_log", args.log),
        args.output,
        args.save_steps,
        args.limit,
        args.store,
    )
    return (
        plan.lifetimes
        if plan.stored is None
        else plan.stored.groupBy("status").sum("n_bytes")
    )


@command("log", "states", "table", "quarantine")
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a training log into the loss curve table and backfill gaps from trainer state files."""
    table = CurveTable(spark, args.table)
    table.add_log(opt.read(spark, "train_log", args.log))
    table.backfill(
        log_from_states(opt.read(spark, "trainer_states", args.states), args.quarantine)
    )
    return table.read()


@command()
def queries(spark: SparkSession, args: Namespace) -> str:
    """List the named queries and their descriptions."""
    return "\n".join(
        f"{name:28}{query_fn.__doc__}" for name, query_fn in named_queries().items()
    )


@command(
    "data",
    options={
        "name": {"choices": named_queries(), "metavar": "NAME"},
        "--output": {"metavar": "PATH"},
    },
)
def query(spark: SparkSession, args: Namespace) -> DataFrame | str:
    """Run a named query against a data directory and show or publish the result."""
    result_df = named_queries()[args.name](spark, args.data)
    return publish(result_df, args.output, write_parquet) if args.output else result_df


@command("output")
def stale(spark: SparkSession, args: Namespace) -> str:
    """List an output's superseded and orphaned directories, which are safe to delete."""
    return "\n".join(VersionedOutput(spark, args.output).stale_folders())
