"""Shared CLI options and helpers that build objects from parsed arguments."""

import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tuneloom import defaults
from tuneloom.functions.chat import DEFAULT_TEMPLATE, ChatTemplate
from tuneloom.models.adapters import apply_adapter
from tuneloom.models.base import Model
from tuneloom.models.function_model import FunctionModel
from tuneloom.models.table_model import TableModel
from tuneloom.models.tokenizers import FileTokenizer, Tokenizer, VocabularyTokenizer
from tuneloom.models.training import Schedule
from tuneloom.operators.generation import SamplingSettings
from tuneloom.plans.datasets import DatasetSettings
from tuneloom.sources.tables import SCHEMAS

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | str]
#: Maps each flag to its keyword arguments for `ArgumentParser.add_argument`.
Options = dict[str, dict]

PERIOD_OPTIONS: Options = {
    "--period": {
        "action": "append",
        "default": [],
        "metavar": "COLUMN[=month]",
        "help": "an unmarked column that counts periods since 1970, such as day, week or a pandas code like Q-MAR",
    }
}
PROMPT_OPTIONS: Options = {"--system-prompt": {"default": defaults.SYSTEM_PROMPT}}
SEED_OPTIONS: Options = {
    "--seed": {"type": int, "default": defaults.SPLIT_SEED, "help": "seed of the split"}
}
TEMPLATE_OPTIONS: Options = {
    f"--{name.replace('_', '-')}": {
        "default": value,
        "type": lambda text: text.replace("\\n", "\n"),
        "metavar": "TEXT",
        "help": f"part of the chat format, with \\n for a line feed; by default {value!r}",
    }
    for name, value in vars(DEFAULT_TEMPLATE).items()
}
RENDERING_OPTIONS: Options = (
    PROMPT_OPTIONS
    | TEMPLATE_OPTIONS
    | {"--max-tokens": {"type": int, "default": defaults.MAX_TOKENS}}
)
TOKENIZER_OPTIONS: Options = {
    "--tokenizer": {
        "required": True,
        "metavar": "PATH",
        "help": "a .json tokenizer file or a vocabulary table",
    },
    "--add-markers": {
        "action": "store_true",
        "help": "give the format's markers ids of their own in a tokenizer file",
    },
}
BASE_MODEL_OPTIONS: Options = {
    "--weights": {"required": True, "metavar": "PATH", "help": "a table of logits"},
    "--vocab": {"required": True, "metavar": "PATH", "help": "a vocabulary table"},
    "--model": {"help": "the model to use, if the weights hold several"},
}
MODEL_OPTIONS: Options = {
    **{
        flag: kwargs | {"required": False}
        for flag, kwargs in (BASE_MODEL_OPTIONS | TOKENIZER_OPTIONS).items()
    },
    "--adapter": {"metavar": "PATH", "help": "an adapter that finetune has saved"},
    "--model-factory": {
        "metavar": "MODULE:FUNCTION",
        "help": "loads your own model on an executor; needs --tokenizer",
    },
    "--batch-size": {
        "type": int,
        "default": defaults.MODEL_BATCH_SIZE,
        "help": "sequences per call of your own model",
    },
}
SAMPLING_OPTIONS: Options = TEMPLATE_OPTIONS | {
    "--max-new-tokens": {"type": int, "default": defaults.MAX_NEW_TOKENS},
    "--temperature": {"type": float, "default": defaults.TEMPERATURE},
    "--top-p": {"type": float, "default": defaults.TOP_P},
}
EARLY_STOPPING_OPTIONS: Options = {
    "--patience": {"type": int, "default": defaults.PATIENCE}
}


def build_schedule_options(default: Schedule) -> Options:
    step_defaults = {
        "--max-steps": default.max_steps,
        "--eval-steps": default.eval_steps,
    }
    return {
        flag: {"type": int, "default": value} for flag, value in step_defaults.items()
    } | EARLY_STOPPING_OPTIONS


@dataclass(frozen=True)
class Command:
    run: CommandHandler
    options: Options

    def configure(self, parser: ArgumentParser) -> None:
        parser.set_defaults(run=self.run)
        for flag, kwargs in self.options.items():
            parser.add_argument(flag, **kwargs)


def command(
    *path_flags: str, options: Options | None = None
) -> Callable[[CommandHandler], Command]:
    """Declare a subcommand named after the decorated function, with a required option for each of `path_flags`."""
    path_options = {
        f"--{flag}": {"required": True, "metavar": "PATH"} for flag in path_flags
    }
    return lambda handler: Command(handler, path_options | (options or {}))


def read(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the Parquet files at `path` using the schema declared for `table`."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def periods(args: Namespace) -> dict[str, str]:
    return {
        name: frequency or "month"
        for name, _, frequency in (spec.partition("=") for spec in args.period)
    }


def template(args: Namespace) -> ChatTemplate:
    return ChatTemplate(
        **{name: getattr(args, name) for name in vars(DEFAULT_TEMPLATE)}
    )


def build_dataset_settings(args: Namespace) -> DatasetSettings:
    seed = getattr(args, "seed", defaults.SPLIT_SEED)
    return DatasetSettings(
        args.system_prompt, template(args), args.max_tokens, seed=seed
    )


def tokenizer(spark: SparkSession, args: Namespace) -> Tokenizer:
    if args.tokenizer.endswith(".json"):
        return FileTokenizer.from_file(
            spark, args.tokenizer, template(args).markers() if args.add_markers else ()
        )
    return VocabularyTokenizer.from_table(read(spark, "token_vocab", args.tokenizer))


def base_model(spark: SparkSession, args: Namespace) -> TableModel:
    # Weights saved by `train` contain a single model and have no `model_name` column.
    weights_df = read(spark, "model_weights", args.weights).fillna(
        {"model_name": "model"}
    )
    models = TableModel(weights_df, read(spark, "token_vocab", args.vocab))
    if args.model and models.named(args.model).weights.isEmpty():
        raise ValueError(f"{args.weights} holds no model named {args.model!r}")
    return models.named(args.model) if args.model else models


def load_model_and_tokenizer(
    spark: SparkSession, args: Namespace
) -> tuple[Model, Tokenizer]:
    custom_model_args = [args.model_factory, args.tokenizer]
    table_model_args = [args.weights, args.vocab]
    if all(custom_model_args) and not any([*table_model_args, args.adapter]):
        factory = args.model_factory
        return FunctionModel(
            factory, lambda: pkgutil.resolve_name(factory)(), args.batch_size
        ), tokenizer(spark, args)
    if any(custom_model_args) or not all(table_model_args):
        raise ValueError(
            "give either --weights and --vocab, or --model-factory and --tokenizer"
        )
    base = base_model(spark, args)
    return (
        apply_adapter(base, spark.read.parquet(args.adapter)) if args.adapter else base
    ), base.tokenizer


def sampling(args: Namespace) -> SamplingSettings:
    return SamplingSettings(
        args.max_new_tokens, args.temperature, args.top_p, template=template(args)
    )


def build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.max_steps, args.eval_steps, args.patience)
