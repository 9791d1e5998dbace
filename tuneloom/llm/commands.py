"""CLI commands for ``python -m tuneloom.llm``. Each reads and publishes Parquet unless noted otherwise."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.cli.options import Options, command
from tuneloom.llm import warc
from tuneloom.llm.classifier import (
    THRESHOLD,
    Classifier,
    Training,
    drop_low_scores,
    train_classifier,
    with_labels,
)
from tuneloom.llm.decontamination import Contamination, drop_contaminated
from tuneloom.llm.html import (
    BoostedTrees,
    extract_main_text,
    starter_model,
    train_extractor,
)
from tuneloom.llm.infilling import InfillingSettings, fill_in_middle
from tuneloom.llm.jaccard import Similarity, drop_near_duplicates
from tuneloom.llm.lines import LineRunStore, drop_frequent_lines
from tuneloom.llm.mixing import Mixture, mix_sources
from tuneloom.llm.quality import QualityRules, drop_low_quality, url_domain
from tuneloom.llm.repeats import MIN_REPEAT_BYTES, drop_repeats
from tuneloom.llm.search import Bm25, SearchIndex
from tuneloom.llm.secrets import RandomnessModel, labelled_samples, redact_secrets
from tuneloom.llm.sharding import write_shards
from tuneloom.sources.parquet import repartition_if_needed, write_parquet
from tuneloom.sources.versions import files_fingerprint, publish

_LABELLED = {"--labelled": {"metavar": "PATH", "help": "your own training rows"}}
_WEIGHTS = {
    "--weight": {"action": "append", "required": True, "metavar": "SOURCE=WEIGHT"}
}
_RUNS = {
    "--runs": {
        "metavar": "PATH",
        "help": "keep the line hashes here, to count lines across deliveries",
    }
}
_QUARANTINE = {
    "--quarantine": {
        "metavar": "PATH",
        "help": "list damaged records here and go on, instead of failing",
    }
}
_LABEL = {
    "--label": {
        "default": "quality",
        "metavar": "COLUMN",
        "help": "the column that is 1 for good documents",
    }
}
_SENTINELS = {
    "--sentinels": {
        "nargs": 3,
        "default": InfillingSettings().sentinels,
        "metavar": ("PREFIX", "MIDDLE", "SUFFIX"),
    }
}


def _build_options(defaults: object, *names: str) -> Options:
    values = {f"--{name.replace('_', '-')}": getattr(defaults, name) for name in names}
    return {
        flag: {"type": type(value), "default": value} for flag, value in values.items()
    }


@command("input", "output")
def archive_pages(spark: SparkSession, args: Namespace) -> str:
    """Store pages as WARC records in a new content-addressed archive."""
    warc.store_records(warc.page_records(_read_input(spark, args)), args.output)
    return args.output


@command("input", "output", options=_QUARANTINE)
def import_warc(spark: SparkSession, args: Namespace) -> str:
    """Import records from WARC files into a new content-addressed archive."""
    warc.store_records(warc.read_warc(spark, args.input, args.quarantine), args.output)
    return args.output


@command("input", "output")
def export_warc(spark: SparkSession, args: Namespace) -> str:
    """Export an archive to a new directory of WARC files with per-record compression."""
    warc.write_warc(warc.restore_records(spark, args.input), args.output)
    return args.output


@command("input", "output")
def export_pages(spark: SparkSession, args: Namespace) -> str:
    """Turn the HTML responses of an archive into pages for extract-text."""
    return publish(
        warc.record_pages(warc.restore_records(spark, args.input)),
        args.output,
        write_parquet,
    )


@command("output", options=_LABELLED)
def train_extraction(spark: SparkSession, args: Namespace) -> str:
    """Train a model that finds a page's main text, and save it for extract-text."""
    return _build_extractor(spark, args).save(spark, args.output)


@command(
    "input",
    "output",
    options=_LABELLED
    | {"--model": {"metavar": "PATH", "help": "one that was saved before"}},
)
def extract_text(spark: SparkSession, args: Namespace) -> str:
    """Replace each page's HTML with its main text. Missing doc_id and source columns default to its id and domain."""
    model = (
        BoostedTrees.load(spark, args.model)
        if args.model
        else _build_extractor(spark, args)
    )
    docs = extract_main_text(_read_input(spark, args), model).drop("html")
    fallbacks = {
        ("doc_id", "page_id"): col("page_id"),
        ("source", "url"): url_domain("url"),
    }
    missing_columns = {
        dst: expr
        for (dst, src), expr in fallbacks.items()
        if dst not in docs.columns and src in docs.columns
    }
    return publish(docs.withColumns(missing_columns), args.output, write_parquet)


@command(
    "input",
    "output",
    options=_build_options(QualityRules(), "min_words", "max_host_failure_rate"),
)
def filter_quality(spark: SparkSession, args: Namespace) -> str:
    """Drop short or repetitive documents, and all documents from low-quality sources."""
    rules = QualityRules(
        args.min_words, max_host_failure_rate=args.max_host_failure_rate
    )
    return publish(
        drop_low_quality(_read_input(spark, args), rules), args.output, write_parquet
    )


@command(
    "input", "labels", "output", options=_LABEL | _build_options(Training(), "cost")
)
def train_filter(spark: SparkSession, args: Namespace) -> str:
    """Train a classifier on labelled documents, and save it for apply-filter."""
    labelled_df = with_labels(
        _read_input(spark, args), spark.read.parquet(args.labels), args.label
    )
    return train_classifier(labelled_df, Training(cost=args.cost)).save(
        spark, args.output
    )


@command(
    "input",
    "model",
    "output",
    options={"--threshold": {"type": float, "default": THRESHOLD}},
)
def apply_filter(spark: SparkSession, args: Namespace) -> str:
    """Drop documents that a saved classifier scores below the threshold."""
    filtered_df = drop_low_scores(
        _read_input(spark, args), Classifier.load(spark, args.model), args.threshold
    )
    return publish(filtered_df, args.output, write_parquet)


@command("input", "output", options=_LABELLED)
def redact(spark: SparkSession, args: Namespace) -> str:
    """Replace passwords, keys and tokens with a placeholder."""
    docs = _read_input(spark, args)
    model = RandomnessModel.train(
        spark.read.parquet(args.labelled) if args.labelled else labelled_samples(docs)
    )
    return publish(redact_secrets(docs, model), args.output, write_parquet)


@command("input", "output", options=_RUNS)
def dedup_lines(spark: SparkSession, args: Namespace) -> str:
    """Deduplicate lines across documents, keeping each shared line in only one document."""
    run_store = LineRunStore(spark, args.runs) if args.runs else None
    deduped_df = drop_frequent_lines(
        _read_input(spark, args),
        run_store,
        delivery=files_fingerprint(spark, args.input),
    )
    return publish(deduped_df, args.output, write_parquet)


@command(
    "input",
    "output",
    options={"--min-bytes": {"type": int, "default": MIN_REPEAT_BYTES}},
)
def dedup_passages(spark: SparkSession, args: Namespace) -> str:
    """Remove every long passage that occurs more than once."""
    return publish(
        drop_repeats(_read_input(spark, args), args.min_bytes),
        args.output,
        write_parquet,
    )


@command(
    "input", "output", options=_build_options(Similarity(), "shingle_words", "percent")
)
def dedup_documents(spark: SparkSession, args: Namespace) -> str:
    """Keep one document from each cluster of exact and near duplicates."""
    deduped_df = drop_near_duplicates(
        _read_input(spark, args), Similarity(args.shingle_words, args.percent)
    )
    return publish(deduped_df, args.output, write_parquet)


@command(
    "input",
    "benchmark",
    "output",
    options=_build_options(Contamination(), "window_words", "percent", "pass_bytes"),
)
def decontaminate(spark: SparkSession, args: Namespace) -> str:
    """Drop documents contaminated with benchmark text."""
    rule = Contamination(args.window_words, args.percent, pass_bytes=args.pass_bytes)
    clean_df = drop_contaminated(
        _read_input(spark, args), spark.read.parquet(args.benchmark), rule
    )
    return publish(clean_df, args.output, write_parquet)


@command("input", "output", options=_build_options(Bm25(), "k1_tenths", "b_percent"))
def index(spark: SparkSession, args: Namespace) -> str:
    """Build a search index of the documents."""
    return SearchIndex.build(
        _read_input(spark, args), args.output, Bm25(args.k1_tenths, args.b_percent)
    ).path


@command("input", "index", "output", options={"--top": {"type": int, "default": 10}})
def search(spark: SparkSession, args: Namespace) -> str:
    """Retrieve the top-ranked documents from an index for each query row (item_id, text)."""
    results_df = SearchIndex.open(spark, args.index).search(
        _read_input(spark, args), args.top
    )
    return publish(results_df, args.output, write_parquet)


@command(
    "input",
    "output",
    options=_WEIGHTS | _build_options(Mixture(), "scale", "max_epochs", "seed"),
)
def mix(spark: SparkSession, args: Namespace) -> str:
    """Upsample or downsample the named sources so their word counts are proportional to the given weights."""
    weights = {
        source: float(weight)
        for source, _, weight in (spec.rpartition("=") for spec in args.weight)
    }
    mixed_df = mix_sources(
        _read_input(spark, args),
        Mixture(weights, args.scale, args.max_epochs, args.seed),
    )
    return publish(mixed_df, args.output, write_parquet)


@command(
    "input",
    "output",
    options=_build_options(
        InfillingSettings(), "percent", "spm_percent", "unit", "seed"
    )
    | _SENTINELS,
)
def infill(spark: SparkSession, args: Namespace) -> str:
    """Transform a fraction of the texts for fill-in-the-middle training."""
    settings = InfillingSettings(
        args.percent, args.spm_percent, args.unit, args.seed, tuple(args.sentinels)
    )
    return publish(
        fill_in_middle(_read_input(spark, args), settings), args.output, write_parquet
    )


@command(
    "input",
    "output",
    options={
        "--max-bytes": {
            "type": int,
            "help": "by default 16 MiB to 1 GiB, by the corpus",
        }
    },
)
def shard(spark: SparkSession, args: Namespace) -> str:
    """Write documents to a new directory of size-limited shards."""
    write_shards(_read_input(spark, args), args.output, args.max_bytes)
    return args.output


def _build_extractor(spark: SparkSession, args: Namespace) -> BoostedTrees:
    return (
        train_extractor(spark.read.parquet(args.labelled))
        if args.labelled
        else starter_model()
    )


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    return repartition_if_needed(spark.read.parquet(args.input))
