"""Command-line interface for txnlab jobs. Paths may be on any file system accessible to Spark."""

import argparse
import dataclasses
import logging
import re
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from txnlab.functions.prompts import TEMPLATES, ChatTemplate
from txnlab.learning.encodings import CARD_FIELDS, PROMPT_LINES
from txnlab.learning.model import Classifier, load_model
from txnlab.learning.trainer import SCHEDULE, Schedule
from txnlab.operators.batching import (
    CHECKPOINT_EVERY,
    DEFAULT_LAYOUT,
    PHASE_EPOCHS,
    BatchLayout,
)
from txnlab.operators.examples import load_templates
from txnlab.operators.ordering import SEED
from txnlab.operators.splitting import DEFAULT_RATIOS
from txnlab.operators.tokenizing import MAX_SEQ_LEN
from txnlab.plans.balance import DATASETS, DEFAULT_DATASET, balance_csv
from txnlab.plans.batches import write_training_batches
from txnlab.plans.deliveries import balance_files, prepare_files
from txnlab.plans.full_run import RunSettings, run_pipeline
from txnlab.plans.prepare import prepare_csv, prepare_phased_csv
from txnlab.plans.reports import log_table
from txnlab.plans.score import score_table
from txnlab.plans.split import split_csv
from txnlab.plans.text_phases import train_phases_on_texts
from txnlab.plans.train import train_model, train_phases
from txnlab.schemas import CARD_COLUMNS, REQUEST_COLUMNS
from txnlab.session import build_session
from txnlab.sources.csv_tables import write_csv
from txnlab.sources.datasets import read_dataset
from txnlab.sources.deliveries import validate_files
from txnlab.sources.tables import read_stream
from txnlab.sources.vocabulary import CHATML_MARKERS, END_OF_TEXT, load_vocabulary
from txnlab.streaming.balancing import start_balancing
from txnlab.streaming.serving import start_serving_requests

log = logging.getLogger(__name__)

_ENCODINGS = {"fields": CARD_FIELDS, "text": PROMPT_LINES}

_ARGUMENTS = {
    "source": {"help": "headed CSV of labelled transactions, as a file or a folder"},
    "files": {
        "help": "Parquet table of delivered files: file_id, file_name, header_text"
    },
    "records": {"help": "Parquet table of their records: record_id, file_id, raw_text"},
    "prepared": {"help": "folder of a prepared dataset"},
    "incoming": {"help": "Parquet table of unlabelled transactions"},
    "inbox": {"help": "folder where Parquet files arrive"},
    "state": {"help": "folder for what the stream needs to carry on"},
    "output": {"help": "folder for the result"},
    "backup": {"help": "folder for a copy of the original, which is written only once"},
    "checkpoints": {"help": "folder for training checkpoints"},
    "model": {"help": "folder of the saved model"},
    "tokenizer": {"help": "the base model's tokenizer.json, on this machine"},
    "--dataset": {
        "choices": DATASETS,
        "default": DEFAULT_DATASET,
        "help": "kind of CSV",
    },
    "--flag": {"help": "name of the 0/1 column, for a CSV of any other kind"},
    "--key": {"nargs": "+", "help": "unique columns of such a CSV, if it has any"},
    "--single-line": {
        "dest": "multi_line",
        "action": "store_false",
        "help": "promise that no value holds a line feed, so that many tasks can read one file",
    },
    "--template": {
        "default": "chatml",
        "help": f"{', '.join(TEMPLATES)}, or one of --templates",
    },
    "--templates": {
        "help": "Parquet table of your own templates: template_name and its markers"
    },
    "--ratios": {
        "type": float,
        "nargs": "+",
        "default": DEFAULT_RATIOS,
        "help": "share of each phase",
    },
    "--seed": {"type": int, "default": SEED, "help": "seed of every random choice"},
    "--epochs": {
        "type": int,
        "default": SCHEDULE.epochs,
        "help": "passes over the examples",
    },
    "--phase-epochs": {
        "type": int,
        "nargs": "+",
        "default": PHASE_EPOCHS,
        "help": "per phase",
    },
    "--learning-rate": {
        "type": float,
        "default": SCHEDULE.learning_rate,
        "help": "peak rate",
    },
    "--reads": {
        "choices": _ENCODINGS,
        "default": "fields",
        "help": "what a new model is shown",
    },
    "--start-from": {"help": "folder of a saved model to continue from"},
    "--resume": {
        "help": "a checkpoint's step or file to carry on from, or 'auto' for the latest"
    },
    "--steps-per-epoch": {
        "type": int,
        "default": SCHEDULE.steps_per_epoch,
        "help": "updates per epoch; with 0, each update takes exactly one batch per shard",
    },
    "--shards": {
        "type": int,
        "default": SCHEDULE.shards,
        "help": "fewest tasks of an update",
    },
    "--checkpoint-every": {
        "type": int,
        "default": CHECKPOINT_EVERY,
        "help": "in steps",
    },
    "--max-steps": {"type": int, "help": "stop after this step, to be resumed later"},
    "--batch-size": {
        "type": int,
        "default": DEFAULT_LAYOUT.batch_size,
        "help": "examples per batch",
    },
    "--max-seq-len": {
        "type": int,
        "default": MAX_SEQ_LEN,
        "help": "tokens kept per example",
    },
    "--pad-token": {
        "default": END_OF_TEXT,
        "help": "token that batches are padded with",
    },
    "--every": {"help": "keep running at this interval, such as '30 seconds'"},
}

Command = Callable[[SparkSession, argparse.Namespace], None]

_TRAINING_OPTIONS = "--learning-rate --batch-size --steps-per-epoch --shards --seed"

# Matches the error Spark reports when a job rejects a record inside a task.
_USER_ERROR_PATTERN = re.compile(r"\[USER_RAISED_EXCEPTION\] (.*?) SQLSTATE", re.DOTALL)

_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def _register_command(usage: str) -> Callable[[Command], Command]:
    """Register a subcommand from a usage string: its name followed by ``_ARGUMENTS`` keys."""
    name, *arguments = usage.split()

    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command(
    "balance source output backup --dataset --flag --key --seed --single-line"
)
def _balance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Balance and shuffle a CSV, keeping all fraud rows and undersampling clean rows to match."""
    flag_col, key_cols = (args.flag, args.key) if args.flag else DATASETS[args.dataset]
    balance_csv(
        spark,
        args.source,
        args.output,
        args.backup,
        flag_col,
        key_cols,
        args.seed,
        args.multi_line,
    )


@_register_command("split source output --ratios --seed --single-line")
def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a CSV into one CSV per training phase, stratified by class."""
    summary = split_csv(
        spark, args.source, args.output, args.ratios, args.seed, args.multi_line
    )
    log_table(f"{args.output}/summary", summary)


@_register_command("prepare source output --template --templates --single-line")
def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one chat-formatted example for each transaction in a CSV."""
    prepare_csv(
        spark, args.source, args.output, _get_template(spark, args), args.multi_line
    )


@_register_command(
    "prepare-phases source output --template --templates --ratios --seed --single-line"
)
def _prepare_phases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Balance and split a CSV, then write the examples for each phase."""
    template = _get_template(spark, args)
    prepare_phased_csv(
        spark,
        args.source,
        args.output,
        template,
        args.ratios,
        args.seed,
        args.multi_line,
    )


@_register_command("check-files files records output")
def _check_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a CSV report of invalid records and missing columns for each delivered file."""
    write_csv(
        validate_files(*_read_delivered_files(spark, args)).orderBy("file_id"),
        args.output,
    )


@_register_command("balance-files files records output --seed")
def _balance_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Balance the classes in each delivered file independently."""
    report_df = balance_files(
        *_read_delivered_files(spark, args), args.output, args.seed
    )
    write_csv(report_df.orderBy("file_id"), f"{args.output}/report")


@_register_command("prepare-files files records output --template --templates")
def _prepare_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write examples for each delivered file that has both label columns."""
    prepare_files(
        *_read_delivered_files(spark, args), args.output, _get_template(spark, args)
    )


@_register_command(
    "batches prepared tokenizer output --phase-epochs --batch-size --max-seq-len --pad-token --seed"
)
def _batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tokenize, shuffle and pad prepared phases for an external trainer."""
    write_training_batches(
        read_dataset(spark, args.prepared),
        args.output,
        load_vocabulary(args.tokenizer, CHATML_MARKERS),
        args.phase_epochs,
        BatchLayout(args.batch_size),
        args.max_seq_len,
        args.pad_token,
        args.seed,
    )


@_register_command(
    f"train prepared checkpoints model --epochs {_TRAINING_OPTIONS} --reads --template --templates "
    "--start-from --resume --checkpoint-every --max-steps"
)
def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a classifier on a prepared dataset and save it."""
    untrained = Classifier.untrained(
        _ENCODINGS[args.reads], template=_get_template(spark, args)
    )
    train_model(
        spark,
        args.prepared,
        args.checkpoints,
        args.model,
        dataclasses.replace(_build_schedule(args), epochs=args.epochs),
        start=load_model(spark, args.start_from) if args.start_from else untrained,
        resume=args.resume,
        checkpoint_every=args.checkpoint_every,
        max_steps=args.max_steps,
    )


@_register_command(
    f"train-phases prepared checkpoints model --phase-epochs {_TRAINING_OPTIONS}"
)
def _train_phases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on prepared phases sequentially, resuming after any completed phases."""
    paths = args.prepared, args.checkpoints, args.model
    train_phases(spark, *paths, _build_schedule(args), args.phase_epochs)


@_register_command(
    f"train-texts source output --template --templates --ratios --phase-epochs {_TRAINING_OPTIONS}"
)
def _train_texts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare a CSV and run phased training using only its chat-formatted text."""
    settings = _build_schedule(args), args.ratios, args.phase_epochs
    train_phases_on_texts(
        spark, args.source, _get_template(spark, args), args.output, *settings
    )


@_register_command("score incoming model output")
def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict transaction labels with a saved model."""
    score_table(
        read_dataset(spark, args.incoming, required=()), args.model, args.output
    )


@_register_command("serve inbox model output --every")
def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Serve chat-completion requests streamed from an input directory."""
    requests_df = read_stream(spark, args.inbox, REQUEST_COLUMNS)
    start_serving_requests(
        requests_df, args.model, args.output, args.every
    ).awaitTermination()


@_register_command("balance-stream inbox state output --seed --every")
def _balance_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a balanced dataset of labelled transactions streamed from an input directory."""
    transactions_df = read_stream(spark, args.inbox, CARD_COLUMNS)
    options = {"seed": args.seed, "every": args.every, "dataset": args.output}
    start_balancing(transactions_df, args.state, **options).awaitTermination()


@_register_command(
    "run source incoming output --template --templates --ratios --phase-epochs --learning-rate "
    "--seed"
)
def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the end-to-end pipeline from a raw CSV to scored transactions."""
    settings = RunSettings(
        args.source,
        args.incoming,
        _get_template(spark, args),
        args.ratios,
        args.phase_epochs,
        args.learning_rate,
        args.seed,
    )
    log_table("Stages", run_pipeline(spark, settings, args.output))


def _get_template(spark: SparkSession, args: argparse.Namespace) -> ChatTemplate:
    templates = TEMPLATES
    if args.templates:
        templates_df = read_dataset(spark, args.templates, required=["template_name"])
        templates = load_templates(
            templates_df.filter(templates_df["template_name"] == args.template)
        )
    if args.template not in templates:
        raise ValueError(f"there is no chat template named {args.template!r}")
    return templates[args.template]


def _build_schedule(args: argparse.Namespace) -> Schedule:
    return Schedule(
        learning_rate=args.learning_rate,
        batch_size=args.batch_size,
        seed=args.seed,
        steps_per_epoch=args.steps_per_epoch or None,
        shards=args.shards,
    )


def _read_delivered_files(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    files_df = read_dataset(
        spark, args.files, required=["file_id", "file_name", "header_text"]
    )
    return files_df, read_dataset(
        spark, args.records, required=["record_id", "file_id", "raw_text"]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnlab", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Log the error and return 1 if the job rejects its input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txnlab").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    except (PySparkException, Py4JJavaError) as error:
        user_error_match = _USER_ERROR_PATTERN.search(str(error))
        if not user_error_match:
            raise
        log.error("%s", user_error_match[1])
        return 1
    return 0
