"""Preparation jobs that write labelled transactions as chat-formatted training examples.

A prepared dataset contains each example's ``text`` and ``label``, plus the fields rendered in the
text. Language models train on the text and tabular models on the fields; neither rereads the CSV.
"""

import itertools
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.prompts import CAPTIONS, CHATML, ChatTemplate
from txnlab.operators.examples import select_examples, with_text, with_text_per_template
from txnlab.operators.labelling import with_label
from txnlab.operators.ordering import SEED
from txnlab.operators.splitting import DEFAULT_RATIOS, balance_and_split, phase_numbers
from txnlab.plans.reports import report_label_counts
from txnlab.schemas import LABEL_COLUMNS, TRANSACTION_KEY, require_columns
from txnlab.session import override_conf
from txnlab.sources.csv_tables import read_csv
from txnlab.sources.datasets import (
    read_dataset,
    write_dataset,
    write_dataset_parts,
    write_whole_dataset_in_parts,
)
from txnlab.sources.outputs import PartitionSpec, partition_path, require_disjoint_paths
from txnlab.sources.workspace import temp_parquet_table

# Each task keeps one file open per template in a scan, and each file buffers one row group.
TEMPLATES_PER_SCAN = 8
_ROW_GROUP_BYTES = 16 * 2**20


def read_labelled_csv(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read the required label columns and any available prompt columns from a transaction CSV."""
    df = read_csv(spark, path, {"amount": "double", "is_fraud": "double"}, multi_line)
    require_columns(df, LABEL_COLUMNS, path)
    return df.select(
        *(name for name in [*CAPTIONS, *LABEL_COLUMNS] if name in df.columns)
    )


def prepare_csv(
    spark: SparkSession,
    source: str,
    output: str,
    template: ChatTemplate = CHATML,
    multi_line: bool = True,
) -> DataFrame:
    """Write one example per transaction in the ``source`` CSV and return the written dataset."""
    require_disjoint_paths(spark, output, source)
    labelled_df = with_label(read_labelled_csv(spark, source, multi_line))
    write_dataset(select_examples(with_text(labelled_df, template)), output)
    prepared_df = read_dataset(spark, output)
    report_label_counts(prepared_df, output)
    return prepared_df


def prepare_phased_csv(
    spark: SparkSession,
    source: str,
    output: str,
    template: ChatTemplate = CHATML,
    ratios: Sequence[float] = DEFAULT_RATIOS,
    seed: int = SEED,
    multi_line: bool = True,
) -> DataFrame:
    """Balance and split a raw CSV, write the examples partitioned by phase, and return them."""
    require_disjoint_paths(spark, output, source)
    phases = phase_numbers(ratios)
    transactions_df = read_labelled_csv(spark, source, multi_line)
    require_columns(transactions_df, TRANSACTION_KEY, source)
    with temp_parquet_table(transactions_df) as staged_df:
        phased_df = balance_and_split(with_label(staged_df), ratios, seed)
        examples_df, partitions = _phase_examples(phased_df, phases, template)
        write_whole_dataset_in_parts(examples_df, output, ["phase"], partitions)
    prepared_df = read_dataset(spark, output)
    report_label_counts(prepared_df, output, ["phase"])
    return prepared_df


def write_phase_examples(
    phased_df: DataFrame,
    output: str,
    phases: Iterable[int],
    template: ChatTemplate = CHATML,
) -> None:
    """Write examples for ``phases`` to ``output/phase=N``, leaving other partitions untouched."""
    examples_df, partitions = _phase_examples(phased_df, phases, template)
    write_dataset_parts(examples_df, output, ["phase"], partitions)


def _phase_examples(
    phased_df: DataFrame, phases: Iterable[int], template: ChatTemplate
) -> tuple[DataFrame, list[PartitionSpec]]:
    phases = list(phases)
    # The writer needs each task's rows sorted by phase. Sort before adding text, which makes the
    # rows much larger.
    sorted_df = phased_df.filter(F.col("phase").isin(phases)).sortWithinPartitions(
        "phase"
    )
    examples_df = select_examples(with_text(sorted_df, template), keep=["phase"])
    return examples_df, [{"phase": phase} for phase in phases]


def template_dataset_path(output: str, name: str) -> str:
    """Return the partition path where :func:`prepare_for_templates` writes a template's dataset."""
    return partition_path(output, template=_encode_folder_name(name))


def prepare_for_templates(
    labelled_df: DataFrame, templates: Mapping[str, ChatTemplate], output: str
) -> DataFrame:
    """Write one dataset per named template and return their union.

    Rows are written directly to their template's file, with no sort or shuffle. ``labelled_df`` is
    scanned once per batch of ``TEMPLATES_PER_SCAN`` templates, and each batch's partitions are
    overwritten together.
    """
    spark = labelled_df.sparkSession
    if not templates:
        return _template_examples(labelled_df, templates).drop("template")
    # The texts are highly repetitive, so Zstandard compresses them much better than Snappy.
    options = {"compression": "zstd", "parquet.block.size": _ROW_GROUP_BYTES}
    # Spark falls back to sorting as soon as a task reaches this number of open files.
    with override_conf(
        spark, "spark.sql.maxConcurrentOutputFileWriters", TEMPLATES_PER_SCAN + 1
    ):
        for batch in itertools.batched(templates.items(), TEMPLATES_PER_SCAN):
            examples_df = _template_examples(labelled_df, dict(batch))
            partitions = [{"template": _encode_folder_name(name)} for name, _ in batch]
            write_dataset_parts(examples_df, output, ["template"], partitions, options)
    return spark.read.parquet(
        *(template_dataset_path(output, name) for name in templates)
    )


def _template_examples(
    labelled_df: DataFrame, templates: Mapping[str, ChatTemplate]
) -> DataFrame:
    names_by_folder = F.map_from_entries(
        F.array(
            *(
                F.struct(F.lit(_encode_folder_name(name)), F.lit(name))
                for name in templates
            )
        ).cast("array<struct<folder: string, name: string>>")
    )
    templates_by_folder = {
        _encode_folder_name(name): template for name, template in templates.items()
    }
    rendered_df = with_text_per_template(labelled_df, templates_by_folder)
    named_df = rendered_df.withColumn(
        "template_name", names_by_folder[F.col("template")]
    )
    return select_examples(named_df, keep=["template", "template_name"])


def _encode_folder_name(name: str) -> str:
    """Encode ``name`` as a unique, filesystem-safe name, e.g. ``caf+C3+A9`` for ``café``."""
    return quote(name, safe="").replace("%", "+") or "+"
