"""Parallel reader for large CSV files whose quoted values may contain newlines.

A line ends a record unless it ends inside quotes, which depends on all preceding lines. A first
pass summarizes how each file block changes the quote state, and folding over these summaries
identifies the blocks that start inside a quoted value. Each task then assembles its own lines into
records, and only the few records that span blocks are shuffled.
"""

import csv
import io
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.values import column

# Matches a line that ends inside quotes. A quote opens a value only at the start of a field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)

_BLOCK_KEY = ("_file", "_start")

Block = tuple[str, int]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as text lines, split across tasks according to file size."""
    return spark.read.text(path, lineSep="\n")


def reassemble_records(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Reassemble lines into raw ``_record`` values, dropping headers and keeping partition columns.

    The scan fails if a file's header does not match ``header``.
    """
    record = F.col("_record")
    partition_cols = [column(name) for name in lines.columns[1:]]
    block_lines = lines.select(
        *partition_cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("_record"),
    )
    quote_flags = {
        "_opens": record.contains('"') & record.rlike(_UNCLOSED_QUOTE_PATTERN),
        "_stays": ~record.contains('"')
        | F.concat(F.lit('"'), record).rlike(_UNCLOSED_QUOTE_PATTERN),
    }
    flagged_lines = _pin_input_splits(block_lines).withColumns(quote_flags)
    starts_in_quotes, ends_in_quotes = _find_cross_block_records(flagged_lines)

    def assemble(df: DataFrame) -> DataFrame:
        return _assemble_record_fragments(
            df, list(header), starts_in_quotes, ends_in_quotes
        )

    records = (
        assemble(flagged_lines)
        .filter(F.isnull("_origin"))
        .select(*partition_cols, "_record")
    )
    if starts_in_quotes:
        offsets = sorted({start for _, start in [*starts_in_quotes, *ends_in_quotes]})
        fragments = assemble(
            flagged_lines.filter(F.col("_start").isin(offsets))
        ).filter(F.isnotnull("_origin"))
        sorted_fragments = F.sort_array(F.collect_list(F.struct("_start", "_record")))[
            "_record"
        ]
        merged = fragments.groupBy(*partition_cols, "_file", "_origin").agg(
            F.array_join(sorted_fragments, "\n")
        )
        records = records.union(merged.drop("_file", "_origin"))
    stripped = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return records.filter(~record.isin("", "\r")).withColumn("_record", stripped)


def _pin_input_splits(scan: DataFrame) -> DataFrame:
    """Pin a scan's input splits, which Spark would recompute per job from the available cores."""
    spark = scan.sparkSession
    pinned_jdf = spark._jsparkSession.createDataFrame(
        scan._jdf.rdd(), scan._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def _find_cross_block_records(lines: DataFrame) -> tuple[dict[Block, int], set[Block]]:
    """Return the blocks that start mid-record and the blocks that end mid-record.

    Each block that starts mid-record is mapped to the offset of that record's first block.
    Collects one row per block to the driver, as many as the scan has tasks.
    """

    def fold_quote_state(in_quotes: bool) -> Column:
        def update_state(state: Column, line: Column) -> Column:
            quote_open = F.when(state["inside"], line["_stays"]).otherwise(
                line["_opens"]
            )
            return F.struct(
                quote_open.alias("inside"),
                (state["unbroken"] & quote_open).alias("unbroken"),
            )

        initial_state = F.struct(
            F.lit(in_quotes).alias("inside"), F.lit(in_quotes).alias("unbroken")
        )
        return F.aggregate("telling", initial_state, update_state)

    # One task reads each block sequentially, so the ID increases within a block on every attempt.
    numbered = lines.withColumn("_no", F.monotonically_increasing_id())
    transition = F.when(
        F.col("_opens") | ~F.col("_stays"), F.struct("_no", "_opens", "_stays")
    )
    blocks = numbered.groupBy(*_BLOCK_KEY).agg(
        F.sort_array(F.collect_list(transition)).alias("telling")
    )
    summaries = blocks.select(
        *_BLOCK_KEY, fold_quote_state(False), fold_quote_state(True)
    ).collect()

    starts_in_quotes, ends_in_quotes = {}, set()
    for (file, start, *end_states), next_block in pairwise(sorted(summaries)):
        end_state = end_states[(file, start) in starts_in_quotes]
        if end_state["inside"] and next_block["_file"] == file:
            ends_in_quotes.add((file, start))
            origin = starts_in_quotes[file, start] if end_state["unbroken"] else start
            starts_in_quotes[next_block[:2]] = origin
    return starts_in_quotes, ends_in_quotes


def _assemble_record_fragments(
    lines: DataFrame,
    header: list[str],
    starts_in_quotes: dict[Block, int],
    ends_in_quotes: set[Block],
) -> DataFrame:
    """Concatenate each block's lines into records.

    For a fragment of a cross-block record, ``_origin`` is the offset of the record's first block.
    """
    metadata = lines.drop("_opens", "_stays", "_record")
    metadata_cols = metadata.columns

    def compute_quote_states(batch: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
        opens_quote, stays_quoted = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("_opens", "_stays")
        )
        transition_indices = np.flatnonzero(opens_quote | ~stays_quoted)
        states = [in_quotes]
        for i in transition_indices:
            states.append(stays_quoted[i] if states[-1] else opens_quote[i])
        return np.repeat(states, np.diff([0, *transition_indices, len(batch)]))

    def concat_lines(
        batch: pa.RecordBatch, record_ends: np.ndarray, origin: int | None
    ) -> pa.RecordBatch:
        record_lines = pa.ListArray.from_arrays(
            np.append(0, record_ends), batch["_record"].cast(pa.string())
        )
        origins = pa.array([origin] + [None] * (len(record_ends) - 1), pa.int64())
        rows = batch.select(metadata_cols)[: len(record_ends)].append_column(
            "_origin", origins
        )
        return rows.append_column("_record", pc.binary_join(record_lines, "\n"))

    def read_block(
        block: Block, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        origin, buffer = starts_in_quotes.get(block), []
        in_quotes = origin is not None
        at_header = block[1] == 0
        for batch in batches:
            quote_states = compute_quote_states(batch, in_quotes)
            in_quotes = quote_states[-1]
            record_ends = np.flatnonzero(~quote_states) + 1 + sum(map(len, buffer))
            buffer.append(batch)
            if len(record_ends):
                batch = pa.concat_batches(buffer)
                records = concat_lines(batch, record_ends, origin)
                if at_header and parse_fields(records["_record"][0].as_py()) != header:
                    raise ValueError(
                        f"{block[0]} does not have the header {', '.join(header)}"
                    )
                yield records[int(at_header) :]
                origin = None
                buffer = [batch[record_ends[-1] :]]
                at_header = False
        if in_quotes:
            batch = pa.concat_batches(buffer)
            is_first_fragment = origin is None and block in ends_in_quotes
            yield concat_lines(
                batch, np.array([len(batch)]), block[1] if is_first_fragment else origin
            )

    def parse_fields(record: str) -> list[str]:
        return next(csv.reader(io.StringIO(record, newline="")), [])

    def get_block_key(batch: pa.RecordBatch) -> Block:
        return batch["_file"][0].as_py(), batch["_start"][0].as_py()

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = (pc.run_end_encode(batch[name]).run_ends for name in _BLOCK_KEY)
            yield from (
                batch[start:end] for start, end in pairwise([0, *np.union1d(*run_ends)])
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, block_batches in groupby(split_by_block(batches), get_block_key):
            yield from read_block(block, block_batches)

    return lines.mapInArrow(
        read_partition, metadata.schema.add("_origin", "long").add("_record", "string")
    )
