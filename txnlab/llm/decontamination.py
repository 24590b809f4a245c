"""Detect benchmark items leaked into documents, verbatim or with changed numbers, names and units.

Documents and items are converted to templates, whose n-gram windows are joined on their hashes. The
windows shared by each document-item pair are then aligned and checked for slot consistency: where
the item repeats a name, number or unit, the document must repeat the same substitution.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from txnlab.llm.frames import (
    document_key,
    salted_join,
    materialize,
    get_column_type,
    unique_column_name,
    valid_utf8_text,
)
from txnlab.llm.hash_filter import build_bloom_filter
from txnlab.llm.templates import (
    KIND_MASK,
    NAME,
    WORD,
    Template,
    TokenReader,
    canonical_template,
    verbatim_template,
)
from txnlab.llm.texts import (
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
    window_hashes,
    window_starts,
)
from txnlab.schemas import require_columns
from txnlab.sources.workspace import scratch_dir

WINDOW_SIZE = 8
MIN_MATCHED = 13
MIN_CONSISTENCY = 0.8

# Shorter items, such as "What is 2 + 2?", are not evidence of contamination.
MIN_ITEM_TOKENS = 5

# Windows count as one occurrence if edits have shifted them by at most this many tokens.
_MAX_DRIFT = 16

_OCCURRENCE_TYPE = pa.struct(
    {
        "n_matched": pa.int64(),
        "n_verbatim": pa.int64(),
        "slot_consistency": pa.float64(),
        "n_changed_slots": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_SIZE,
    min_matched: int = MIN_MATCHED,
    min_consistency: float = MIN_CONSISTENCY,
    min_item_tokens: int = MIN_ITEM_TOKENS,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    An item matches if shared windows cover ``min_matched`` of its tokens (all of them for a shorter
    item), either verbatim or with a slot consistency of at least ``min_consistency``. Items with
    fewer than ``min_item_tokens`` tokens never match.

    The columns are ``key`` (containing ``doc_id``), ``item_id``, the item's ``coverage``, its token
    counts ``n_matched`` and ``n_verbatim``, ``slot_consistency``, ``n_changed_slots``, and the
    ``start`` and ``end`` token offsets in the document.
    """
    require_columns(docs, ["doc_id", "text"])
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    if min(window_size, min_item_tokens) < 1:
        raise ValueError("window_size and min_item_tokens must be at least 1")
    items_df = benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()

    with scratch_dir(docs.sparkSession) as temp_dir:
        item_windows_df = materialize(
            _extract_item_windows(items_df, min_item_tokens, window_size),
            "windows",
            temp_dir,
        )
        sizes = [
            row["size"] for row in item_windows_df.select("size").distinct().collect()
        ]
        doc_windows_df = materialize(
            _extract_document_windows(
                docs, sizes, build_bloom_filter(item_windows_df, "hash")
            ),
            "hits",
            temp_dir,
        )

        item_hits_df = item_windows_df.join(
            doc_windows_df.groupBy("hash").count(), "hash"
        )
        item_hits_df = item_hits_df.select(
            "hash", "count", "n_tokens", F.col("key").alias("item"), "window"
        )
        doc_windows_df = doc_windows_df.select(
            "hash", "key", F.col("window").alias("seen")
        )
        candidates_df = (
            salted_join(
                doc_windows_df,
                item_hits_df,
                "hash",
                "count",
                F.struct("key", "seen.start"),
            )
            .groupBy("key", "item", "n_tokens")
            .agg(F.collect_set(F.struct("seen", "window")).alias("pairs"))
        )

        @F.arrow_udf(from_arrow_type(pa.list_(_OCCURRENCE_TYPE)))
        def verify_candidates(pairs: pa.Array, n_tokens: pa.Array) -> pa.Array:
            occurrences = (
                _find_best_occurrence(
                    row_pairs.as_py(), min(length, min_matched), min_consistency
                )
                for row_pairs, length in zip(pairs, n_tokens.to_pylist(), strict=True)
            )
            return pa.array(occurrences, pa.list_(_OCCURRENCE_TYPE))

        leaks = candidates_df.withColumn(
            "leak", F.explode(verify_candidates("pairs", "n_tokens"))
        ).select(
            "key",
            F.col("item.doc_id").alias("item_id"),
            (F.col("leak.n_matched") / F.col("n_tokens")).alias("coverage"),
            "leak.*",
        )
        return materialize(leaks, "leaks")


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the highest-coverage leak for each row of ``docs``.

    Ties go to the smallest ``item_id``. Null and empty texts are clean, and null, empty and very
    short items never match. Duplicate rows are preserved, ids may be null, and other columns are
    ignored. With an empty benchmark, every document is clean.
    """
    detail_cols = ["item_id", "coverage", "slot_consistency", "n_changed_slots"]
    top_leak = F.min(F.struct((-F.col("coverage")).alias("rank"), *detail_cols))
    top_leaks_df = leaks.groupBy("key").agg(top_leak.alias("leak"))
    return (
        docs.select(document_key().alias("key"))
        .join(top_leaks_df, "key", "left")
        .select(
            "key.doc_id",
            F.isnotnull("leak").alias("contaminated"),
            *(f"leak.{name}" for name in detail_cols),
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`flag_contaminated` flags, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    leak_keys_df = leaks.select(F.col("key").alias(key_col))
    return (
        docs.withColumn(key_col, document_key())
        .join(leak_keys_df, key_col, "left_anti")
        .drop(key_col)
    )


def _extract_item_windows(
    items_df: DataFrame, min_size: int, window_size: int
) -> DataFrame:
    """Extract all windows of each item. An item shorter than ``window_size`` forms one window."""

    def select_windows(
        template: Template,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for size in range(min(min_size, window_size), window_size + 1):
            starts, row_indices = window_starts(template.offsets, size)
            starts = starts[
                np.minimum(np.diff(template.offsets), window_size)[row_indices] == size
            ]
            yield size, starts, window_hashes(template.symbols, size, seed=size)[starts]

    return _extract_windows(items_df, select_windows)


def _extract_document_windows(
    docs: DataFrame, sizes: Sequence[int], might_contain: Callable
) -> DataFrame:
    """Extract the document windows whose hashes pass the Bloom filter of item windows."""

    def select_windows(
        template: Template,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for size in sizes:
            hashes = window_hashes(template.symbols, size, seed=size)
            starts = np.flatnonzero(might_contain(hashes))
            text_ends = template.offsets[
                np.searchsorted(template.offsets, starts, "right")
            ]
            starts = starts[starts + size <= text_ends]
            yield size, starts, hashes[starts]

    return _extract_windows(docs, select_windows)


def _extract_windows(docs: DataFrame, select_windows: Callable) -> DataFrame:
    """Return one row per selected window of each text's canonical and verbatim templates."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenize = TokenReader()
        for batch in rebatch_by_bytes(batches):
            tokens = tokenize(batch["text"])
            for template in (canonical_template(tokens), verbatim_template(tokens)):
                for selection in select_windows(template):
                    yield _build_window_batch(batch["key"], template, *selection)

    texts_df = docs.select(document_key().alias("key"), valid_utf8_text().alias("text"))
    return texts_df.mapInArrow(
        process_partition,
        f"key {get_column_type(texts_df, 'key')}, n_tokens long, size long, hash long,"
        " window struct<start:long,end:long,first_slot:long,slots:array<long>>",
    )


def _build_window_batch(
    keys: pa.Array,
    template: Template,
    size: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build a record batch of windows with their token offsets and slot values.

    Windows that are more than half slots would match any numeric table, so they are dropped and
    matched only through the verbatim template.
    """
    slot_positions = np.flatnonzero(template.values & KIND_MASK != WORD)
    first_slots = np.searchsorted(slot_positions, starts)
    n_slots = np.searchsorted(slot_positions, starts + size) - first_slots
    slot_values = template.values[
        slot_positions[concat_ranges(first_slots, n_slots)]
    ].view(np.int64)

    row_indices = np.searchsorted(template.offsets, starts, "right") - 1
    token_offsets = template.sources[template.offsets]
    window = {
        "start": template.sources[starts] - token_offsets[row_indices],
        "end": template.sources[starts + size] - token_offsets[row_indices],
        "first_slot": first_slots
        - np.searchsorted(slot_positions, template.offsets[row_indices]),
        "slots": pa.ListArray.from_arrays(lengths_to_offsets(n_slots), slot_values),
    }
    columns = {
        "key": keys.take(row_indices),
        "n_tokens": np.diff(token_offsets)[row_indices],
        "size": np.full(len(row_indices), size),
        "hash": hashes.view(np.int64),
        "window": pa.record_batch(window).to_struct_array(),
    }
    return pa.record_batch(columns).filter(2 * n_slots <= size)


def _find_best_occurrence(
    pairs: list[dict], min_matched: int, min_consistency: float
) -> list[dict]:
    """Return a list of the highest-coverage occurrence that meets the thresholds, if any."""
    pairs_by_shift = defaultdict(list)
    for pair in sorted(pairs, key=lambda pair: pair["seen"]["start"]):
        pairs_by_shift[pair["seen"]["start"] - pair["window"]["start"]].append(pair)

    def is_leak(occurrence: dict) -> bool:
        is_consistent = occurrence["slot_consistency"] >= min_consistency
        return occurrence["n_matched" if is_consistent else "n_verbatim"] >= min_matched

    occurrences = []
    drifts = sorted(range(-_MAX_DRIFT, _MAX_DRIFT + 1), key=abs)
    for shift in sorted(
        pairs_by_shift, key=lambda shift: (-len(pairs_by_shift[shift]), shift)
    ):
        if shift in pairs_by_shift:
            aligned = [
                pair
                for drift in drifts
                for pair in pairs_by_shift.pop(shift + drift, ())
            ]
            occurrences.append(_measure_occurrence(aligned))
    return sorted(
        filter(is_leak, occurrences), key=lambda occurrence: -occurrence["n_matched"]
    )[:1]


def _measure_occurrence(pairs: list[dict]) -> dict:
    """Compute match metrics for one occurrence. On conflicting slots, the first window is used."""
    item_positions = set()
    verbatim_positions = set()
    doc_positions = set()
    substitutions = {}
    for doc_window, item_window in (pair.values() for pair in pairs):
        item_positions.update(range(item_window["start"], item_window["end"]))
        doc_positions.update(range(doc_window["start"], doc_window["end"]))
        if not item_window["slots"]:
            verbatim_positions.update(range(item_window["start"], item_window["end"]))
        slot_pairs = zip(item_window["slots"], doc_window["slots"], strict=False)
        for slot_idx, slot_pair in enumerate(slot_pairs, item_window["first_slot"]):
            substitutions.setdefault(slot_idx, slot_pair)
    return {
        "n_matched": len(item_positions),
        "n_verbatim": len(verbatim_positions),
        "slot_consistency": (
            _count_consistent_slots(substitutions.values()) / len(substitutions)
            if substitutions
            else 1.0
        ),
        "n_changed_slots": sum(
            item_value != doc_value for item_value, doc_value in substitutions.values()
        ),
        "start": min(doc_positions),
        "end": max(doc_positions) + 1,
    }


def _count_consistent_slots(substitutions: Iterable[tuple[int, int]]) -> int:
    """Count the slots that follow a single value mapping, which must be one-to-one for names."""
    mapped_values, used_names, total = set(), set(), 0
    for (item_value, doc_value), count in sorted(
        Counter(substitutions).items(), key=lambda x: (-x[1], x[0])
    ):
        if item_value not in mapped_values and doc_value not in used_names:
            total += count
            mapped_values.add(item_value)
            if doc_value & KIND_MASK == NAME:
                used_names.add(doc_value)
    return total
