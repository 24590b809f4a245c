"""Substring deduplication: remove every passage that occurs more than once in a corpus.

1. Each sliding window of words has a minimizer (``anchor``), its n-gram with the smallest hash.
   Adjacent windows usually share one, and a window whose minimizer occurs once cannot repeat.
   Counting minimizers reduces the corpus to candidate spans, using a twelfth of the rows that
   counting windows would need.
2. The windows in those spans are counted. Repeated windows that always occur consecutively are
   merged into one passage, whose text is taken from its first occurrence.
3. Documents are hash-partitioned into small shards. Each shard builds an Aho-Corasick automaton from
   the passages whose first window it may contain, and scans all its documents with it. This bounds
   the automaton's size regardless of how many passages the corpus has.
"""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.llm.frames import (
    prepare_for_sharding,
    salted_join,
    materialize,
    get_column_type,
    valid_utf8_text,
    text_or_empty,
)
from txnlab.llm.hash_filter import build_bloom_filter
from txnlab.llm.texts import (
    Words,
    slice_by_bytes,
    coverage_mask,
    reduce_windows,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
    split_words,
    find_true_runs,
    utf8_view,
    window_hashes,
    window_starts,
)
from txnlab.schemas import require_columns
from txnlab.sources.workspace import scratch_dir

WINDOW_WORDS = 35
SHARD_BYTES = 2**19

# Passage bytes per automaton, each costing about 70 bytes. Shards over the limit use several automata.
_AUTOMATON_BYTES = 2**19

# A span has at most 2**_WINDOW_BITS windows, so a span ID and a window index pack into one long.
_WINDOW_BITS = 10

# Composite key that identifies a document even when IDs are null or duplicated.
_KEY = ["id_hash", "text_hash"]


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once.

    Returns, for each row, ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word index ranges
    (zero-based, end exclusive) and ``kept_text``, the remaining words joined by single spaces.

    All occurrences are removed, including the first and repeats within one document, so duplicate
    rows are all emptied. Words are compared without normalization; windows are counted by 96-bit
    hash. Nothing is removed from null, empty or short texts. IDs may be null, other columns are
    ignored, and empty input yields empty output.
    """
    require_columns(docs, ["doc_id", "text"])
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    docs, n_shards = prepare_for_sharding(docs, shard_bytes)
    shard = F.pmod(F.xxhash64(*_KEY), F.lit(n_shards)).alias("shard")
    docs = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "copy").alias("id_hash"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        valid_utf8_text().alias("text"),
    )
    with scratch_dir(docs.sparkSession) as folder:
        spans = materialize(
            _find_candidate_spans(docs, shard, window_words), "stretches", folder
        )
        passages = materialize(_find_repeated_passages(spans, window_words), "passages")
        routes = materialize(
            _build_shard_routes(spans, passages, window_words), "routes"
        )
    shard_passages = salted_join(
        routes, passages, "opening", "n_occurrences", F.col("shard")
    )

    return (
        docs.select(shard, "doc_id", "text")
        .groupBy("shard")
        .cogroup(shard_passages.select("shard", "passage").groupBy("shard"))
        .applyInArrow(
            _remove_passages_from_shard,
            f"doc_id {get_column_type(docs, 'doc_id')}, n_words long, n_removed long,"
            " removed array<struct<start:long,end:long>>, kept_text string",
        )
    )


def _find_unique_windows(docs: DataFrame, size: int) -> DataFrame:
    """Return each document's ``unique`` window ranges, whose minimizer occurs nowhere else."""
    ngram_size = -(-size // 3)

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = split_words(batch["text"])
            starts, row_indices = window_starts(words.offsets, size)
            ngram_hashes = window_hashes(words.hashes(), ngram_size)
            # Pack the position into the low 32 bits so that ties go to the leftmost n-gram.
            packed = ngram_hashes >> 32 << 32 | np.arange(
                len(ngram_hashes), dtype=np.uint64
            )
            window_minima = reduce_windows(packed, size - ngram_size + 1, np.minimum)
            minimizer_indices = (window_minima[starts] & 0xFFFFFFFF).view(np.int64)
            run_starts = np.flatnonzero(np.diff(minimizer_indices, prepend=-1))
            yield pa.record_batch(
                {
                    "anchor": ngram_hashes[minimizer_indices[run_starts]].view(
                        np.int64
                    ),
                    **{
                        name: batch[name].take(row_indices[run_starts]) for name in _KEY
                    },
                    "first": starts[run_starts]
                    - words.offsets[row_indices[run_starts]],
                    "length": np.diff(run_starts, append=len(starts)),
                }
            )

    location_cols = [*_KEY, "first", "length"]
    return (
        docs.select(*_KEY, "text")
        .mapInArrow(
            extract_minimizers,
            ", ".join(f"{name} long" for name in ["anchor", *location_cols]),
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            *(F.min(name).alias(name) for name in location_cols),
        )
        .filter("count = 1")
        .groupBy(_KEY)
        .agg(F.collect_list(F.struct("first", "length")).alias("unique"))
    )


def _find_candidate_spans(docs: DataFrame, shard: Column, size: int) -> DataFrame:
    """Return ``text``, ``shard`` and a span ID (``stretch``) for each run of windows that may repeat."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = split_words(batch["text"])
            unique = batch["unique"].flatten()
            unique_starts = (
                _text_start_offsets(words, batch["unique"])
                + unique.field("first").to_numpy()
            )
            is_candidate = np.zeros(len(words.values), bool)
            is_candidate[window_starts(words.offsets, size)[0]] = True
            is_candidate &= ~coverage_mask(
                len(is_candidate),
                unique_starts,
                unique_starts + unique.field("length").to_numpy(),
            )

            word_indices = concat_ranges(0, np.diff(words.offsets))
            starts, n_windows = find_true_runs(
                is_candidate, np.flatnonzero(word_indices % 2**_WINDOW_BITS == 0)
            )
            shards = batch["shard"].take(
                np.searchsorted(words.offsets, starts, "right") - 1
            )
            texts = words.excerpts(starts, n_windows + size - 1).joined()
            yield pa.record_batch({"shard": shards, "text": texts})

    return (
        docs.join(_find_unique_windows(docs, size), _KEY, "left")
        .select(shard, "text", "unique")
        .mapInArrow(extract_spans, "shard long, text string")
        .withColumn(
            "stretch", F.shiftleft(F.monotonically_increasing_id(), _WINDOW_BITS)
        )
    )


def _find_repeated_passages(spans: DataFrame, size: int) -> DataFrame:
    """Return each repeated ``passage``, its ``n_occurrences`` and its first window's hash (``opening``).

    A window is merged with the previous one if both have the same count and it is always preceded by
    the same word, since neither then occurs without the other. Every occurrence of a repeated window
    is therefore part of an occurrence of its whole passage.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = split_words(batch["text"])
            hashes, (starts, row_indices) = words.hashes(), window_starts(
                words.offsets, size
            )
            window_indices = starts - words.offsets[row_indices]
            yield pa.record_batch(
                {
                    "hash": window_hashes(hashes, size)[starts].view(np.int64),
                    "check": (window_hashes(hashes, size, seed=2)[starts] >> 32).view(
                        np.int64
                    ),
                    "place": batch["stretch"].to_numpy()[row_indices] + window_indices,
                    "before": np.where(
                        window_indices > 0, hashes[starts - 1].view(np.int64), 0
                    ),
                }
            )

    def merge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words, fields = (
                split_words(batch["text"]),
                batch["recurring"].flatten().flatten(),
            )
            window_indices, counts, same_prev_word = (
                field.to_numpy(zero_copy_only=False) for field in fields
            )
            starts = _text_start_offsets(words, batch["recurring"]) + window_indices
            is_continuation = (
                same_prev_word
                & (np.diff(starts, prepend=-2) == 1)
                & (window_indices > 0)
            )
            run_starts = np.flatnonzero(
                ~is_continuation | (np.diff(counts, prepend=0) != 0)
            )
            n_windows = np.diff(run_starts, append=len(starts))
            yield pa.record_batch(
                {
                    "opening": window_hashes(words.hashes(), size)[
                        starts[run_starts]
                    ].view(np.int64),
                    "n_occurrences": counts[run_starts],
                    "passage": words.excerpts(
                        starts[run_starts], n_windows + size - 1
                    ).joined(),
                }
            )

    window_index = F.col("place").bitwiseAND(2**_WINDOW_BITS - 1)
    window_struct = F.struct(window_index.alias("window_no"), "count", "bound")
    first_occurrences = (
        spans.select("stretch", "text")
        .mapInArrow(extract_windows, "hash long, check long, place long, before long")
        .groupBy("hash", "check")
        .agg(
            F.count("*").alias("count"),
            F.min("place").alias("place"),
            (F.min("before") == F.max("before")).alias("bound"),
        )
        .filter("count > 1")
        .groupBy((F.col("place") - window_index).alias("stretch"))
        .agg(F.sort_array(F.collect_list(window_struct)).alias("recurring"))
    )
    return (
        spans.join(first_occurrences, "stretch")
        .select("text", "recurring")
        .mapInArrow(merge_windows, "opening long, n_occurrences long, passage string")
    )


def _build_shard_routes(spans: DataFrame, passages: DataFrame, size: int) -> DataFrame:
    """Pair each ``shard`` with its window hashes that may match a passage's ``opening``."""
    might_contain = build_bloom_filter(passages, "opening")

    def probe_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = split_words(batch["text"])
            starts, row_indices = window_starts(words.offsets, size)
            hashes = window_hashes(words.hashes(), size)[starts]
            is_candidate = might_contain(hashes)
            shards = batch["shard"].take(row_indices[is_candidate])
            yield pa.record_batch(
                {"shard": shards, "opening": hashes[is_candidate].view(np.int64)}
            )

    return (
        spans.drop("stretch")
        .mapInArrow(probe_bloom_filter, "shard long, opening long")
        .distinct()
    )


def _remove_passages_from_shard(docs: pa.Table, passages: pa.Table) -> pa.Table:
    words = split_words(docs["text"].combine_chunks())
    passages = passages["passage"].combine_chunks()
    is_removed = np.zeros(len(words.values), bool)
    for chunk in slice_by_bytes(passages, _AUTOMATON_BYTES):
        is_removed |= coverage_mask(
            len(is_removed), *_find_occurrences(words, passages[chunk])
        )

    kept_words = Words(
        words.values.filter(~is_removed), lengths_to_offsets(~is_removed)[words.offsets]
    )
    starts, lengths = find_true_runs(is_removed, words.offsets)
    range_offsets = np.searchsorted(starts, words.offsets)
    starts -= np.repeat(words.offsets[:-1], np.diff(range_offsets))
    removed_ranges = pa.StructArray.from_arrays(
        [starts, starts + lengths], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(words.offsets - kept_words.offsets),
            "removed": pa.ListArray.from_arrays(range_offsets, removed_ranges),
            "kept_text": kept_words.joined(),
        }
    )


def _find_occurrences(
    words: Words, passages: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word indices of every passage occurrence.

    The automaton matches bytes. Padding passages and texts with spaces restricts it to whole words.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for passage in _pad_with_spaces(passages):
        automaton.add_word(passage)
    automaton.make_automaton()

    byte_offsets = words.byte_starts()
    texts = zip(
        _pad_with_spaces(words.joined()),
        byte_offsets[words.offsets[:-1]].tolist(),
        strict=True,
    )
    matches = (
        (start + end_index - length + 1, start + end_index)
        for text, start in texts
        for end_index, length in automaton.iter(text)
    )
    starts, ends = np.searchsorted(byte_offsets, np.fromiter(matches, (np.int64, 2))).T
    return starts, ends


def _pad_with_spaces(texts: pa.Array) -> Iterator[str]:
    data, offsets = utf8_view(texts)
    buffer = data.tobytes().decode("latin-1")
    return (
        f" {buffer[start:end]} "
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    )


def _text_start_offsets(words: Words, lists: pa.ListArray) -> np.ndarray:
    """Repeat each text's starting word offset once per element of that text's list."""
    return np.repeat(words.offsets[:-1], lists.value_lengths().fill_null(0))
