"""Queries that apply each corpus operator to a full table, replacing long values with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.llm import ppm
from txnlab.llm.boilerplate import MAX_RATIO, MIN_PAGES, remove_boilerplate
from txnlab.llm.byte_bpe import encode_documents, load_ranks
from txnlab.llm.decontamination import find_leaks, flag_contaminated
from txnlab.llm.exact_dedup import find_exact_duplicates
from txnlab.llm.frames import text_or_empty
from txnlab.llm.language_id import identify_languages, train_language_model
from txnlab.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from txnlab.llm.repeated_passages import WINDOW_WORDS, remove_repeated_passages
from txnlab.llm.simhash import find_near_duplicates
from txnlab.llm.token_counts import count_tokens
from txnlab.sources.tables import read_table, ensure_min_partitions

CONTEXT_LIMIT = 4096

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {WINDOW_WORDS - 1} FOLLOWING
    ) AS passage
    FROM words
), judged AS (
    SELECT doc_id, word, place,
           place + {WINDOW_WORDS - 1} <= n AND count(*) OVER (PARTITION BY passage) > 1 AS recurs
    FROM windows
), marked AS (
    SELECT *, bool_or(recurs) OVER (
        PARTITION BY doc_id ORDER BY place ROWS {WINDOW_WORDS - 1} PRECEDING
    ) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

SOURCE_BOILERPLATE_SQL = rf"""
WITH pages AS (
    SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS n_pages
    FROM documents
), lines AS (
    SELECT doc_id, source, n_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM pages
), bare AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS core
    FROM lines
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, core) AS n FROM bare
), judged AS (
    SELECT *, core <> '' AND n >= {MIN_PAGES} AND n / n_pages > {MAX_RATIO} AS removed FROM counted
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS n_lines_removed,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report which items matched."""
    docs = _read_documents(spark, data_dir)
    leaks = find_leaks(
        ensure_min_partitions(docs), read_table(spark, data_dir, "benchmark")
    )
    return flag_contaminated(docs, leaks)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained without the 25% ``held_out`` fold."""
    docs = ensure_min_partitions(_read_documents(spark, data_dir))
    held_out = _in_fold(2, n_folds=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    languages = F.array_join("languages.lang", ",").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context limit."""
    docs = ensure_min_partitions(_read_documents(spark, data_dir))
    docs_with_size = docs.withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    over_limit = (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit")
    return count_tokens(docs_with_size).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        ensure_min_partitions(_read_documents(spark, data_dir))
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the member to keep."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token IDs and of the bytes they decode to."""
    docs = ensure_min_partitions(_read_documents(spark, data_dir))
    return encode_documents(docs, load_ranks(), packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with PPM and unigram models trained without the 20% ``held_out`` fold."""
    docs = ensure_min_partitions(_read_documents(spark, data_dir))
    held_out = _in_fold(1, n_folds=5)
    model = ppm.train_ppm(docs.filter(~held_out))
    return ppm.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def source_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate and return line counts and a digest of each remaining text."""
    cleaned = remove_boilerplate(_read_documents(spark, data_dir), F.col("source"))
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_lines_removed", digest)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the core recognizers' kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clustered = find_near_duplicates(
        ensure_min_partitions(_read_documents(spark, data_dir))
    )
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
