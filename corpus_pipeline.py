"""Corpus pipeline: language filtering, boilerplate removal, dedup, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output
is materialized as Parquet and read back as the next stage's ``docs``, so losing an executor only
recomputes part of one stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.llm.boilerplate import remove_boilerplate
from txnlab.llm.byte_bpe import encode_documents, load_ranks
from txnlab.llm.decontamination import drop_contaminated, find_leaks
from txnlab.llm.frames import materialize, text_or_empty
from txnlab.llm.language_id import filter_by_language_score, train_language_model
from txnlab.llm.simhash import drop_near_duplicates
from txnlab.sources.tables import read_table, ensure_min_partitions
from txnlab.sources.workspace import scratch_dir


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on labelled documents and drop texts with no dominant language.

    Texts that are null, empty or have no letters are dropped. A null ``lang`` only excludes a row
    from training; if no row is labelled, all rows are kept. Duplicates are kept or dropped together.
    """
    docs = ensure_min_partitions(docs)
    return filter_by_language_score(docs, train_language_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across documents of a ``source`` and recompute ``n_chars``.

    Boilerplate-only documents are dropped. Null and empty texts are unchanged, and rows with a null
    source form one site. Duplicates count as one page and are left for the next stage to remove.
    """
    # Pack the other columns into a struct so the operator's output columns cannot overwrite them.
    pages = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("given"), "text"
    )
    cleaned = remove_boilerplate(pages, F.col("given.source"), copies_count_once=True)
    cleaned = cleaned.filter(
        (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    updated = F.col("given").withField("text", F.col("text"))
    updated = updated.withField("n_chars", F.length("text").cast("long"))
    return cleaned.select(updated.alias("updated")).select("updated.*")


def deduplicate_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id in each group of exact or near duplicates.

    Null and empty texts count as duplicates of each other, as do identical rows. Null ids sort last.
    """
    return drop_near_duplicates(ensure_min_partitions(docs))


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains an item from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs,
        find_leaks(ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark")),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``to_same_text`` (whether the encoding round-trips).

    Null and empty texts produce no tokens. Duplicate rows get identical token ids.
    """
    encoded = encode_documents(ensure_min_partitions(docs), load_ranks(), decode=True)
    round_trips = F.col("decoded") == text_or_empty().cast("binary")
    return encoded.withColumn("to_same_text", round_trips).drop("decoded")


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", deduplicate_near_duplicates),
    ("benchmark_decontamination", decontaminate_documents),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final stage's output is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with scratch_dir(spark) as tmp_dir:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), name, tmp_dir)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
