"""Apply one corpus operator to a Parquet table of documents, and store its whole result."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.llm.boilerplate import remove_boilerplate
from txnlab.llm.byte_bpe import encode_documents, load_ranks
from txnlab.llm.decontamination import find_leaks, flag_contaminated
from txnlab.llm.exact_dedup import find_exact_duplicates
from txnlab.llm.language_id import identify_languages, train_language_model
from txnlab.llm.personal_data import redact_personal_data
from txnlab.llm.ppm import score_documents, train_ppm
from txnlab.llm.repeated_passages import remove_repeated_passages
from txnlab.llm.simhash import find_near_duplicates
from txnlab.llm.token_counts import count_tokens
from txnlab.session import build_session
from txnlab.sources.datasets import read_dataset, write_dataset
from txnlab.sources.outputs import require_disjoint_paths


def _read_table_or_default(docs: DataFrame, path: str | None) -> DataFrame:
    return read_dataset(docs.sparkSession, path) if path else docs


# Each operator takes the documents and the path given with --using.
OPERATORS: dict[str, Callable[[DataFrame, str | None], DataFrame]] = {
    "leaks": lambda docs, path: flag_contaminated(
        docs, find_leaks(docs, _read_table_or_default(docs, path))
    ),
    "languages": lambda docs, path: identify_languages(
        docs, train_language_model(_read_table_or_default(docs, path))
    ),
    "count-tokens": count_tokens,
    "repeated-passages": lambda docs, _: remove_repeated_passages(docs),
    "exact-copies": lambda docs, _: find_exact_duplicates(docs),
    "encode": lambda docs, path: encode_documents(docs, load_ranks(path)),
    "score": lambda docs, path: score_documents(
        docs, train_ppm(_read_table_or_default(docs, path))
    ),
    "boilerplate": lambda docs, _: remove_boilerplate(docs, F.col("source")),
    "redact": lambda docs, _: redact_personal_data(docs),
    "near-copies": lambda docs, _: find_near_duplicates(docs),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the operator specified on the command line."""
    parser = argparse.ArgumentParser(prog="txnlab.llm", description=__doc__)
    parser.add_argument("operator", choices=OPERATORS)
    parser.add_argument("documents", help="Parquet table with doc_id and text")
    parser.add_argument("output", help="folder for the result")
    parser.add_argument(
        "--using",
        help="the benchmark table for leaks; other documents to learn from for languages and"
        " score; a vocabulary file for count-tokens and encode",
    )
    args = parser.parse_args(argv)
    if args.operator == "leaks" and not args.using:
        parser.error("leaks needs --using BENCHMARK")

    spark = SparkSession.getActiveSession() or build_session()
    require_disjoint_paths(
        spark, args.output, *filter(None, (args.documents, args.using))
    )
    docs = read_dataset(spark, args.documents)
    write_dataset(OPERATORS[args.operator](docs, args.using), args.output)


if __name__ == "__main__":
    main()
