"""Queries that read, validate, prepare and balance delivered CSV files, and export to CSV."""

from pyspark.sql import DataFrame, SparkSession

from txnlab.plans.deliveries import balance_files, load_records, prepare_files
from txnlab.plans.split import split_csv
from txnlab.queries import sql_fragments as sql
from txnlab.queries.sampling import balance_classes, split_summary_sql
from txnlab.schemas import CARD_COLUMNS
from txnlab.sources.csv_tables import read_csv, write_csv
from txnlab.sources.deliveries import validate_files
from txnlab.sources.tables import read_cards, read_table, ensure_min_partitions
from txnlab.sources.workspace import new_temp_path


def _read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    files_df = read_table(spark, data_dir, "csv_files")
    return files_df, ensure_min_partitions(read_table(spark, data_dir, "csv_records"))


def _fields(record_col: str) -> str:
    field_pattern = '("(?:[^"]|"")*"|[^",]*)'
    return f"""CASE WHEN regexp_full_match({record_col}, '{field_pattern}(,{field_pattern})*') THEN [
        if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all({record_col} || ',', '{field_pattern},', 1)
    ] END"""


def _field_sql(name: str) -> str:
    return sql.null_if_missing(f"fields[list_position(names, '{name}')]")


_NUMERIC = [name for name, dtype in CARD_COLUMNS.items() if dtype != "string"]
_TYPED = ", ".join(
    f'{sql.parse_decimal(_field_sql(name)) if name in _NUMERIC else _field_sql(name)} AS "{name}"'
    for name in CARD_COLUMNS
)
_ALL_NUMBERS = " AND ".join(
    f"({_field_sql(name)} IS NULL OR {name} IS NOT NULL)" for name in _NUMERIC
)
_CARD_NAMES = ", ".join(f'"{name}"' for name in CARD_COLUMNS)

_PARSED = f"""
    unmarked AS (SELECT *, regexp_replace(header_text, '^\ufeff', '') AS header FROM csv_files),
    named AS (SELECT *, coalesce({_fields("header")}, []) AS names FROM unmarked),
    headers AS (
        SELECT *,
               [c FOR c IN [{sql.quote_literals(*CARD_COLUMNS)}] IF NOT list_contains(names, c)] AS lacks,
               list_has_all(names, ['is_fraud', 'fraud_type']) AS can_prepare
        FROM named
    ),
    cut AS (
        SELECT *, {_fields("raw_text")} AS fields
        FROM csv_records JOIN headers USING (file_id) WHERE raw_text <> ''
    ),
    typed AS (SELECT *, {_TYPED} FROM cut),
    parsed AS (
        SELECT *, coalesce(len(fields) <= len(names) AND {_ALL_NUMBERS}, false) AS good FROM typed
    )
"""


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with differing headers into one typed table, quarantining invalid records."""
    return load_records(
        *_read_deliveries(spark, data_dir), new_temp_path(spark, "loaded")
    )


READ_CSV_RECORDS_SQL = (
    f"WITH {_PARSED} SELECT record_id, file_id, {_CARD_NAMES} FROM parsed WHERE good"
)


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's column count, valid and invalid record counts, and missing columns."""
    return validate_files(*_read_deliveries(spark, data_dir))


VALIDATE_CSV_FILES_SQL = f"""
    WITH {_PARSED}
    SELECT file_id, h.file_name, CAST(len(h.names) AS INT) AS n_columns,
           count(*) FILTER (good) AS n_good, count(*) FILTER (NOT good) AS n_bad,
           coalesce(array_to_string(h.lacks, ','), '') AS absent_columns, h.can_prepare
    FROM headers h LEFT JOIN parsed USING (file_id)
    GROUP BY file_id, h.file_name, h.names, h.lacks, h.can_prepare
"""


def prepare_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return training examples for every delivered file that has both label columns."""
    prepared_df = prepare_files(
        *_read_deliveries(spark, data_dir), new_temp_path(spark, "prepared-files")
    )
    return prepared_df.select("record_id", "file_id", "label", "text")


PREPARE_CSV_FILES_SQL = f"""
    WITH {_PARSED},
    slugged AS (SELECT *, {sql.SLUG} AS slug FROM parsed WHERE good AND can_prepare),
    labelled AS (
        SELECT *, if(trunc(is_fraud) <> 0, {sql.SLUG_LABEL}, 'CLEAN') AS label FROM slugged
    )
    SELECT record_id, file_id, label, {sql.chatml(question=sql.narrative("lacks"))} AS text
    FROM labelled
"""


def balance_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance each delivered file and return its status: ``ok`` or the reason it was skipped."""
    return balance_files(
        *_read_deliveries(spark, data_dir), new_temp_path(spark, "balanced-files")
    )


BALANCE_CSV_FILES_SQL = f"""
    WITH {_PARSED},
    flags AS (
        SELECT file_id, if(
            list_contains(names, 'is_fraud'), is_fraud, {sql.parse_decimal(_field_sql("isFraud"))}
        ) AS flag
        FROM parsed WHERE good
    ),
    counted AS (
        SELECT file_id,
               count(*) FILTER (flag = 1) AS n_fraud, count(*) FILTER (flag = 0) AS n_clean,
               CASE WHEN NOT list_has_any(names, ['is_fraud', 'isFraud']) THEN 'no_label'
                    WHEN n_fraud = 0 THEN 'no_fraud'
                    WHEN n_clean < n_fraud THEN 'too_few_clean'
                    ELSE 'ok' END AS status
        FROM headers LEFT JOIN flags USING (file_id) GROUP BY file_id, names
    )
    SELECT file_id, status, n_fraud, n_clean, if(status = 'ok', 2 * n_fraud, 0) AS n_written
    FROM counted
"""


def write_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all transactions to CSV twice, overwriting the first export, and read them back."""
    transactions_df = ensure_min_partitions(read_cards(spark, data_dir))
    export_dir = new_temp_path(spark, "export")
    write_csv(transactions_df, export_dir)
    write_csv(transactions_df, export_dir)
    return read_csv(spark, export_dir, CARD_COLUMNS)


_SURVIVING = ", ".join(
    f'CAST({sql.null_if_missing(f"CAST(t.{name} AS VARCHAR)")} AS {dtype}) AS "{name}"'
    for name, dtype in CARD_COLUMNS.items()
)
WRITE_CSV_ROUNDTRIP_SQL = f"SELECT {_SURVIVING} FROM card_transactions t"


def split_phase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the balanced transactions into three phase CSVs and return the split summary."""
    balanced_dir = new_temp_path(spark, "balanced")
    write_csv(balance_classes(spark, data_dir), balanced_dir)
    return split_csv(spark, balanced_dir, new_temp_path(spark, "split")).drop("ratio")


SPLIT_PHASE_FILES_SQL = split_summary_sql(f"""
    WITH {sql.LABELLED_CTES}
    SELECT label, count(*) AS n
    FROM (SELECT unnest([label, 'CLEAN']) AS label FROM labelled WHERE is_fraud = 1) GROUP BY label
""")
