"""Column expressions for splitting a raw CSV record into fields.

Spark's ``from_csv`` needs the field count in advance and silently repairs malformed quoting.
It is unsuitable here because input schemas vary and malformed records must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_record(record: Column) -> Column:
    """Split an RFC 4180 record into untrimmed fields, or return null if quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted_case = F.when(~record.contains('"'), F.split(record, ","))
    return unquoted_case.when(
        record.rlike(_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def parse_header(header: Column) -> Column:
    """Parse column names, stripping a leading BOM. Return an empty array for a malformed header."""
    text = F.regexp_replace(header, r"\A\uFEFF", "")
    return F.coalesce(split_record(text), F.array().cast("array<string>"))


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
