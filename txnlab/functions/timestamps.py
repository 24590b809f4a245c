"""Parse ISO-8601 timestamps independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff][Z|+HH:MM|-HH:MM]`` into a timestamp.

    Values without a time zone are treated as UTC. Returns null for other formats, invalid dates
    and offsets beyond 18 hours.
    """
    text_with_zone = F.when(
        text.rlike(_DATETIME_PATTERN + _TIMEZONE_PATTERN + r"\z"), text
    ).when(text.rlike(_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
    return text_with_zone.try_cast("timestamp")
