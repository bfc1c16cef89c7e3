"""Three line formats for parsing text into origin, dest and distance fields."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    size,
    when,
)

# The header line of a route export.
HEADER = "ORIGIN,DEST,DISTANCE IN MILES"

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes. The
# quantifiers are possessive so that very long lines cannot cause a stack overflow.
CSV_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
CSV_LINE = rf"\A{CSV_FIELD},{CSV_FIELD},{CSV_FIELD}\z"


@dataclass(frozen=True)
class LineFormat:
    """Line parsing rules: `split(line)` returns the fields, and `skips(line, fields)` flags lines to skip."""

    split: Callable[[Column], Column]
    skips: Callable[[Column, Column], Column]


def loose_fields(line: Column) -> Column:
    """Split a line on commas and tabs, dropping trailing empty fields."""
    return F.split(rtrim(replace(line, lit("\t"), lit(",")), lit(",")), ",")


def comma_fields(line: Column) -> Column:
    """Split a line into its first three comma-separated fields, followed by any remainder."""
    return F.split(line, ",", 4)


def csv_fields(line: Column) -> Column:
    """Parse a CSV line into three unquoted fields. For a malformed line, the third field is not numeric.

    Spark's CSV parser is not used because it accepts stray quotes and drops NUL characters.
    """
    unquoted_fields = array(
        [_unquote(regexp_extract(line, CSV_LINE, group)) for group in (1, 2, 3)]
    )
    return when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ",", 3))


def _unquote(field: Column) -> Column:
    return replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))


LENIENT = LineFormat(loose_fields, skips=lambda line, fields: size(fields) != 3)
STRICT = LineFormat(comma_fields, skips=lambda line, fields: lit(False))
QUOTED = LineFormat(csv_fields, skips=lambda line, fields: line == HEADER)
