"""Strict parsing of individual CSV lines (RFC 4180).

Spark's CSV reader silently repairs invalid quoting, so it cannot report which lines are malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    is_well_formed = F.regexp_like(
        line, F.lit(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    )
    return F.when(
        is_well_formed,
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
    )


def unquoted(field: Column) -> Column:
    """Remove the enclosing quotes from a :func:`split_fields` field and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def has_unclosed_quote(line: Column | str) -> Column:
    """Return whether the first line of a record ends inside a quoted field.

    A quote only counts as an opening quote at the start of a field.
    """
    open_field_pattern = r'"[^"]*+(?:""[^"]*+)*+'
    return F.regexp_like(
        line,
        F.lit(rf'\A(?:(?:{open_field_pattern}"|(?!"))[^,]*+,)*+{open_field_pattern}\z'),
    )
