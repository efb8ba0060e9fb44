"""Parse URL query parameters into a map without failing on malformed URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUERY_STRING_PATTERN = r"\A[^?#]*+\?([^#]*+)"
_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHAR = "\ufffd"


def parse_query_params(url: Column | str) -> Column:
    """Parse the query string, between the first "?" and any "#", into a map. Return null for a null URL.

    Keys and values are decoded with :func:`form_decode`, preserving case and whitespace. A parameter without "="
    gets an empty value, one without a key is ignored, and duplicate keys keep the last value. Spark's ``parse_url``
    rejects many URLs that search engines index, and ``str_to_map`` fails on duplicate keys.
    """

    def parse_param(param: Column) -> Column:
        parts = F.split(param, "=", 2)
        return F.transform(
            F.array(parts[0], F.coalesce(F.get(parts, 1), F.lit(""))),
            lambda part: form_decode(part),
        )

    def upsert_entry(acc: Column, pair: Column) -> Column:
        return F.map_concat(
            F.map_filter(acc, lambda key, _: key != pair[0]),
            F.create_map(pair[0], pair[1]),
        )

    raw_params = F.split(F.regexp_extract(url, _QUERY_STRING_PATTERN, 1), "&")
    named_params = F.filter(
        raw_params, lambda param: (param != "") & ~param.startswith("=")
    )
    return F.aggregate(
        F.transform(named_params, parse_param),
        F.create_map().cast("map<string, string>"),
        upsert_entry,
    )


def form_decode(text: Column) -> Column:
    """URL-decode text once ("+" as a space, %XX as a UTF-8 byte). Return it unchanged if any part is malformed."""
    # Spark decodes invalid bytes to U+FFFD, so mask any genuine U+FFFD first to detect decoding errors.
    masked_decoded = F.try_url_decode(
        F.regexp_replace(text, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHAR}", "_")
    )
    is_valid = ~text.rlike(_INVALID_ESCAPE_PATTERN) & ~masked_decoded.contains(
        _REPLACEMENT_CHAR
    )
    return F.when(~text.contains("%") | is_valid, F.try_url_decode(text)).otherwise(
        text
    )
