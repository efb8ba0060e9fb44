"""JSON parsing and pull completeness checks for landed search API responses.

A pull is the set of responses that share ``search_date`` and ``pulled_at``. It fetches one date for every
site using paginated requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.numbers import in_long_range
from gapscout.operators.skew import lookup_join

PULL_KEY = ["search_date", "pulled_at"]

# Counts are parsed as variants to preserve the JSON type and the full precision of large numbers.
_ROW_SCHEMA = "struct<keys array<string>, clicks variant, impressions variant, ctr double, position double>"
_ENVELOPE_SCHEMA = f"parts array<struct<rows array<{_ROW_SCHEMA}>, end_of_body string>>, corrupt string"
# Spark coerces any JSON value, such as the number 1, to string, so ambiguous keys are checked against the raw JSON.
_NON_STRING_JSON_PATTERN = (
    r'\A\s*+(?:[\[{]|(?:true|false|[-\d][-+.\deE]*+|"?-?Infinity"?)\s*+\z)'
)
_RAW_KEYS_SCHEMA = "rows array<struct<keys string>>"
_TWO_STRING_KEYS_PATTERN = r'\A\[\s*+"(?:[^"\\]++|\\.)*+"\s*+,\s*+"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate and parse responses, replacing ``body`` with typed ``rows`` and their count ``n_rows``.

    Parsing is all-or-nothing: if any part of a response violates the schema, ``readable`` is false and
    it has no rows.
    """
    duplicate_ids_df = (
        responses_df.groupBy("response_id")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    flagged_df = lookup_join(responses_df, duplicate_ids_df, "response_id", "left")
    # Deduplicate only the few responses with duplicate IDs to avoid shuffling every body.
    deduped_df = flagged_df.filter(F.col("copies").isNotNull()).dropDuplicates(
        ["response_id"]
    )
    return _parse_bodies(
        flagged_df.filter(F.col("copies").isNull())
        .unionByName(deduped_df)
        .drop("copies")
    )


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Like :func:`parse_responses`, but omit ``rows`` so that no response body is shuffled."""
    return _parse_bodies(responses_df).drop("rows").distinct()


def explode_response_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses into fact rows, with ``row_no`` as the offset in the site's paginated results."""
    exploded_df = parsed_df.select(
        "response_id",
        "start_row",
        *PULL_KEY,
        F.posexplode("rows").alias("place", "row"),
    )
    row_no = F.col("start_row") + F.col("place")
    return exploded_df.select("response_id", row_no.alias("row_no"), *PULL_KEY, "row.*")


def unreadable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the columns needed to locate or re-request each unreadable response."""
    return parsed_df.filter(~F.col("readable")).select(
        "response_id", "site_url", *PULL_KEY, "start_row"
    )


def audit_pulls(parsed_df: DataFrame) -> DataFrame:
    """Return one row per pull with its ``status``: unreadable, incomplete, empty or ok.

    Pagination is validated with counts to avoid sorting a large site's pages in a single task. A page
    is expected at offset 0 and after every full page; pagination is complete if every expected or
    received offset is expected exactly once and received exactly once.
    """
    next_offset = F.try_add("start_row", "row_limit")
    is_full_page = F.col("n_rows") >= F.col("row_limit")
    offsets = F.when(is_full_page, F.array("start_row", next_offset)).otherwise(
        F.array("start_row")
    )
    is_received = F.col("place") == 0
    offset_stats_df = (
        parsed_df.select("*", F.posexplode(offsets).alias("place", "offset"))
        .groupBy(*PULL_KEY, "site_url", "offset")
        .agg(
            F.count_if(is_received).alias("n_responses"),
            F.count_if(is_received & ~F.col("readable")).alias("n_unreadable"),
            F.sum(F.when(is_received, F.col("n_rows")).otherwise(0)).alias("n_rows"),
            F.count_if(~is_received & (F.col("row_limit") > 0)).alias("n_predecessors"),
        )
    )
    n_expected = F.col("n_predecessors") + F.col("offset").eqNullSafe(0).cast("int")
    pulls_df = offset_stats_df.groupBy(*PULL_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_responses", "n_unreadable", "n_rows")
        ),
        F.bool_and((F.col("n_responses") == 1) & (n_expected == 1)).alias("whole"),
    )
    status = (
        F.when(F.col("n_unreadable") > 0, "unreadable")
        .when(~F.col("whole"), "incomplete")
        .when(F.col("n_rows") == 0, "empty")
        .otherwise("ok")
    )
    return pulls_df.withColumn("status", status).drop("whole")


def get_latest_valid_pulls(audit_df: DataFrame) -> DataFrame:
    """Return the audit row of the latest pull with status ok for each date that has one."""
    latest = F.max(F.struct("pulled_at", "n_responses", "n_rows")).alias("latest")
    return (
        audit_df.filter(F.col("status") == "ok")
        .groupBy("search_date")
        .agg(latest)
        .select("search_date", "latest.*")
    )


def get_rows_for_pulls(parsed_df: DataFrame, pulls_df: DataFrame) -> DataFrame:
    """Return the fact rows of the given pulls. ``pulls_df`` is broadcast, so it must have at most one row per date."""
    return explode_response_rows(
        parsed_df.join(F.broadcast(pulls_df), PULL_KEY, "left_semi")
    )


def _parse_bodies(responses_df: DataFrame) -> DataFrame:
    # Spark's parser stops after the first JSON value, so append a sentinel to detect trailing garbage.
    # The sentinel is the body's own hash, so the body can't spoof it.
    marked_df = responses_df.withColumn("marker", F.xxhash64("body").cast("string"))
    envelope = F.concat(
        F.lit('{"parts":['), "body", F.lit(',{"end_of_body":"'), "marker", F.lit('"}]}')
    )
    parsed_df = marked_df.withColumn(
        "json", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    payload = F.get("json.parts", 0)
    sentinel = F.get("json.parts", 1)
    is_single_object = (
        (F.size("json.parts") == 2)
        & payload.isNotNull()
        & (sentinel["end_of_body"] == F.col("marker"))
    )
    rows_valid = payload["rows"].isNull() | (
        F.forall(payload["rows"], _matches_schema) & _has_valid_keys(payload["rows"])
    )
    is_readable = F.coalesce(
        F.col("json.corrupt").isNull() & is_single_object & rows_valid, F.lit(False)
    )
    return (
        parsed_df.withColumn("readable", is_readable)
        .withColumn(
            "rows", F.when(F.col("readable"), F.transform(payload["rows"], _cast_row))
        )
        .withColumn(
            "n_rows",
            F.coalesce(
                F.when(F.col("readable"), F.array_size(payload["rows"])), F.lit(0)
            ),
        )
        .drop("body", "marker", "json")
    )


def _has_valid_keys(rows: Column) -> Column:
    """Check that the first two keys of every row are JSON strings. Only bodies with ambiguous keys are re-parsed."""

    def has_unambiguous_keys(row: Column) -> Column:
        query = F.get(row["keys"], 0)
        page = F.get(row["keys"], 1)
        return ~query.rlike(_NON_STRING_JSON_PATTERN) & ~page.rlike(
            _NON_STRING_JSON_PATTERN
        )

    def has_string_keys(row: Column, keys_json: Column) -> Column:
        # A number that overflows a double is re-serialized as a string; detect it by its failure to round-trip.
        round_trips = F.slice(F.from_json(keys_json, "array<string>"), 1, 2) == F.slice(
            row["keys"], 1, 2
        )
        return has_unambiguous_keys(row) | (
            keys_json.rlike(_TWO_STRING_KEYS_PATTERN) & round_trips
        )

    raw_keys = F.from_json("body", _RAW_KEYS_SCHEMA, _STRICT_JSON_OPTIONS)["rows"][
        "keys"
    ]
    all_valid = F.forall(
        F.zip_with(rows, raw_keys, has_string_keys), lambda is_valid: is_valid
    )
    return F.when(F.forall(rows, has_unambiguous_keys), True).otherwise(all_valid)


def _matches_schema(row: Column) -> Column:
    is_valid = F.array_size(row["keys"]) >= 2
    for name in ("clicks", "impressions"):
        is_valid &= (
            row[name].isNull()
            | F.is_variant_null(row[name])
            | _is_valid_count(row[name])
        )
    for name in ("ctr", "position"):
        is_valid &= row[name].isNull() | in_long_range(row[name])
    return is_valid


def _is_valid_count(value: Column) -> Column:
    return value.try_cast("long").isNotNull() & ~F.schema_of_variant(value).isin(
        "STRING", "BOOLEAN"
    )


def _cast_row(row: Column) -> Column:
    return F.struct(
        F.get(row["keys"], 0).alias("query"),
        F.get(row["keys"], 1).alias("page"),
        F.coalesce(row["clicks"].try_cast("long"), F.lit(0)).alias("clicks"),
        F.coalesce(row["impressions"].try_cast("long"), F.lit(0)).alias("impressions"),
        F.coalesce(row["ctr"], F.lit(0.0)).alias("ctr"),
        F.coalesce(row["position"], F.lit(0.0)).alias("avg_position"),
    )
