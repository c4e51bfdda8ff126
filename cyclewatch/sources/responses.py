"""Parse the source API's JSON responses into readings."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from cyclewatch.functions.parsing import parse_date, parse_value

HTTP_OK = 200

# VARIANT preserves the precision of unquoted JSON numbers; a STRING field would parse them as doubles first.
ENTRY_SCHEMA = "STRUCT<date: STRING, value: VARIANT>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_successful_response() -> Column:
    """Return a null-safe predicate that matches HTTP 200 responses."""
    return col("http_status").eqNullSafe(HTTP_OK)


def _parse_entries(body: Column) -> Column:
    """Parse the `observations` array of a response body, or return null if it is truncated or malformed."""
    # `from_json` ignores anything after the first complete value. To detect trailing content, wrap the
    # body in an array and require the next element to be a random sentinel that the body cannot forge.
    sentinel = uuid4().hex
    envelope = from_json(
        concat(lit('{"parts":['), body, lit(f',{{"seal":"{sentinel}"}}]}}')),
        f"parts ARRAY<STRUCT<observations: ARRAY<{ENTRY_SCHEMA}>, seal: STRING>>, broken STRING",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "broken"},
    )

    def extract_valid_entries(parsed: Column) -> Column:
        entries = get(parsed["parts"], 0)["observations"]
        is_well_formed = parsed["broken"].isNull() & (
            get(parsed["parts"], 1)["seal"] == sentinel
        )
        return when(
            is_well_formed & forall(entries, lambda entry: entry.isNotNull()), entries
        )

    # Bind the result to a lambda variable so that the body is parsed once, not once per reference.
    return transform(array(envelope), extract_valid_entries)[0]


def _explode_entries(responses_df: DataFrame) -> DataFrame:
    entries = when(is_successful_response(), _parse_entries(col("body")))
    outcome = (
        when(~is_successful_response(), "http_error")
        .when(col("entries").isNull(), "malformed")
        .when(size("entries") == 0, "empty")
        .otherwise("ok")
    )
    return (
        responses_df.withColumn("entries", entries)
        .withColumn("outcome", outcome)
        .select("*", posexplode_outer("entries").alias("index", "entry"))
        .select(
            "response_id",
            coalesce(col("index") + 1, lit(0)).alias("position"),
            "series_id",
            "fetched_at",
            "outcome",
            col("entry.date").alias("observation_date"),
            col("entry.value").try_cast("string").alias("value"),
        )
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Return one typed row per entry of each 'ok' response, and one row at position 0 for any other response.

    `outcome` is 'http_error', 'malformed', 'empty' or 'ok'. Responses are deduplicated by `response_id`.
    """
    parsed_cols = {
        "observation_date": parse_date(col("observation_date")),
        "value": parse_value(col("value")),
    }
    return _explode_entries(responses_df.dropDuplicates(["response_id"])).withColumns(
        parsed_cols
    )


def responses_to_feed(responses_df: DataFrame) -> DataFrame:
    """Convert valid responses into feed rows for the load. `seq` is a struct of response ID and position."""
    entries_df = _explode_entries(responses_df).filter(col("position") > 0)
    seq = struct("response_id", "position").alias("seq")
    return entries_df.select(
        seq, "series_id", "observation_date", "value", "fetched_at"
    )
