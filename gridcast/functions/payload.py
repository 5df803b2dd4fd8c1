"""Parsing and validation of JSON response bodies from the weather service.

A valid body is ``{"data": [[time, value, ...], ...]}``, with one value per requested series. Its
rows are passed downstream as CSV lines such as ``2024-05-01 05:00,-3.4,,0.7``. Lines are cheap to
shuffle, and numeric conversion is deferred so that it only runs on lines that are stored.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HTTP_OK = 200
ACCEPTED = "ok"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# Captures the text up to the next number outside a JSON string, then the number itself.
_UNQUOTED_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER_PATTERN})(?!\s*+:)'
)
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(?::[0-9]{2})?\z"
)


def parse_compact_body(body: Column, n_series: int) -> Column:
    """Parse a body in the service's usual compact format into CSV lines; return null otherwise.

    This is the fast path: a single regex validates the JSON syntax, row width and values in a
    fraction of the time ``parse_series_json`` takes. All other bodies fall back to that function.
    """
    row_pattern = rf'\["[0-9: -]*+"(?:,(?:{_NUMBER_PATTERN}|null|"(?:{_NUMBER_PATTERN})?")){{{n_series}}}+\]'
    headers_pattern = r'"headers":\["\w*+"(?:,"\w*+")*+\],'
    is_compact = body.rlike(
        rf'\A\{{(?:{headers_pattern})?"data":\[{row_pattern}(?:,{row_pattern})*+\]\}}\z'
    )
    raw_rows = F.substring_index(F.substring_index(body, "[[", -1), "]]", 1)
    cleaned_rows = F.replace(F.replace(raw_rows, F.lit('"')), F.lit("null"))
    return F.when(is_compact, F.split(cleaned_rows, r"\],\["))


def parse_series_json(body: Column) -> Column:
    """Parse ``data`` into rows of strings; return null unless the body is a single JSON object.

    ``from_json`` stops after the first complete value and ignores trailing content. To detect it,
    the body is wrapped in an array and followed by a sentinel element containing the body's hash.
    The parser only reads the sentinel as the second element if nothing else follows the object.

    Numbers are quoted first so that they are validated as text, as in a compact body, regardless
    of the parser's numeric limits.
    """
    quoted = F.regexp_replace(body, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit("["), quoted, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(
        wrapped, "array<struct<data: array<array<string>>, seal: string>>", _STRICT_JSON
    )

    def extract_verified_data(elements: Column) -> Column:
        return F.when(
            F.get(elements, 1)["seal"] == sentinel, F.get(elements, 0)["data"]
        )

    # Bind the result to a lambda variable so it is parsed once despite being referenced twice.
    return F.transform(F.array(parsed), extract_verified_data)[0]


def join_cells(cells: Column) -> Column:
    """Join parsed cells into a CSV line."""
    return F.array_join(cells, ",", "")


def _first_cell(line: Column) -> Column:
    return F.substring_index(line, ",", 1)


def parse_line_timestamp(line: Column) -> Column:
    """Parse the leading timestamp of a CSV line from a validated response."""
    return _first_cell(line).cast("timestamp_ntz")


def parse_line_values(line: Column, series_names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct, naming the values by position. Empty cells become null."""
    return F.from_csv(
        line, ", ".join(["time STRING", *(f"`{name}` DOUBLE" for name in series_names)])
    )


def _is_valid_timestamp(cell: Column) -> Column:
    return F.when(
        cell.rlike(_TIMESTAMP_PATTERN), cell.try_cast("timestamp_ntz")
    ).isNotNull()


def _values_are_numeric(row: Column, n_series: int) -> Column:
    """Validate all of a row's values with one regex. An embedded comma fails as an extra value."""
    values = join_cells(F.slice(row, 2, n_series))
    return values.rlike(
        rf"\A(?:{_NUMBER_PATTERN})?(?:,(?:{_NUMBER_PATTERN})?){{{n_series - 1}}}\z"
    )


def validate_response(
    status: Column, compact_lines: Column, parsed_rows: Column, n_series: int
) -> Column:
    """Return ``ok`` for a valid response, or the rejection reason of the first failed check.

    A parseable body is passed either as ``compact_lines``, where only the timestamps still need
    validation, or as ``parsed_rows``. The other column is null.
    """
    timestamps = F.coalesce(
        F.transform(compact_lines, _first_cell),
        F.transform(parsed_rows, lambda row: F.get(row, 0)),
    )
    return (
        F.when(status.isNull(), "no_reply")
        .when(status != HTTP_OK, "http_error")
        .when(compact_lines.isNull() & parsed_rows.isNull(), "malformed")
        .when(F.exists(parsed_rows, lambda row: row.isNull()), "malformed")
        .when(
            F.exists(parsed_rows, lambda row: F.size(row) != n_series + 1),
            "wrong_width",
        )
        .when(~F.forall(timestamps, _is_valid_timestamp), "bad_time")
        .when(
            F.exists(parsed_rows, lambda row: ~_values_are_numeric(row, n_series)),
            "bad_value",
        )
        .otherwise(ACCEPTED)
    )
