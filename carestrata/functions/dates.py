"""Strict date parsing and date arithmetic.

Spark's built-in conversions are lenient: a cast accepts ``2020`` and ``2020-03-04 junk`` as dates, and
the ``M`` pattern accepts any number of digits. Strings are therefore validated against a regex for the
format before parsing. Invalid input returns null instead of raising an error.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, expr, floor, month, trunc, when, year

from carestrata.functions.quoting import sql_name, quote_sql_string
from carestrata.schemas import TIMESTAMP_NTZ

ISO_FORMATS = ("yyyy-M-d", "yyyy-M-d H:m:s", "yyyy-M-d'T'H:m:s")
EXTENDED_FORMATS = (*ISO_FORMATS, "M/d/yyyy", "d-MMM-yyyy")

# Regex for each supported datetime pattern field.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "H": "(?:[01]?[0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "m": "[0-5]?[0-9]",
    "ss": "[0-5][0-9]",
    "s": "[0-5]?[0-9]",
}
_FORMAT_PART = re.compile(
    r"'(?P<quoted>[^']+)'|(?P<field>(?P<letter>[A-Za-z])(?P=letter)*)|."
)


def _format_to_regex(date_format: str) -> str:
    def token_to_regex(token: re.Match) -> str:
        if not token["field"]:
            return re.escape(token["quoted"] or token[0])
        if token["field"] not in _FIELD_PATTERNS:
            raise ValueError(
                f"unsupported field {token['field']!r} in date format {date_format!r}"
            )
        return _FIELD_PATTERNS[token["field"]]

    return _FORMAT_PART.sub(token_to_regex, date_format)


def parse_date_sql(column: str, formats: Sequence[str] = ISO_FORMATS) -> str:
    """Return the SQL expression for :func:`parse_date`, for use in view definitions."""
    if not formats:
        raise ValueError("at least one date format is needed")
    quoted_col = sql_name(column)

    def build_parse_expr(accepted_formats: Sequence[str], conversion_sql: str) -> str:
        pattern = rf"^ *(?:{'|'.join(map(_format_to_regex, accepted_formats))}) *\z"
        return f"CASE WHEN {quoted_col} RLIKE {quote_sql_string(pattern)} THEN {conversion_sql} END"

    # Casting ISO dates is twice as fast as parsing them with a pattern.
    iso_formats = [fmt for fmt in formats if fmt in ISO_FORMATS]
    parse_exprs = (
        [build_parse_expr(iso_formats, f"try_cast({quoted_col} AS DATE)")]
        if iso_formats
        else []
    )
    parse_exprs += [
        build_parse_expr(
            [fmt], f"try_to_date(trim({quoted_col}), {quote_sql_string(fmt)})"
        )
        for fmt in formats
        if fmt not in iso_formats
    ]
    return f"coalesce({', '.join(parse_exprs)})"


def parse_date(column: str, formats: Sequence[str] = ISO_FORMATS) -> Column:
    """Parse a string column as a date, ignoring surrounding spaces. Return null if none of ``formats`` matches.

    ISO formats in ``formats`` are tried first, then the rest in order. Any time component is discarded.
    """
    return expr(parse_date_sql(column, formats))


def parse_moment(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone. Return null for invalid input."""
    return when(
        text.rlike(rf"^{_format_to_regex('yyyy-MM-dd HH:mm:ss')}\z"),
        text.try_cast(TIMESTAMP_NTZ),
    )


def trunc_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def load_date() -> Column:
    """Return ``created_at`` cast to a date."""
    return col("created_at").cast("date")


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return completed years at ``as_of_date``, or null before birth. 29 February counts as 1 March in non-leap years."""

    def to_yyyymmdd(date_col: Column) -> Column:
        return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)

    return when(
        as_of_date >= birth_date,
        floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10000).cast("int"),
    )
