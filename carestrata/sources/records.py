"""Parsers that convert source file lines into records.

Both parsers take rows of (file_name, line_no, line_text, loaded_at) and add ``status`` and the columns
of a raw table. The parsed columns are valid only when the status is ``loaded``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    concat_ws,
    from_csv,
    from_json,
    get,
    json_object_keys,
    lit,
    nullif,
    regexp_replace,
    replace,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from carestrata.functions.dates import parse_moment
from carestrata.schemas import AMOUNT_TYPE, RAW_PATIENTS, TEXT, columns

LOADED = "loaded"
HEADER = "header"

_VISIT_FIELDS = columns(
    visit_id=TEXT,
    patient_id=TEXT,
    visit_date=TEXT,
    diagnosis_code=TEXT,
    total_amount=TEXT,
)
# RFC 4180: a field is either quoted, with inner quotes doubled, or contains no quote, comma or line break.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_CSV_RECORD_PATTERN = (
    rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(_VISIT_FIELDS) - 1}}}\z"
)
# By default the reader drops a NUL before a quote. Use a newline instead, which cannot occur within a line.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\n"}
_DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"

_PATIENT_FIELDS = columns(**dict.fromkeys(RAW_PATIENTS.names, TEXT))
_WRAPPED_LINE_SCHEMA = columns(values=ArrayType(_PATIENT_FIELDS), damaged=TEXT)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# Captures the text before the next number outside a string, then the number, which must end a JSON value.
_NEXT_JSON_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def parse_visit_csv(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into visits with the status ``header``, ``malformed``, ``bad_amount`` or ``loaded``.

    Spark's CSV reader accepts stray quotes and truncated fields, so each line's syntax is validated first. Empty
    fields become null, amounts are rounded half away from zero, and dates remain strings.
    """
    line = col("line_text")
    record = when(
        line.rlike(_CSV_RECORD_PATTERN),
        from_csv(line, _VISIT_FIELDS.toDDL(), _CSV_OPTIONS),
    )
    parsed_df = lines.withColumn("_record", record).withColumns(
        {name: nullif(col("_record")[name], lit("")) for name in _VISIT_FIELDS.names}
    )
    amount_text = col("total_amount")
    amount = when(
        amount_text.rlike(_DECIMAL_PATTERN), amount_text.try_cast(AMOUNT_TYPE)
    )
    status = (
        when(col("line_no") == 1, HEADER)
        .when(col("_record").isNull(), "malformed")
        .when(amount_text.isNotNull() & amount.isNull(), "bad_amount")
        .otherwise(LOADED)
    )
    output_columns = {
        "status": status,
        "total_amount": amount,
        "created_at": col("loaded_at"),
    }
    return parsed_df.withColumns(output_columns).drop("_record")


def parse_patient_json(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into patients with the status ``malformed``, ``bad_timestamp`` or ``loaded``.

    A line must be exactly one strict JSON object. Keys must match exactly, and duplicate keys use the last value.
    Non-string values are kept as compact JSON text, with numbers preserved exactly as written. A
    missing ``created_at`` defaults to the load time, while an explicit null stays null.
    """
    line = col("line_text")
    # Spark ignores content after the first JSON value, so the line is parsed inside an array, where it must be
    # the only element between two sentinels. These contain the line's own hash, so the line cannot forge them.
    line_hash = col("_mark")
    sentinel = concat(lit('{"patient_id":"'), line_hash, lit('"}'))
    # Spark would convert numbers to doubles, so encode each as a hash-delimited string to preserve its text.
    number_replacement = concat(
        lit('$1"<'), line_hash, lit("|$2|"), line_hash, lit('>"')
    )
    encoded_line = regexp_replace(line, _NEXT_JSON_NUMBER_PATTERN, number_replacement)
    wrapped_line = concat(
        lit('{"values":['), concat_ws(",", sentinel, encoded_line, sentinel), lit("]}")
    )
    hashed_df = lines.withColumn("_mark", xxhash64(line).cast("string"))
    parsed_df = hashed_df.withColumn(
        "_json", from_json(wrapped_line, _WRAPPED_LINE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    start_sentinel, record, end_sentinel = (
        get("_json.values", index) for index in range(3)
    )
    sentinels_match = start_sentinel["patient_id"].eqNullSafe(line_hash) & end_sentinel[
        "patient_id"
    ].eqNullSafe(line_hash)
    is_single_object = (
        sentinels_match & record.isNotNull() & col("_json.damaged").isNull()
    )

    created_at_text = record["created_at"]
    parsed_created_at = parse_moment(created_at_text)
    status = (
        when(~is_single_object, "malformed")
        .when(created_at_text.isNotNull() & parsed_created_at.isNull(), "bad_timestamp")
        .otherwise(LOADED)
    )
    is_created_at_missing = ~array_contains(json_object_keys(line), "created_at")
    created_at = when(created_at_text.isNotNull(), parsed_created_at).when(
        is_created_at_missing, col("loaded_at")
    )
    fields = {
        name: _restore_json_numbers(record[name], line_hash)
        for name in RAW_PATIENTS.names
    }
    return parsed_df.withColumns(
        {**fields, "status": status, "created_at": created_at}
    ).drop("_json", "_mark")


def _restore_json_numbers(text: Column, line_hash: Column) -> Column:
    """Strip the hash delimiters from encoded numbers, including the quotes that remain inside nested values."""
    for prefix, suffix in (('"<', "|"), ("|", '>"'), ("<", "|"), ("|", ">")):
        text = replace(text, concat(lit(prefix), line_hash, lit(suffix)))
    return text
