"""Explicit schemas for all inputs. Nothing is inferred, and every column is nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
AMOUNT_TYPE = DecimalType(10, 2)
TOTAL_AMOUNT_TYPE = DecimalType(38, 2)
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when a table or batch does not match its declared schema."""


def columns(**types: DataType) -> StructType:
    """Build a flat schema from the given column names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Dates are ingested as strings and parsed in staging, so an invalid date never fails a load.
RAW_PATIENTS = columns(
    patient_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    gender=TEXT,
    dob=TEXT,
    created_at=TIMESTAMP_NTZ,
)
RAW_VISITS = columns(
    visit_id=TEXT,
    patient_id=TEXT,
    visit_date=TEXT,
    diagnosis_code=TEXT,
    total_amount=AMOUNT_TYPE,
    created_at=TIMESTAMP_NTZ,
)
NEW_PATIENTS = columns(
    arrival_id=LongType(),
    patient_id=TEXT,
    last_name=TEXT,
    first_name=TEXT,
    dob=TEXT,
    gender=TEXT,
)
NEW_VISITS = columns(
    arrival_id=LongType(),
    patient_id=TEXT,
    visit_id=TEXT,
    diagnosis_code=TEXT,
    total_amount=AMOUNT_TYPE,
    visit_date=TEXT,
)
FILE_LINES = columns(file_name=TEXT, line_no=LongType(), line_text=TEXT)
DIAGNOSIS_CODES = columns(
    diagnosis_code=TEXT,
    category=TEXT,
    chapter=TEXT,
    title=TEXT,
    is_chronic=BooleanType(),
)

RAW_TABLES = {"raw_patients": RAW_PATIENTS, "raw_visits": RAW_VISITS}
INPUT_SCHEMAS = {
    **RAW_TABLES,
    "new_patients": NEW_PATIENTS,
    "new_visits": NEW_VISITS,
    "patient_lines": FILE_LINES,
    "visit_lines": FILE_LINES,
    "diagnosis_codes": DIAGNOSIS_CODES,
}


def verify_schema(
    name: str, actual: StructType, expected: StructType | None = None
) -> None:
    """Raise unless ``actual`` has every column and type in ``expected`` (default: the schema of input ``name``)."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name.lower(), 'missing')}"
        for field in expected or INPUT_SCHEMAS[name]
        if actual_types.get(field.name.lower()) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
