"""Input table schemas and file format constants."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The two values of the ``source`` and ``split`` columns.
TRAIN = "train"
TEST = "test"

# Sentinel values for a missing department and a missing fineline code.
MISSING_DEPARTMENT = "*NaN*"
MISSING_FINELINE = -999

# Day names in feature column order (alphabetical).
WEEKDAYS = (
    "Friday",
    "Monday",
    "Saturday",
    "Sunday",
    "Thursday",
    "Tuesday",
    "Wednesday",
)

# Column names in CSV headers.
VISIT_HEADER = "VisitNumber"
LABEL_HEADER = "TripType"
CLASS_COLUMN_PREFIX = "TripType_"
NAME_COLUMN_PREFIX = "_"

# CSV tokens treated as null, in addition to empty fields.
MISSING_TOKENS = ("NULL", "NA", "NaN")

_LINE_NO_FIELD = StructField("line_no", LongType())
_TRIP_TYPE_FIELD = StructField("trip_type", IntegerType())
_VISIT_ID_FIELD = StructField("visit_id", LongType())

SCAN_SCHEMA = StructType(
    [
        _VISIT_ID_FIELD,
        StructField("weekday", StringType()),
        StructField("item_id", LongType()),
        StructField("quantity", LongType()),
        StructField("department", StringType()),
        StructField("fineline", IntegerType()),
    ]
)
LABELLED_SCAN_SCHEMA = StructType([_TRIP_TYPE_FIELD, *SCAN_SCHEMA])

TABLE_SCHEMAS = {
    "train_scans": StructType([_LINE_NO_FIELD, *LABELLED_SCAN_SCHEMA]),
    "test_scans": StructType([_LINE_NO_FIELD, *SCAN_SCHEMA]),
    "scan_files": StructType(
        [
            _LINE_NO_FIELD,
            StructField("file_name", StringType()),
            StructField("raw_line", StringType()),
        ]
    ),
    "till_feed": StructType(
        [
            StructField("scan_id", LongType()),
            *SCAN_SCHEMA,
            StructField("scanned_at", TimestampType()),
            StructField("uploaded_at", TimestampType()),
        ]
    ),
    "label_reviews": StructType(
        [
            StructField("review_id", LongType()),
            _VISIT_ID_FIELD,
            _TRIP_TYPE_FIELD,
            StructField("reviewed_at", TimestampType()),
        ]
    ),
}
