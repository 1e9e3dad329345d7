"""Read raw train and test CSV files and validate them line by line.

A malformed line never fails the job. It is quarantined with the first reason that applies:

* ``shape``: invalid quoting or the wrong number of fields;
* ``number``: a numeric field that is not an integer or overflows its column type;
* ``visit``: a missing visit number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tilltrip.functions.csv_text import (
    split_raw_fields,
    strip_line,
    unquote,
    parse_integer,
)
from tilltrip.operators.ordering import ROW_BITS, row_index_in_partition, with_position
from tilltrip.operators.partitioning import spread
from tilltrip.schemas import (
    LABEL_HEADER,
    LABELLED_SCAN_SCHEMA,
    MISSING_TOKENS,
    TABLE_SCHEMAS,
    TEST,
    TRAIN,
    VISIT_HEADER,
)
from tilltrip.session import broadcast_if_small, materialize
from tilltrip.sources.folders import create_marker, exists, list_names
from tilltrip.sources.tables import LOADED_DIR, read_table, write_table, get_table_path

REJECTED = "rejected"

_HEADER_PATTERN = rf'\A("?)({LABEL_HEADER}|{VISIT_HEADER})\1(,|\z)'
_VALIDATED_SCHEMA = StructType(
    [
        *TABLE_SCHEMAS["scan_files"],
        *LABELLED_SCAN_SCHEMA,
        StructField("reason", StringType()),
        StructField("outcome", StringType()),
    ]
)


@dataclass(frozen=True)
class Delivery:
    """Validated lines, each with an ``outcome`` of ``train``, ``test`` or ``rejected``."""

    lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Delivery:
        """Load validated lines written by :meth:`store`."""
        return cls(spark.read.schema(_VALIDATED_SCHEMA).parquet(path))

    def store(self, path: str) -> Delivery:
        """Write train, test and rejected lines in one pass, partitioned by ``outcome``."""
        stored = Delivery(write_table(self.lines, path, "outcome"))
        for outcome in (TRAIN, TEST):
            create_marker(
                self.lines.sparkSession, f"{path}/outcome={outcome}", LOADED_DIR
            )
        return stored

    @property
    def train(self) -> DataFrame:
        """The valid train lines, parsed into typed columns."""
        return self._of(TRAIN).select(*TABLE_SCHEMAS["train_scans"].names)

    @property
    def test(self) -> DataFrame:
        """The valid test lines, parsed into typed columns."""
        return self._of(TEST).select(*TABLE_SCHEMAS["test_scans"].names)

    @property
    def rejects(self) -> DataFrame:
        """The raw rejected lines with their rejection reason."""
        return self._of(REJECTED).select(*TABLE_SCHEMAS["scan_files"].names, "reason")

    def _of(self, outcome: str) -> DataFrame:
        return self.lines.filter(F.col("outcome") == outcome)


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the CSV files in ``folder``, raising if there are none."""
    files = [
        f"{folder}/{name}"
        for name in list_names(spark, folder)
        if name.endswith(".csv")
    ]
    if not files:
        raise FileNotFoundError(f"{folder} holds no CSV files")
    return files


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``scan_files`` table in ``data_dir``, falling back to the folder's CSV files."""
    if exists(spark, get_table_path(data_dir, "scan_files")):
        return read_table(spark, data_dir, "scan_files")
    return read_text_lines(spark, list_csv_files(spark, data_dir))


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a folder or list of CSV files as ``line_no``, ``file_name`` and ``raw_line``.

    ``line_no`` increases monotonically within each file and across files in path order, but is
    not consecutive. Computing it sorts only the list of file blocks, not the lines themselves.
    """
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_name",
            row_index_in_partition().alias("row"),
            F.col("value").alias("raw_line"),
        )
    )
    block_keys = ["file_path", "file_block_start"]
    blocks_df = with_position(lines_df.select(*block_keys).distinct(), *block_keys)
    line_no = F.shiftleft("position", ROW_BITS) + F.col("row")
    return lines_df.join(broadcast_if_small(blocks_df), block_keys).select(
        line_no.alias("line_no"), "file_name", "raw_line"
    )


def validate_lines(
    raw_df: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> Delivery:
    """Validate lines against the train schema for train* files and the test schema otherwise.

    Unreadable lines, empty lines and headers are skipped wherever they appear. A field is null if
    it is empty or one of ``missing_tokens``, quoted or not.
    """
    is_train = F.col("file_name").startswith(TRAIN)
    record = F.col("record")
    df = _with_column_evaluated_once(
        spread(raw_df), "record", strip_line(F.col("raw_line"))
    )
    df = df.filter((record != "") & ~record.rlike(_HEADER_PATTERN))
    # Prepend an empty label to test records so they match the train schema.
    df = df.withColumn("record", F.concat(F.when(is_train, "").otherwise(","), record))

    fields = F.col("fields")
    is_well_formed = (F.size(fields) == len(LABELLED_SCAN_SCHEMA)) & (
        F.array_join(fields, ",") == record
    )
    null_tokens = [
        text for token in ("", *missing_tokens) for text in (token, f'"{token}"')
    ]
    texts = F.transform(
        fields, lambda field: F.when(~field.isin(null_tokens), unquote(field))
    )
    df = df.withColumn("fields", split_raw_fields(record))
    df = _with_column_evaluated_once(df, "texts", F.when(is_well_formed, texts))

    parsed_columns = {}
    has_invalid_number = F.lit(False)
    for index, field in enumerate(LABELLED_SCAN_SCHEMA):
        parsed_columns[field.name] = text = F.col("texts")[index]
        if field.dataType != StringType():
            parsed_columns[field.name] = parse_integer(text, field.dataType)
            has_invalid_number |= text.isNotNull() & F.col(field.name).isNull()
    reason = (
        F.when(F.col("texts").isNull(), "shape")
        .when(has_invalid_number, "number")
        .when(F.col("visit_id").isNull(), "visit")
    )
    df = _with_column_evaluated_once(df.withColumns(parsed_columns), "reason", reason)

    is_rejected = F.col("reason").isNotNull()
    outcome = F.when(is_rejected, REJECTED).when(is_train, TRAIN).otherwise(TEST)
    df = df.withColumns(
        {"outcome": outcome, "raw_line": F.when(is_rejected, F.col("raw_line"))}
    )
    return Delivery(df.select(*_VALIDATED_SCHEMA.names))


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column via a generator so predicate pushdown cannot copy ``expr`` into each filter."""
    return df.withColumn(name, F.explode(F.array(expr)))
