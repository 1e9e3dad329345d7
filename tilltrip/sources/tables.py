"""Read and write Parquet tables. Input tables are read with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.schemas import TABLE_SCHEMAS, TEST, TRAIN
from tilltrip.sources.folders import exists

# The table of lines ingested from CSV files, and the marker file for a completed load.
LINES_TABLE = "lines"
LOADED_DIR = "_loaded"
_LOADED_TABLES = {"train_scans": TRAIN, "test_scans": TEST}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path, falling back to the matching partition of ingested CSV lines."""
    if exists(spark, get_table_path(data_dir, name)):
        return get_table_path(data_dir, name)
    if name not in _LOADED_TABLES:
        raise FileNotFoundError(f"{data_dir} holds no {name}.parquet")
    partition_path = f"{data_dir}/{LINES_TABLE}/outcome={_LOADED_TABLES[name]}"
    if not exists(spark, f"{partition_path}/{LOADED_DIR}"):
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor loaded CSV lines"
        )
    return partition_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`tilltrip.schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        resolve_table_path(spark, data_dir, name)
    )


def read_scans(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw train and test scans."""
    return read_table(spark, data_dir, "train_scans"), read_table(
        spark, data_dir, "test_scans"
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting existing output, and return the stored table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def list_file_versions(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """List each file's ``path`` and a ``version`` hash that changes when the file is rewritten.

    Only file metadata is read, not file contents.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        "path", F.xxhash64("path", "length", "modificationTime").alias("version")
    )


def compute_files_fingerprint(spark: SparkSession, path: str | list[str]) -> str:
    """Return a hash that changes when a file under ``path`` is added, removed or rewritten."""
    return str(list_file_versions(spark, path).agg(F.bit_xor("version")).first()[0])
