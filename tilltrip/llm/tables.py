"""Readers for the Parquet tables of a corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.sources.tables import get_table_path

_SMALL_INPUT_BYTES_PER_CORE = 16 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small inputs across cores as text processing is costly."""
    documents = read_corpus_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    if 0 < len(documents.inputFiles()) < num_cores:
        files = spark.read.format("binaryFile").load(
            get_table_path(data_dir, "documents")
        )
        if (
            files.agg(F.sum("length")).first()[0]
            < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        ):
            return documents.repartition(num_cores)
    return documents
