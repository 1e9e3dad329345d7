"""Build a token store from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes the Spark session, the previous stage's output and the data directory. All but
the last preserve the input columns, whatever their names. Empty input produces empty output, and
no stage truncates very long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilltrip.llm.decontamination import Decontaminator
from tilltrip.llm.jobs import MIXTURE, store_tokens
from tilltrip.llm.language import LanguageModel, filter_identified_language
from tilltrip.llm.near_duplicates import NearDuplicateDetector
from tilltrip.llm.tables import read_corpus_table, read_documents
from tilltrip.session import new_scratch_path, release_unused
from tilltrip.sources.tables import write_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labeled documents and drop documents in no known language.

    Texts that are null, empty or have no letters are also dropped. A missing language label only
    excludes a row from training. Duplicate rows are either all kept or all dropped.
    """
    return filter_identified_language(docs, LanguageModel.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. Rows with a null id or no words never count as duplicates.
    """
    return NearDuplicateDetector().drop(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are either
    all kept or all dropped.
    """
    return Decontaminator().drop(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that every source meets its target word count.

    A null source forms its own group, a null text has zero words, and every duplicate row counts.
    """
    return MIXTURE.apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return each document's start offset, length and checksum.

    A null or empty text is stored as just the EOS token. Null ids sort first, and all duplicate
    rows are stored.
    """
    return store_tokens(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixture", mix_sources),
    ("token_store", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing and reading back each output."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        release_unused(spark)
    return docs
