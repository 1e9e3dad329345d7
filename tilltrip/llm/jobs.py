"""Jobs that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.functions.arrays import literal_array
from tilltrip.llm.collocations import CollocationMiner
from tilltrip.llm.columns import optimization_barrier, is_finite_vector
from tilltrip.llm.decontamination import Decontaminator
from tilltrip.llm.language import LanguageModel
from tilltrip.llm.licenses import LicenseScanner
from tilltrip.llm.lines import LineDeduplicator
from tilltrip.llm.mixing import Mixture, cyclic_weights
from tilltrip.llm.near_duplicates import NearDuplicateDetector
from tilltrip.llm.pii import find_personal_data
from tilltrip.llm.pii_rules import BASE_KINDS
from tilltrip.llm.quality import FactorizationMachine
from tilltrip.llm.search import quantize, top_inner_products
from tilltrip.llm.sharding import assign_shards, write_shards
from tilltrip.llm.tables import read_corpus_table, read_documents
from tilltrip.llm.token_store import read_token_store, write_token_store
from tilltrip.llm.tokenizing import TextEncoder
from tilltrip.llm.whitening import Whitening
from tilltrip.session import materialize, resolve_output_folder

QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_TOKEN_ID = 2
MIXTURE = Mixture(cyclic_weights(5, 2, 1))
NUM_SHARDS = 8
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
WHITENING_SCALE = 64
WHITENING_OFFSET = 1_000_000
NUM_COMPONENTS = 16
PHRASES_PER_LANGUAGE = 2_000


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% of them from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = _is_in_fold(0, folds=5)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    # Length is the only metadata feature, so that scores do not depend on a document's source.
    length_bucket = F.floor(F.log2(F.length("text")))
    model = FactorizationMachine().fit(
        documents,
        train_labels.select("doc_id", F.col("quality").alias("label")),
        [length_bucket],
    )
    scored = documents.select(
        "doc_id", is_held_out, model.score(F.col("text")).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def huffman_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, then read it back and summarize each document."""
    return store_tokens(read_documents(spark, data_dir), output_dir)


def store_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store and read back each document's start offset, token count and checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    path = resolve_output_folder(spark, output_dir, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_store(documents, path, TextEncoder(tokenizer_path, END_TOKEN_ID))
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    stored = read_token_store(spark, path)
    return stored.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's target."""
    plan = MIXTURE.plan(read_documents(spark, data_dir))
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "repeats"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% of them from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = _is_in_fold(2, folds=4)
    model = LanguageModel.fit(documents.filter(~is_held_out))
    predictions = documents.select(
        "doc_id", is_held_out, model.predict(F.col("text")).alias("best")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score"
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return LineDeduplicator().apply(read_documents(spark, data_dir))


def threshold_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    vector = quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return top_inner_products(queries, vectors, NUM_NEIGHBOURS)


def minimax_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts.

    Also writes the shards to ``output_dir`` if it is set.
    """
    documents = read_documents(spark, data_dir)
    if output_dir:
        write_shards(documents, output_dir, NUM_SHARDS)
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    assignments = assign_shards(documents, NUM_SHARDS, checksum)
    # Balancing by bytes does not guarantee stable assignments when a shard is added.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a SHA-256 digest of the base spans."""

    def format_spans(col_name: str) -> Column:
        formatted = F.transform(
            col_name, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    detections = find_personal_data(read_documents(spark, data_dir))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    ).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.size(detections["spans"]).cast("long").alias("n_spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 75% of their five-word shingles."""
    return NearDuplicateDetector().components(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and the best-matching item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return Decontaminator().report(read_documents(spark, data_dir), benchmark)


def whitened_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Whiten all valid embeddings using the top 16 principal components of the distinct vectors.

    Values are first quantized to integers by flooring, and short embeddings are zero-padded.
    Also saves the projection to ``output_dir`` if it is set.
    """
    quantized = materialize(
        _quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    )
    distinct_vectors = materialize(quantized.select("vector").distinct())
    whitening = Whitening.fit(distinct_vectors, NUM_COMPONENTS)
    if output_dir:
        whitening.save(spark, output_dir)
    n = distinct_vectors.count()
    component_idx = F.col("place")
    with_deviation = quantized.withColumn(
        "deviation", _scaled_squared_deviation(distinct_vectors, n)
    )
    coordinates = F.posexplode(whitening.project(F.col("vector"))).alias(
        "place", "whitened"
    )
    return with_deviation.select("vec_id", "deviation", coordinates).select(
        "vec_id",
        (component_idx + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        literal_array(whitening.explained.tolist(), "double")[component_idx].alias(
            "explained"
        ),
        F.lit(whitening.identity_error(distinct_vectors)).alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 collocations of two to four words for each language."""
    top_phrases = CollocationMiner().top(
        read_documents(spark, data_dir), PHRASES_PER_LANGUAGE
    )
    count_exprs = (
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
    )
    return top_phrases.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *count_exprs, "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses whose phrases or notices it contains.

    The score is 1.0 if a phrase matches, otherwise the highest notice containment (0.0 if none).
    """

    def format_labels(*label_cols: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.concat(*label_cols))), ",")

    max_containment = F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    report = LicenseScanner().report(read_documents(spark, data_dir))
    return report.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start_word").cast("long").alias("first_word"),
        F.array_max("places.start_word").cast("long").alias("last_word"),
        format_labels("places.label").alias("base_labels"),
        format_labels("places.label", "notices.label").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def _quantize_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and quantized ``vector`` for finite embeddings whose values fit in longs."""
    quantized = optimization_barrier(
        quantize(F.col("embedding"), WHITENING_SCALE)
    ).alias("vector")
    vectors = embeddings.select("vec_id", quantized).dropna(subset="vector")
    max_dim = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    offsets = F.array_repeat(F.lit(WHITENING_OFFSET), max_dim)
    shifted = F.zip_with(
        "vector", offsets, lambda x, offset: F.try_add(F.coalesce(x, F.lit(0)), offset)
    )
    shifted_vectors = vectors.withColumn("vector", optimization_barrier(shifted))
    return shifted_vectors.filter(is_finite_vector(F.col("vector")))


def _scaled_squared_deviation(vectors: DataFrame, n: int) -> Column:
    """Return the squared L2 norm of ``n * vector - sum(vectors)``, or null on overflow."""
    entries = vectors.select(F.posexplode("vector").alias("dimension", "entry"))
    sum_expr = F.sum(F.col("entry").cast("decimal(20, 0)")).try_cast("long")
    dim_sums = [
        dim_sum
        for _, dim_sum in sorted(entries.groupBy("dimension").agg(sum_expr).collect())
    ]

    def scaled_deviation(entry: Column, dim_sum: Column) -> Column:
        return F.try_subtract(F.try_multiply(entry, F.lit(n)), dim_sum)

    def add_square(acc: Column, x: Column) -> Column:
        return F.try_add(acc, F.try_multiply(x, x))

    deviations = F.zip_with("vector", literal_array(dim_sums, "long"), scaled_deviation)
    return F.aggregate(deviations, F.lit(0).cast("long"), add_square)


def _is_in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold).alias("held_out")
