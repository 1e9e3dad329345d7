"""On-disk storage for a tokenised corpus, Huffman-encoded in independently decodable blocks.

A store is a directory with two entries:

``documents``
    Parquet files sorted by ``doc_id``. Each row holds a document's ``n_tokens``, its encoded
    ``payload``, and ``checkpoints``, the bit offset of each block in the payload. ``part`` is the
    file's partition index, and ``offset`` is the number of tokens before the row in that file.
``manifest.json``
    The code length of each token id, the tokens per block, and each part's starting token offset.
    It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilltrip.functions.arrays import literal_array
from tilltrip.llm.batches import to_binary_array, get_bytes_and_offsets, split_batches
from tilltrip.llm.huffman import HuffmanCode, limited_code_lengths
from tilltrip.llm.tokenizing import TextEncoder
from tilltrip.session import materialize
from tilltrip.sources.folders import read_json, write_json
from tilltrip.tasks import lengths_to_offsets

_ENCODED_SCHEMA = "doc_id long, n_tokens long, payload binary, checkpoints array<long>"
_STORED_SCHEMA = f"{_ENCODED_SCHEMA}, offset long, part int"
_DECODED_SCHEMA = "doc_id long, start long, ids binary"
# Payloads are already compressed. Small row groups let a reader seek to a document.
_PARQUET_OPTIONS = {"compression": "none", "parquet.block.size": str(16 << 20)}


def write_token_store(
    documents: DataFrame,
    path: str,
    encoder: TextEncoder,
    max_code_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Tokenise each ``text`` and write the ids to the new directory ``path``, sorted by ``doc_id``.

    The Huffman code is built from corpus-wide token counts, and documents are encoded before
    sorting to minimise shuffle size. Null text is treated as empty, null ids sort first, and rows
    with duplicate ids are all kept, ordered by token count. Empty input produces an empty store.
    A very long text remains one row and is encoded by a single task.
    """
    spark = documents.sparkSession
    tokenized = _tokenize_documents(documents, encoder)
    code_lengths = limited_code_lengths(
        _count_token_ids(tokenized, encoder.id_type), max_code_bits
    )
    encode = partial(
        _encode_batches, HuffmanCode(code_lengths, block_tokens), encoder.id_type
    )
    ordered = tokenized.mapInArrow(encode, _ENCODED_SCHEMA).orderBy(
        "doc_id", "n_tokens", F.xxhash64("payload")
    )
    indexed = ordered.mapInArrow(_with_offsets, f"{_ENCODED_SCHEMA}, offset long")
    writer = indexed.withColumn("part", F.spark_partition_id()).write
    writer.options(**_PARQUET_OPTIONS).parquet(f"{path}/documents")

    part_sizes = dict(
        _read_encoded_documents(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    part_starts = accumulate(
        (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))),
        initial=0,
    )
    manifest = {
        "code_lengths": code_lengths.tolist(),
        "block_tokens": block_tokens,
        "part_starts": list(part_starts),
    }
    write_json(spark, f"{path}/manifest.json", manifest)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored ``doc_id`` with its global token offset ``start`` and its token ``ids``.

    The ids are packed as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    code, part_starts = _read_manifest(spark, path)
    return _read_encoded_documents(spark, path).mapInArrow(
        partial(_decode_batches, code, part_starts), _DECODED_SCHEMA
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the rows of :func:`read_token_store`, sliced to the token range ``[start, stop)``.

    This lets training resume at any token. Parts outside the range are skipped using Parquet
    statistics, and blocks using their checkpoints. A range with no tokens returns no rows.
    """
    if not 0 <= start <= stop:
        raise ValueError("A range of tokens needs 0 <= start <= stop")
    code, part_starts = _read_manifest(spark, path)
    part_range = (np.searchsorted(part_starts, [start, stop - 1], "right") - 1).tolist()
    doc_start = literal_array(part_starts.tolist(), "long")[F.col("part")] + F.col(
        "offset"
    )
    bounds = {
        "before": doc_start,
        "low": F.greatest(start - doc_start, F.lit(0)),
        "high": F.least(stop - doc_start, "n_tokens"),
    }
    candidates = (
        _read_encoded_documents(spark, path)
        .filter(F.col("part").between(*part_range))
        .withColumns(bounds)
    )
    return candidates.filter("low < high").mapInArrow(
        partial(_decode_batch_ranges, code), _DECODED_SCHEMA
    )


def _read_manifest(spark: SparkSession, path: str) -> tuple[HuffmanCode, np.ndarray]:
    """Return the store's Huffman code and the starting token offset of each part."""
    manifest = read_json(spark, f"{path}/manifest.json")
    if manifest is None:
        raise FileNotFoundError(f"No complete token store at {path}")
    code = HuffmanCode(manifest["code_lengths"], manifest["block_tokens"])
    return code, np.array(manifest["part_starts"])


def _read_encoded_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMA).parquet(f"{path}/documents")


def _tokenize_documents(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    encoder_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(encoder)}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has only one core, and each extra tokenizer thread would allocate its own heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse broadcast values across tasks, which preserves the encoder's cache.
        local_encoder = encoder_broadcast.value.pop("encoder", None) or pickle.loads(
            encoder_broadcast.value["pickled"]
        )
        for batch in split_batches(batches):
            ids, counts = local_encoder.encode(batch["text"])
            packed = to_binary_array(ids, counts * ids.itemsize)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})
        encoder_broadcast.value["encoder"] = local_encoder

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    tokenized = materialize(
        texts.mapInArrow(tokenize_batches, "doc_id long, ids binary")
    )
    encoder_broadcast.destroy()
    return tokenized


def _count_token_ids(tokenized: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Count the occurrences of each token id. The result size is bounded by the vocabulary size."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids"):
            counts = np.bincount(
                get_bytes_and_offsets(batch["ids"])[0].view(id_type),
                minlength=len(totals),
            )
            counts[: len(totals)] += totals
            totals = counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"id": seen_ids, "count": totals[seen_ids]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = dict(partial_counts.groupBy("id").sum("count").collect())
    return np.array(
        [totals.get(token_id, 0) for token_id in range(max(totals, default=0) + 1)]
    )


def _encode_batches(
    code: HuffmanCode, id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        id_bytes, offsets = get_bytes_and_offsets(batch["ids"])
        counts = np.diff(offsets) // id_type.itemsize
        columns = [
            batch["doc_id"],
            counts,
            *code.encode(id_bytes.view(id_type), counts),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "payload", "checkpoints"])


def _with_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for batch in batches:
        offsets = base_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        yield batch.append_column("offset", pa.array(offsets[:-1]))
        base_offset = offsets[-1]


def _decode_batches(
    code: HuffmanCode, part_starts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "payload"):
        counts = batch["n_tokens"].to_numpy()
        ids = code.decode(batch["payload"], batch["checkpoints"], counts).astype("<u4")
        starts = part_starts[batch["part"].to_numpy()] + batch["offset"].to_numpy()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": starts,
                "ids": to_binary_array(ids, 4 * counts),
            }
        )


def _decode_batch_ranges(
    code: HuffmanCode, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "payload"):
        doc_starts, low, high = (
            batch[name].to_numpy() for name in ("before", "low", "high")
        )
        ids = code.decode_between(batch["payload"], batch["checkpoints"], low, high)
        packed = to_binary_array(ids.astype("<u4"), 4 * (high - low))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "start": doc_starts + low, "ids": packed}
        )
