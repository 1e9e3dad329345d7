"""Test shard assignment against the optimal contiguous partitioning found by brute force."""

import json
import random
from functools import cache

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_dataframe, make_arrow_table
from tilltrip.llm.sharding import assign_shards, write_shards


@cache
def least_capacity(sizes, shards):
    if shards == 1 or not sizes:
        return sum(sizes)
    split_points = range(1, len(sizes) + 1)
    return min(
        max(sum(sizes[:split]), least_capacity(sizes[split:], shards - 1))
        for split in split_points
    )


@pytest.mark.parametrize(("copies", "shards"), [(0, 8), (60, 8), (3, 5), (0, 1)])
def test_minimizes_largest_shard_over_contiguous_partitions(spark, copies, shards):
    rng = random.Random(copies)
    texts = [f"{n}" + "é" * rng.randint(0, 200) for n in range(90)]
    texts += [texts[40]] * copies
    documents = make_dataframe(spark, enumerate(texts))
    assignments = assign_shards(documents, shards).orderBy("shard", "slot").collect()

    expected_order = sorted(range(len(texts)), key=lambda n: (texts.index(texts[n]), n))
    assert [row.doc_id for row in assignments] == expected_order
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == 90
    rows_by_shard = [
        [row for row in assignments if row.shard == shard] for shard in range(shards)
    ]
    assert all(
        rows and [row.slot for row in rows] == [*range(len(rows))]
        for rows in rows_by_shard
    )
    group_sizes = tuple(
        (len(text.encode()) + 1) * texts.count(text) for text in texts[:90]
    )
    assert max(
        sum(row.size for row in rows) for rows in rows_by_shard
    ) == least_capacity(group_sizes, shards)


def test_handles_null_empty_and_duplicate_rows_with_fewer_groups_than_shards(spark):
    documents = make_dataframe(spark, [(5, "ab"), (5, "ab"), (None, None), (7, "")])
    expected = [(5, 3, 0, 0), (5, 3, 0, 1), (None, 1, 1, 0), (7, 1, 1, 1)]
    assert_rows_equal(assign_shards(documents, 8), expected)
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(documents, 0)


@pytest.mark.parametrize("shards", [3, 1])
def test_writes_full_rows_partitioned_by_shard_and_sorted_by_slot(
    spark, tmp_path, shards
):
    rows = [(n, "copy" if n % 3 == 0 else f"text {n}" * n) for n in range(45)]
    rows += [(None, None), (50, ""), (51, "twice"), (51, "twice")]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    documents = make_dataframe(session, rows)
    write_shards(documents, str(tmp_path), shards)

    assignments = sorted(
        assign_shards(documents, shards).collect(), key=lambda row: row.slot
    )
    full_rows = make_arrow_table("documents", rows).drop_columns("shard").to_pylist()
    rows_by_id = {row["doc_id"]: row for row in full_rows}
    sizes = json.loads((tmp_path / "manifest.json").read_text())["shard_sizes"]
    for shard, size in zip(range(shards), sizes, strict=True):
        files = sorted(tmp_path.glob(f"documents/shard={shard}/part-*"))
        written_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert written_rows == [
            rows_by_id[row.doc_id] for row in assignments if row.shard == shard
        ]
        assert size == sum(row.size for row in assignments if row.shard == shard)
    assert len([*tmp_path.glob("documents/*/part-*")]) > shards


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    write_shards(make_dataframe(spark, []), str(tmp_path), 2)
    assert json.loads((tmp_path / "manifest.json").read_text()) == {
        "shard_sizes": [0, 0]
    }
