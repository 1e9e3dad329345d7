"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = """
    row size count node parent group digest label score draw cell hashes spans line vector shard
    held_out kept document quota tags
""".split()
SYLLABLES = {
    "north": "ka tor vin sk jø ul fr ek".split(),
    "south": "la mi ño ci ra do que se".split(),
    "east": "ми ро ка ст вы же ну до".split(),
}


def words(seed, count, language="north"):
    rng = random.Random(seed % 2**32)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def generate_text(seed, count, language="north"):
    return " ".join(words(seed, count, language))


def replace_words(text, *positions, mark="edit"):
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"{mark}{n}" if n in positions else word
        for n, word in enumerate(text.split(" "))
    )


def split_ascii_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_arrow_table(name, rows):
    """Build an Arrow table, padding short rows with nulls and appending ``CLASHING_COLUMNS``."""
    schema = SCHEMAS[name]
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in CLASHING_COLUMNS:
        table = table.append_column(column, pa.repeat("extra", len(table)))
    return table


def make_dataframe(spark, rows, name="documents", partitions=3):
    return spark.createDataFrame(make_arrow_table(name, rows)).repartition(partitions)


def write_corpus(directory, **rows_by_table):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, checking all pairs."""
    labels = {node: node for node in nodes}
    for src in nodes:
        for dst in nodes:
            if src < dst and labels[src] != labels[dst] and has_edge(src, dst):
                low, high = sorted([labels[src], labels[dst]])
                labels = {
                    node: low if label == high else label
                    for node, label in labels.items()
                }
    return labels


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
