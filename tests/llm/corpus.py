"""Synthetic test documents. All words and languages are made up."""

import random
import re
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "north": "th sk ing orn wyn st al en er".split(),
    "south": "la mi co ez ñó que al en er".split(),
    "east": "ка ми ро ту же al en er".split(),
}

# Names of the operators' temporary columns, plus some names that need quoting.
COLLIDING_COLUMNS = "key node line words rank place weight origin _key _found _salt _block _place _rank a.b x`y".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, lang="north"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def doc(doc_id, text, source="a", lang="north"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_docs_df(spark, rows, partitions=3):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMA)).repartition(
        partitions, "doc_id"
    )


def with_colliding_columns(docs, *output_columns):
    """Add columns whose names collide with temporary columns and with `output_columns`."""
    return docs.select(
        "*",
        *(F.lit("given").alias(name) for name in (*COLLIDING_COLUMNS, *output_columns)),
    )


def preserves_colliding_columns(rows):
    return all(row[name] == "given" for row in rows for name in COLLIDING_COLUMNS)


def write_documents(folder, rows):
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMA), folder / "documents.parquet"
    )
    return str(folder)


def edge_case_rows():
    """Return rows covering nulls in every column, blank texts, a very long text, and duplicate ids and rows."""
    duplicate = doc(
        9004, f"{generate_text('first', 30)}\n{generate_text('second', 30)}"
    )
    return [
        doc(9000, None),
        doc(9001, ""),
        doc(9002, " \t\r\n\x0b\n", source=None),
        doc(
            9003,
            "\n".join(generate_text(f"long{line}", 200) for line in range(150)),
            source="b",
        ),
        duplicate,
        duplicate,
        doc(9004, "Same id, other text"),
        doc(9005, "12 + 34 = 46 \U0001fa81 \x00", lang=None),
        doc(None, generate_text("nameless", 25), source=None),
        doc(None, None, source=None, lang=None),
    ]


def with_peak_memory(func):
    """Call `func` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def classes(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}
