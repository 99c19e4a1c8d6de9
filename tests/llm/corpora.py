"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' internal columns, some differing only in case.
CONFLICTING_COLUMN_NAMES = "doc Size draw copies original row found score _key _KEY_ node target text.length words lines cut".split()


def prose(seed: int, num_words: int) -> str:
    """Generate random text whose word sequences are effectively unique to the seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def edited(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"x{rng.getrandbits(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_documents(first_id: int) -> list[tuple]:
    texts = [
        None,
        "",
        " \n\t ",
        "...",
        "É ß İ ΑΣ 中文 🙂 x́",
        "<|endoftext|> it's\r\n3.14",
        prose(1, 60_000),
    ]
    rows = [(first_id + offset, text) for offset, text in enumerate(texts)]
    return [*rows, rows[4], (None, "a text without an id")]


def documents(spark, rows, add_conflicting_columns: bool = True):
    """Build a three-partition DataFrame from (id, text) or (id, text, source) rows in random order."""
    rows = random.Random(0).sample([(*row, "web")[:3] for row in rows], len(rows))
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [
        f"'{name}' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if add_conflicting_columns
    ]
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_columns)


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def get_test_data_dir(name: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def read_test_rows(table: str, name: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_test_data_dir(name)}/{table}.parquet").to_pylist()
