"""Small test corpora. All texts, credentials and insults here are synthetic."""

import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "doc",
        "row",
        "size",
        "count",
        "score",
        "shard",
        "slot",
        "bucket",
        "origin",
        "copies",
        "weight",
        "words",
    ),
    *(
        "fingerprint",
        "leader",
        "phrase",
        "term",
        "start",
        "end",
        "kept",
        "label",
        "id",
        "vector",
        "_salt",
        "a.b",
    ),
)

INSULTS = ("blockhead", "nincompoop", "dunderhead", "ninny", "numbskull", "dolt")
_SYLLABLES = ("ka", "lo", "mi", "ré", "su", "tö", "na", "Vi", "po", "gu", "ze", "shi")


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def assign_fold(doc_id: int | None, num_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def table(name: str, rows: list[tuple], add_clashing_columns: bool = False) -> pa.Table:
    """Build an Arrow table with the named corpus schema. Missing trailing values are null."""
    schema = SCHEMAS[name]
    rows = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    for column in CLASHING_COLUMNS * add_clashing_columns:
        rows = rows.append_column(column, pa.repeat("extra", len(rows)))
    return rows


def write_corpus(
    corpus_dir: Path, add_clashing_columns: bool = False, **tables: list[tuple]
) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, []), add_clashing_columns),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_corpus_rows(corpus_dir: str, table_name: str) -> list[tuple]:
    rows = pq.read_table(
        f"{corpus_dir}/{table_name}.parquet", columns=SCHEMAS[table_name].names
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def write_edge_case_corpus(corpus_dir: Path) -> str:
    """Write tables with nulls, empty and very long texts, ties, duplicate rows and column name collisions."""
    rng = random.Random(7)
    item = generate_text(rng, 30)
    shared_text = generate_text(rng, 80)
    duplicate_text = generate_text(rng, 60) + " token=abcdefgh"
    texts = [
        *(
            None,
            "",
            " \t\n",
            "word",
            "WORD",
            "two words",
            "\x00😀 ÉK",
            "=" * 900,
            "ab " * 400,
        ),
        f"{generate_text(rng, 60_000)} {item} password: {'0a' * 14}\n\nReleased under the MIT License.",
        f"😀 {shared_text} AKIA{'X' * 16}",
        f"{item.upper()} {shared_text}",
        *[generate_text(rng, 50)] * 3,
        *(generate_text(rng, rng.randint(1, 120)) for _ in range(30)),
    ]
    sources = ("a", "a", "B", "é", "", None)
    documents = [
        (doc_id, text, sources[doc_id % len(sources)])
        for doc_id, text in enumerate(texts, -2)
    ]
    documents += [
        (100, duplicate_text, "a"),
        (100, duplicate_text, "a"),
        (100, "same id, other text", "B"),
        (None, "no id", None),
    ]
    documents += [
        (None, None, None),
        (2**63 - 1, "word", "a"),
        (101, "", "only empty texts"),
    ]
    benchmark = [
        (10, item),
        (10, item),
        (9, item[20:]),
        (2, "Two, words!"),
        (3, None),
        (4, "?!"),
        (None, "no id"),
    ]
    labels = [(doc_id, int(doc_id % 9 == 0)) for doc_id in range(40)] + [
        (None, 1),
        (41, None),
        (9, 0),
        (1, 0),
    ]
    embeddings = [
        (vec_id, [rng.randint(-2, 2) / 2 for _ in range(3)])
        for vec_id in range(-20, 45)
    ]
    embeddings += [
        (60, None),
        (80, [1, None, 1]),
        (100, [float("nan"), 1, 1]),
        (61, [float("-inf"), 1, 1]),
    ]
    embeddings += [
        (None, [1, 1, 1]),
        (120, []),
        (62, [1]),
        (63, [1, 1, 1, 1]),
        embeddings[0],
        (140, [0, 0, 0]),
    ]
    return write_corpus(
        corpus_dir,
        True,
        documents=documents,
        benchmark=benchmark,
        labels=labels,
        embeddings=embeddings,
    )
