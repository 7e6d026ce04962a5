"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

from pixelframe.batches import create_local_dataframe

CORPUS_SCHEMA = "doc_id long, text string"
SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "digest",
    "key",
    "item",
    "size",
    "first",
    "score",
    "label",
    "matches",
    "_block",
    "a.b c",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "x",
    "İstanbul ǅ ß \u00a0 😀 \x00 中文",
    "a" * 3000,
    "ab " * 700_000,
]


def random_words(
    seed, count, syllables=("ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "vu", "ze")
):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed, count, **kwargs):
    return " ".join(random_words(seed, count, **kwargs))


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"new{position}" if position in positions else word
        for position, word in enumerate(words)
    )


def make_edge_case_rows(first_id=1000):
    """Return rows covering edge-case texts, a duplicate row, an ID with two texts, and null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate_text = random_text("twice", 60)
    other_text = random_text("other", 60)
    null_id_text = random_text("nameless", 60)
    return [
        *rows,
        (2000, duplicate_text),
        (2000, duplicate_text),
        (2000, other_text),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
    ]


def make_corpus(spark, rows):
    return create_local_dataframe(spark, list(rows), CORPUS_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus_tables(output_dir, **tables):
    """Write the corpus tables as Parquet with the conflicting columns appended. Rows may omit trailing columns."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in tables.get(name, [])], pa.schema(schema)
        )
        for column_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(column_name, pa.repeat(column_name, len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def tokenize_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def shingle_counts(text):
    words = tokenize_words((text or "").lower())
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def probability_jaccard(left, right):
    weights = Counter(
        (left[shingle], right[shingle]) for shingle in left.keys() | right.keys()
    )
    return sum(
        n
        / sum(
            m * max(other_x / x, other_y / y)
            for (other_x, other_y), m in weights.items()
        )
        for (x, y), n in weights.items()
        if x and y
    )


def smallest_linked(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_clusters(shingles_by_id, threshold=0.8):
    """Map each ID to its cluster label by comparing all pairs."""
    pairs = combinations(shingles_by_id.items(), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if probability_jaccard(left, right) >= threshold - 1e-9
    ]
    return smallest_linked(shingles_by_id, edges)
