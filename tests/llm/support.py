"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00 a\x1cb\u00a0c\u2028d\x85e",
    "İÉ ǅ 😀😀 迂回\n\n\n",
    "same",
    "same",
]


def words(count, seed, vocabulary=100_000):
    """Generate pronounceable random words that rarely repeat unless the vocabulary is small."""
    syllables = "ba de fi go hu ka le mi no pu".split()
    word_ids = random.Random(seed).choices(range(10, 10 + vocabulary), k=count)
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def make_prose(count, seed, vocabulary=100_000):
    return " ".join(words(count, seed, vocabulary)) + "."


def make_document_rows(texts):
    return [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def documents(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, make_document_rows(texts))


def table(spark, name, rows):
    return make_df(spark, TABLE_SCHEMAS[name], rows)


def write_corpus(folder, **tables):
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_saved_rows(folder, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def read_saved_texts(folder, name="documents"):
    return [row[1] for row in read_saved_rows(folder, name)]
