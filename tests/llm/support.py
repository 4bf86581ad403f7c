"""Helpers for building and reading test corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.llm import tables
from tests.support import create_df

# Null, empty, blank, short, irregularly spaced, non-ASCII and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "ÉCOLE école Ünï 😀😀 no break space nul\x00byte",
    "\n\nline\r\nline\r\n  \nline",
    "x" * 300 + " " + "x" * 299 + "y",
    " ".join(f"Word{i * i % 9973}" for i in range(30_000)),
]


def generate_text(seed, n_words, vocabulary=5000):
    """Generate a reproducible text of `n_words` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_document_rows(texts, sources=("web",)):
    """Build documents table rows with sequential IDs from 0, assigning sources round-robin."""
    return [
        (doc_id, text, None, sources[doc_id % len(sources)], text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def create_documents_df(spark, rows):
    """Create a DataFrame with the documents table schema."""
    return create_df(spark, tables.DOCUMENTS, rows).coalesce(2)


def write_corpus(output_dir, **rows_by_table):
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in ("documents", "pages", "benchmark", "labels"):
        schema = to_arrow_schema(StructType.fromDDL(getattr(tables, name.upper())))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])],
            schema,
        )
        pq.write_table(table, Path(output_dir) / f"{name}.parquet")
    return str(output_dir)


def read_table_rows(data_dir, table_name):
    """Read a Parquet table from `data_dir` as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
    ]


def split_on_whitespace(text, lower=False):
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]
