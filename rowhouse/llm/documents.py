"""Shared conventions and helpers for document tables, which have ``doc_id`` and ``text`` columns.

* Null text is treated as empty.
* A document is identified by its ID and text together. Rows that share only the ID are different
  documents; rows that share both are *duplicate rows* of one document.
* Documents are ordered by ID (nulls last), with ties broken by a hash of the text.
* Operators that report on documents ignore extra columns. Operators that return documents pass
  extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowhouse.functions.sql import quote
from rowhouse.operators.frames import ensure_min_partitions

WORD_PATTERN = quote(r"[^\x20\x09-\x0D]+")

DOC_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``, with enough partitions to use every core."""
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def with_doc_key(docs: DataFrame, key: str = DOC_KEY) -> DataFrame:
    """Return the key as ``doc``, nesting the input in a ``row`` struct to avoid name collisions."""
    return docs.selectExpr(f"{key} AS doc", "struct(*) AS row")


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, key: str = DOC_KEY
) -> DataFrame:
    """Return the documents whose key is not in the ``doc`` column of ``excluded``."""
    return (
        with_doc_key(docs, key)
        .join(excluded.select("doc"), "doc", "left_anti")
        .select("row.*")
    )


def unpack_with_text(df: DataFrame) -> DataFrame:
    """Flatten ``row``, replacing its text with ``text`` and updating any integer ``n_chars``."""
    row = df["row"].withField("text", df["text"])
    schema = df.schema["row"].dataType
    if "n_chars" in schema.names and schema["n_chars"].dataType.typeName() in (
        "integer",
        "long",
    ):
        length = F.expr("if(text <=> row.text, row.n_chars, length(text))")
        row = row.withField("n_chars", length)
    return df.select(row.alias("row")).select("row.*")
