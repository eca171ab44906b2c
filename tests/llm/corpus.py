"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.files import sample_folder

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that could collide with the operators' internal columns and variables.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "row",
        "_salt",
        "_value",
        "words",
        "lines",
        "line",
        "at",
        "kept",
        "n_words",
        "peers",
    ),
    *(
        "fingerprint",
        "leader",
        "repeats",
        "runs",
        "cut",
        "seed",
        "spans",
        "span",
        "tokens",
        "bag",
    ),
    *(
        "score",
        "toxic",
        "size",
        "cluster",
        "lot",
        "position",
        "number",
        "part",
        "key0",
        "a.b c",
    ),
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouä"]


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def edge_case_documents() -> list[tuple]:
    """Return documents with nulls in each column, empty and long texts, and duplicate rows and IDs."""
    return [
        document(9000, None),
        document(9001, ""),
        document(9002, " \t\r\n\x0b\x0c\n"),
        document(9003, generate_text("no language", 40), lang=None),
        document(9004, generate_text("no source", 40), source=None),
        document(None, generate_text("no id", 40)),
        document(None, None, None, None),
        *[document(9005, generate_text("repeated row", 40))] * 3,
        document(9006, generate_text("shared id", 40)),
        document(9006, generate_text("shared id too", 40)),
        document(9007, "\U0001f600 É́ İ x y\x1f ﻿" + generate_text("unicode", 30)),
        document(-(2**63), generate_text("very long", 70_000)),
    ]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = SCHEMA
) -> DataFrame:
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the conflicting columns, each set to its own name, and a non-orderable map column."""
    literal_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return df.select(
        "*", *literal_columns, F.create_map(F.lit("k"), F.lit(1)).alias("meta")
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> list[tuple]:
    """Assert that the added columns are unchanged, then return the rows without them."""
    assert df.columns == [*SCHEMA.names, *CONFLICTING_COLUMNS, "meta"]
    rows = df.collect()
    assert all(row[len(SCHEMA) :] == (*CONFLICTING_COLUMNS, {"k": 1}) for row in rows)
    return [row[: len(SCHEMA)] for row in rows]


def sample_rows(table: str, scale_factor: str = "sf0.01") -> list[tuple]:
    rows = pq.read_table(f"{sample_folder(scale_factor)}/{table}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def write_documents(
    spark: SparkSession, data_dir: os.PathLike, rows: Iterable[tuple]
) -> str:
    with_conflicting_columns(make_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
