"""Cluster and deduplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowhouse.llm.documents import DOC_KEY, with_doc_key
from rowhouse.llm.gray_index import find_hamming_edges
from rowhouse.operators.frames import summarize
from rowhouse.operators.graphs import connected_components
from rowhouse.operators.skew import lookup_join
from rowhouse.storage.workspace import materialize, materialize_measured, scratch_folder

_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc`` (the key), ``doc_id``, ``fingerprint`` and ``leader`` for each input row.

    Fingerprints match if they differ in at most ``max_distance`` bits, and no match is missed.
    Clusters are the connected components of these matches. ``leader`` is the smallest key in the
    cluster and identifies its canonical document, which may be the document itself.

    Null texts and texts without words have fingerprint 0, which is matched like any other. Exact
    copies and duplicate rows are searched as a single fingerprint. A document with a null ID is
    canonical only if its cluster has no non-null ID. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 63"
        )
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(F.expr(f"{DOC_KEY} AS doc"), fingerprint))
    with scratch_folder(docs.sparkSession) as scratch:
        distinct = summarize(
            fingerprints, ["fingerprint"], "min(doc) AS doc", "count(*) AS copies"
        )
        distinct, n_distinct = materialize_measured(distinct, scratch, "count(*)")
        edges = materialize(
            find_hamming_edges(distinct, n_distinct, max_distance, scratch), scratch
        )
        components = connected_components(edges).toDF("fingerprint", "component")
        clustered = (
            distinct.join(components, "fingerprint", "left")
            .where("copies > 1 OR component IS NOT NULL")
            .selectExpr(
                "fingerprint", "doc", "coalesce(component, fingerprint) AS component"
            )
        )
        clustered = materialize(clustered, scratch)
        canonical_keys = summarize(clustered, ["component"], "min(doc) AS leader")
        canonical_lookup = lookup_join(clustered, canonical_keys, "component").select(
            "fingerprint", "leader"
        )
        canonical_lookup = materialize(canonical_lookup)
    return lookup_join(
        fingerprints, canonical_lookup, "fingerprint", "left"
    ).selectExpr("doc", "doc.doc_id", "fingerprint", "coalesce(leader, doc) AS leader")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the canonical document's row, unchanged, for each ``find_near_duplicates`` cluster.

    If the canonical document has duplicate rows, the remaining columns break the tie.
    """
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    canonical_keys = clusters.where("doc = leader").select("doc").distinct()
    first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
    deduplicated = with_doc_key(docs).groupBy("doc").agg(first_row)
    return deduplicated.join(canonical_keys, "doc", "left_semi").select("row.*")


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each shingle's words are
    joined with spaces and hashed with XXH64 (seed 42). A text with fewer than ``shingle_words``
    words forms a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return F.arrow_udf(compute_fingerprints, "bigint")(text)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(42))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )
