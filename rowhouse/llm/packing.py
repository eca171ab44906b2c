"""Pack documents into fixed-length training sequences, reducing padding and separating duplicates.

Uses best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024) with two
constraints: a sequence holds at most one document per duplicate cluster, so that the model does not
learn to copy, and a limited number of documents per source.

Document chunks are hash-partitioned into buckets of a few thousand (the ``lot`` column), which are
packed in parallel. Each bucket therefore reflects the corpus's distribution of sizes and sources,
and a very large source or cluster is spread across all buckets.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.fingerprints import value_hash
from rowhouse.functions.sql import identifier
from rowhouse.llm.documents import DOC_KEY
from rowhouse.llm.tokens import Tokenizer
from rowhouse.operators.frames import summarize
from rowhouse.storage.workspace import materialize, materialize_measured


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Each bin holds up to ``capacity`` tokens and ``max_per_source`` chunks per source (None for no
    limit). Documents are duplicates if they have the same ``cluster_column`` value: their text by
    default, or a column such as a near-duplicate cluster ID. ``lot_size`` is the mean number of
    chunks per bucket; larger buckets slightly reduce padding but take longer to pack.
    """

    capacity: int = 2048
    max_per_source: int | None = 1
    cluster_column: str = "text"
    lot_size: int = 4096

    def __post_init__(self) -> None:
        limits = (self.capacity, self.max_per_source, self.lot_size)
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError("capacity, max_per_source and lot_size must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    config: PackingConfig = PackingConfig(),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc, doc_id, source, token_start, n_tokens, bin_id, bin_offset`` for each chunk.

    Each document consists of its tokens plus an end-of-text token. Only documents that exceed the
    capacity are split, into full chunks and a remainder, and no tokens are dropped. Chunks are
    placed largest first, with ties in document order, each in the fullest eligible bin of its
    bucket. Bin IDs are unique but not contiguous. The result is independent of input partitioning.

    If given, ``groups`` (the output of ``find_near_duplicates``) overrides the cluster column. It
    is joined to the document sizes to avoid shuffling text.

    Null or empty text yields only the end-of-text token. A null source or cluster never conflicts.
    Duplicate rows are all packed and treated as duplicates of each other. Empty input returns no
    rows.
    """
    capacity = config.capacity
    doc_sizes = docs.select(
        F.expr(f"{DOC_KEY} AS doc"),
        F.expr("string(source) AS source"),
        F.expr(f"{value_hash(identifier(config.cluster_column))} AS cluster"),
        (tokenizer.count(F.col("text")) + 1).alias("size"),
    )
    doc_sizes = summarize(doc_sizes, doc_sizes.columns, "count(*) AS repeats")
    chunk_count_expr = f"coalesce(sum(repeats * ceil(size / {capacity})), 0)"
    doc_sizes, n_chunks = materialize_measured(doc_sizes, None, chunk_count_expr)
    n_buckets = n_chunks // config.lot_size + 1
    if groups is not None:
        duplicates = materialize(
            groups.where("doc != leader").select("doc", "leader").distinct()
        )
        cluster = F.expr(value_hash("coalesce(leader, doc)"))
        doc_sizes = doc_sizes.join(duplicates, "doc", "left").withColumn(
            "cluster", cluster
        )

    chunks = (
        doc_sizes.selectExpr("*", "explode(sequence(1, repeats)) AS repeat")
        .selectExpr("*", f"explode(sequence(0, size - 1, {capacity})) AS token_start")
        .selectExpr(
            *("doc", "source", "cluster", "token_start"),
            f"least(size - token_start, {capacity}) AS n_tokens",
            f"pmod(xxhash64(doc, source, cluster, repeat, token_start), {n_buckets}) AS lot",
        )
    )

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("doc", "token_start", "source", "cluster")
        ]
        bucket = bucket.sort_by([("n_tokens", "descending"), *tiebreakers])
        sizes, sources, clusters = (
            bucket[c].to_pylist() for c in ("n_tokens", "source", "cluster")
        )
        bins, offsets = zip(*pack_best_fit(sizes, sources, clusters, config))
        return bucket.append_column("bin", [bins]).append_column(
            "bin_offset", [offsets]
        )

    placement_schema = chunks.selectExpr("*", "0L AS bin", "0L AS bin_offset").schema
    placements = chunks.groupBy("lot").applyInArrow(pack_bucket, placement_schema)
    bin_id = f"bin * {n_buckets} + lot AS bin_id"
    return placements.selectExpr(
        "doc", "doc.doc_id", "source", "token_start", "n_tokens", bin_id, "bin_offset"
    )


def build_packed_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build ``bin_id, tokens, starts`` sequences from the output of ``pack_documents``.

    Sequences are not padded. ``starts`` holds the chunk offsets, at which the trainer should reset
    attention and position IDs.
    """
    texts = summarize(docs, [f"{DOC_KEY} AS doc"], "first(text) AS text")
    tokens = F.array_append(tokenizer.encode(F.col("text")), tokenizer.end_of_text)
    spans = summarize(
        placements, ["doc"], "collect_set(struct(token_start, n_tokens)) AS cuts"
    )
    chunk = "struct(c.token_start, slice(tokens, int(c.token_start) + 1, int(c.n_tokens)) AS piece)"
    chunks = texts.join(spans, "doc").select("doc", "cuts", tokens.alias("tokens"))
    chunks = chunks.selectExpr("doc", f"inline(transform(cuts, c -> {chunk}))")
    placed_chunks = placements.join(chunks, ["doc", "token_start"])
    bins = summarize(
        placed_chunks,
        ["bin_id"],
        "sort_array(collect_list(struct(bin_offset, piece))) held",
    )
    return bins.selectExpr(
        "bin_id", "flatten(held.piece) AS tokens", "held.bin_offset AS starts"
    )


def pack_best_fit(
    sizes: Iterable[int], sources: Sequence, clusters: Sequence, config: PackingConfig
) -> Iterator[tuple[int, int]]:
    """Assign chunks to bins in input order, yielding each chunk's bin ID and offset.

    Open bins are sorted by remaining capacity. The search starts at the first bin with enough space
    and scans forward until it finds one without a conflict. Ties go to the oldest bin.
    """
    source_bits = (
        _assign_conflict_bits(sources) if config.max_per_source else [0] * len(sources)
    )
    open_bins: list[tuple[int, int, _BinBitmaps]] = []
    n_bins = 0
    for size, source, cluster in zip(
        sizes, source_bits, _assign_conflict_bits(clusters)
    ):
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            bitmaps = open_bins[i][2]
            if not (bitmaps.sources[-1] & source or bitmaps.clusters & cluster):
                remaining, bin_id, _ = open_bins.pop(i)
                break
        else:
            remaining, bin_id = config.capacity, n_bins
            bitmaps = _BinBitmaps([0] * (config.max_per_source or 1))
            n_bins = n_bins + 1
        bitmaps.add(source, cluster)
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id, bitmaps))
        yield bin_id, config.capacity - remaining


@dataclass
class _BinBitmaps:
    """Conflict bitmaps for a bin. ``sources[k]`` marks sources with more than k chunks in it."""

    sources: list[int]
    clusters: int = 0

    def add(self, source: int, cluster: int) -> None:
        level = next(k for k, bitmap in enumerate(self.sources) if not bitmap & source)
        self.sources[level] |= source
        self.clusters |= cluster


def _assign_conflict_bits(values: Sequence) -> list[int]:
    """Assign a bit to each duplicated value. Unique and null values cannot conflict and get 0."""
    duplicated = (
        value for value, n in Counter(values).items() if n > 1 and value is not None
    )
    bits = {value: 1 << i for i, value in enumerate(duplicated)}
    return [bits.get(value, 0) for value in values]
