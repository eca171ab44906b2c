"""Score texts for toxicity with a k-nearest-neighbours (kNN) classifier.

Texts are TF-IDF vectors of words and word stems, with document frequencies from the whole corpus.
Toxic content is often a few words in hundreds, so similarity over all terms would only reflect the
topic. As is usual for this kind of classifier (Yang and Pedersen, 1997), features are therefore
selected by a significance test against the label. All words also count towards one low-weight
pooled term, so an isolated match matters less in a long text. Search over these vectors is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowhouse.llm.batches import (
    WordHashes,
    iter_text_chunks,
    combine_hashes,
    iter_texts,
    mix,
)
from rowhouse.llm.block_max import BlockMaxIndex, SparseVector
from rowhouse.operators.frames import summarize
from rowhouse.storage.location import Location
from rowhouse.storage.workspace import materialize, materialize_measured, scratch_folder

STEM_LENGTHS = (4, 5, 6, 7)

_FOLDS = 5

# A term is highly significant if it reaches this multiple of the minimum significance.
_HIGH_SIGNIFICANCE_FACTOR = 3

# Examples are near-duplicates if they match in any LSH band. Each band has two MinHash values.
_LSH_BANDS = 8
_SHINGLE_OFFSETS = range(5)

_EVIDENCE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "toxic": pa.bool_(), "similarity": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "evidence": pa.list_(_EVIDENCE_TYPE)}
)

# A text's weighted fraction of toxic votes, and the neighbours that voted.
_Vote = tuple[float, list[tuple]]


@dataclass(frozen=True)
class KnnConfig:
    """Settings for the number of ``neighbours``, training set sampling and feature selection.

    The training set is a sample of at most ``max_examples`` labelled rows with at most
    ``max_postings`` terms in total. This bounds the vocabulary and the index held by every task.
    A term is *informative* if it is at least ``min_lift`` times as frequent in toxic examples as in
    others and its G statistic reaches ``min_significance`` (p = 0.01 by default). Set both to 0 to
    use all terms in the examples. ``pooled_weight`` is used as the IDF of the pooled term.
    """

    neighbours: int = 15
    max_examples: int = 20_000
    max_postings: int = 16_000_000
    min_significance: float = 6.63
    min_lift: float = 8.0
    pooled_weight: float = 0.025


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``evidence`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents. Each neighbour's
    vote is weighted by cosine similarity. Platt scaling, fitted on cross-validated votes,
    calibrates ``score`` to a probability. ``evidence`` lists the neighbours, nearest first, as
    ``doc_id, toxic, similarity``; ties are broken by sampling order.

    Scores depend only on the text, so duplicate rows score the same. A null or wordless text has no
    evidence and is scored as having no votes. Labels with a null or no matching document are
    ignored, and conflicting labels resolve to toxic. Unless both classes are present, all texts
    score the only label seen, or 0 if there is none. Empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    with scratch_folder(spark) as scratch:
        sample = _sample_examples(texts, labels, config, scratch)
        vocabulary, significances = _select_terms(sample, config)
        bag_of_words = _make_term_vectorizer(spark.sparkContext.broadcast(vocabulary))(
            "text"
        ).alias("bag")
        examples = (
            sample.select("place", "doc_id", "toxic", bag_of_words)
            .toArrow()
            .sort_by("place")
        )
    fold_ids = examples["place"].to_numpy() % _FOLDS
    term_masks = [
        _informative_term_mask(
            examples.filter(fold_ids != fold), significance, config.min_significance
        )
        for fold, significance in enumerate(significances)
    ]

    vectorized, n_texts = materialize_measured(
        texts.select("doc_id", bag_of_words), None, "count(*)"
    )
    doc_freqs = (
        vectorized.selectExpr("explode(bag.term) AS term")
        .groupBy("term")
        .count()
        .toArrow()
    )
    idf = np.zeros(len(vocabulary) + 1)
    idf[doc_freqs["term"].to_numpy()] = 1 + np.log(
        n_texts / doc_freqs["count"].to_numpy()
    )
    idf[-1] = config.pooled_weight
    model = spark.sparkContext.broadcast((examples, idf, term_masks))

    def cross_validate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, idf, term_masks = model.value
        for fold in (fold for batch in batches for fold in batch["id"].to_pylist()):
            knn = _KnnClassifier(
                examples.filter(fold_ids != fold),
                idf * term_masks[fold],
                config.neighbours,
            )
            held_out = examples.filter(fold_ids == fold)
            votes = pa.array(
                [vote for vote, _ in knn.votes(held_out["bag"])], pa.float64()
            )
            yield from pa.table(
                {"vote": votes, "toxic": held_out["toxic"]}
            ).to_batches()

    folds = spark.range(_FOLDS, numPartitions=_FOLDS)
    cv_results = folds.mapInArrow(
        cross_validate, "vote double, toxic boolean"
    ).toArrow()
    calibrate = _fit_platt_scaling(
        cv_results["vote"].to_numpy(), cv_results["toxic"].to_numpy()
    )

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        examples, idf, term_masks = model.value
        knn = _KnnClassifier(examples, idf * term_masks[_FOLDS], config.neighbours)
        for batch in batches:
            predictions = [
                (calibrate(vote), evidence) for vote, evidence in knn.votes(batch)
            ]
            yield pa.array(predictions, _PREDICTION_TYPE)

    prediction = F.arrow_udf(predict, from_arrow_type(_PREDICTION_TYPE))("bag").alias(
        "verdict"
    )
    return vectorized.select("doc_id", prediction).select("doc_id", "verdict.*")


class _KnnClassifier:
    """A kNN classifier over labelled examples, indexed by the terms with non-zero ``idf``."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, neighbours: int) -> None:
        self._idf, self._neighbours = idf, neighbours
        self._ids = examples["doc_id"].to_numpy()
        self._toxic = examples["toxic"].to_numpy()
        self._index = BlockMaxIndex(list(self._vectors(examples["bag"])), len(idf))
        self._lone_votes: dict[int, _Vote] = {}

    def votes(self, term_counts: pa.Array | pa.ChunkedArray) -> Iterator[_Vote]:
        """Yield each text's vote. Single-term votes are cached: most texts have only the pooled term."""
        for terms, weights in self._vectors(term_counts):
            if len(terms) != 1:
                yield self._vote((terms, weights))
                continue
            if terms[0] not in self._lone_votes:
                self._lone_votes[terms[0]] = self._vote((terms, weights))
            yield self._lone_votes[terms[0]]

    def _vote(self, vector: SparseVector) -> _Vote:
        """Compute the weighted vote. A non-toxic pseudocount keeps a few weak matches from dominating."""
        indices, similarities = self._index.nearest(vector, self._neighbours)
        toxic = self._toxic[indices]
        evidence = zip(
            self._ids[indices].tolist(), toxic.tolist(), similarities.tolist()
        )
        return similarities[toxic].sum() / (similarities.sum() + 1), list(evidence)

    def _vectors(
        self, term_counts: pa.Array | pa.ChunkedArray
    ) -> Iterator[SparseVector]:
        entries = pc.list_flatten(term_counts)
        terms, counts = (
            pc.struct_field(entries, name).to_numpy() for name in ("term", "n")
        )
        weights = counts * self._idf[terms]
        for start, end in pairwise(
            [0, *np.cumsum(pc.list_value_length(term_counts).to_numpy())]
        ):
            nonzero = start + np.flatnonzero(weights[start:end])
            yield terms[nonzero], weights[nonzero] / np.linalg.norm(weights[nonzero])


def _hash_terms(words: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems (proper prefixes), and each one's word index."""
    word_indices = [np.flatnonzero(words.lengths > length) for length in STEM_LENGTHS]
    stems = (
        ~words.hashes(length)[indices]
        for length, indices in zip(STEM_LENGTHS, word_indices)
    )
    hashes = np.concatenate([words.hashes(), *stems]).view(np.int64)
    return hashes, np.concatenate([np.arange(len(words.lengths)), *word_indices])


def _make_term_vectorizer(vocabulary: Broadcast) -> Callable[[str], Column]:
    """Build a UDF that maps a text to the vocabulary indices and counts of its terms.

    The pooled term takes the index after the last vocabulary entry.
    """

    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        term_index = pd.Index(vocabulary.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _count_terms(WordHashes(chunk), term_index)
                    for _, chunk in iter_text_chunks(texts)
                ]
            )

    return F.arrow_udf(count_terms, "array<struct<term int, n int>>")


def _count_terms(words: WordHashes, vocabulary: pd.Index) -> pa.Array:
    hashes, word_indices = _hash_terms(words)
    term_ids = vocabulary.get_indexer(hashes)
    in_vocabulary = np.flatnonzero(term_ids >= 0)
    keys = words.texts_of(word_indices[in_vocabulary]) << 32 | term_ids[in_vocabulary]
    pooled_keys = np.repeat(
        np.arange(len(words.offsets) - 1) << 32, np.diff(words.offsets)
    )
    keys, counts = np.unique(
        np.append(keys, pooled_keys | len(vocabulary)), return_counts=True
    )
    columns = [(keys & 0xFFFFFFFF).astype(np.int32), counts.astype(np.int32)]
    offsets = np.searchsorted(keys >> 32, np.arange(len(words.offsets)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["term", "n"])
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, config: KnnConfig, scratch: Location
) -> DataFrame:
    """Sample the training examples, returning ``place, doc_id, toxic, text``.

    Near-duplicates with the same label are deduplicated. They are not independent observations and
    would inflate the significance of every word they contain.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    valid_labels = summarize(valid_labels, ["doc_id"], "max(boolean(toxic)) AS toxic")
    valid_labels = valid_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(
        config.max_examples
    )
    sample = summarize(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        sampled_labels.columns,
        "max(text) AS text",
    )
    signature = F.arrow_udf(_compute_signatures, "n int, bands array<bigint>")("text")
    sample = sample.select(
        "*", F.xxhash64("doc_id").alias("draw"), signature.alias("profile")
    )
    sample = materialize(sample.selectExpr("* EXCEPT (profile)", "profile.*"), scratch)

    bands = sample.selectExpr("draw", "toxic", "n", "explode(bands) AS band")
    bands = bands.selectExpr(
        "*", "draw = min(draw) OVER (PARTITION BY toxic, band) AS is_first"
    )
    deduplicated = summarize(bands, ["draw", "n"], "every(is_first) AS is_first").where(
        "is_first"
    )
    ranked = (
        deduplicated.orderBy("draw")
        .limit(config.max_examples)
        .selectExpr(
            "draw",
            "row_number() OVER (ORDER BY draw) AS place",
            "sum(n) OVER (ORDER BY draw) AS total",
        )
    )
    selected = materialize(ranked.where(f"total <= {config.max_postings}"), scratch)
    return sample.join(F.broadcast(selected), "draw").select(
        "place", "doc_id", "toxic", "text"
    )


def _compute_signatures(texts: pa.Array) -> pa.Array:
    """Compute each text's distinct term count ``n`` and LSH ``bands`` for near-duplicate detection."""
    multipliers = mix(np.arange(1, 2 * _LSH_BANDS + 1, dtype=np.uint64)) | 1
    signatures = []
    for text in iter_texts(texts):
        words = WordHashes([text])
        padded = np.append(words.hashes(), np.zeros(len(_SHINGLE_OFFSETS), np.uint64))
        shingles = combine_hashes(padded, _SHINGLE_OFFSETS)[
            : max(len(words.lengths), 1)
        ]
        minhashes = np.array(
            [(shingles * multiplier).min() for multiplier in multipliers]
        ).view(np.int64)
        signatures.append(
            (len(pd.unique(_hash_terms(words)[0])), minhashes[::2] ^ minhashes[1::2])
        )
    return pa.array(
        signatures, pa.struct({"n": pa.int32(), "bands": pa.list_(pa.int64())})
    )


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    terms = [
        pd.unique(_hash_terms(WordHashes([text]))[0]) for text in iter_texts(texts)
    ]
    return pa.array(terms, pa.list_(pa.int64()))


def _select_terms(
    sample: DataFrame, config: KnnConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary and its G statistics with each fold held out, then on the full sample.

    Feature selection must exclude the held-out fold to avoid label leakage in cross-validation.
    """
    train_filters = [f"place % {_FOLDS} != {fold}" for fold in range(_FOLDS)] + ["true"]
    count_exprs = [
        f"count_if({predicate} AND {label})"
        for predicate in train_filters
        for label in ("toxic", "NOT toxic")
    ]
    totals = sample.selectExpr(*count_exprs).first()
    class_pairs = (slice(i, i + 2) for i in range(0, len(count_exprs), 2))
    g_exprs = (
        _g_statistic(count_exprs[pair], totals[pair], config.min_lift)
        for pair in class_pairs
    )
    terms = F.arrow_udf(_extract_distinct_terms, "array<bigint>")("text")
    postings = sample.select("place", "toxic", F.explode(terms).alias("term"))
    term_stats = summarize(postings, ["term"], f"array({', '.join(g_exprs)}) AS g")
    selected = (
        term_stats.where(f"array_max(g) >= {config.min_significance}")
        .toArrow()
        .sort_by("term")
    )
    significances = (
        pc.list_flatten(selected["g"]).to_numpy().reshape(-1, len(train_filters))
    )
    return selected["term"].to_numpy(), significances.T


def _informative_term_mask(
    examples: pa.Table, significance: np.ndarray, min_significance: float
) -> np.ndarray:
    """Return a boolean mask of the terms to use, with the pooled term last.

    Testing many terms produces false positives. A term that is significant but not highly so is
    therefore kept only if most toxic examples containing it have no highly significant term.
    """
    term_counts = examples.filter(examples["toxic"])["bag"]
    terms = pc.struct_field(pc.list_flatten(term_counts), "term").to_numpy()
    example_indices = pc.list_parent_indices(term_counts).to_numpy()
    is_highly_significant = np.append(
        significance >= _HIGH_SIGNIFICANCE_FACTOR * min_significance, False
    )
    is_covered = np.isin(example_indices, example_indices[is_highly_significant[terms]])
    adds_coverage = (
        np.bincount(terms, np.where(is_covered, -1, 1), len(is_highly_significant)) > 0
    )
    return np.append(
        is_highly_significant[:-1]
        | adds_coverage[:-1] & (significance >= min_significance),
        True,
    )


def _g_statistic(
    with_term: Sequence[str], totals: Sequence[int], min_lift: float
) -> str:
    """Build SQL for a term's G statistic from its per-class counts, or -1 if its lift is too low."""

    def sum_xlogx(*counts: object) -> str:
        return " + ".join(f"({count}) * ln(greatest({count}, 1))" for count in counts)

    without_term = [f"{total} - {count}" for count, total in zip(with_term, totals)]
    cells = sum_xlogx(*with_term, *without_term, sum(totals))
    marginals = sum_xlogx(" + ".join(with_term), " + ".join(without_term), *totals)
    toxic_rate, non_toxic_rate = (
        f"{count} / {max(total, 1)}" for count, total in zip(with_term, totals)
    )
    g = f"greatest(2 * ({cells} - ({marginals})), 0)"
    return f"if({toxic_rate} >= {min_lift} * {non_toxic_rate}, {g}, -1)"


def _fit_platt_scaling(
    votes: np.ndarray, toxic: np.ndarray
) -> Callable[[float], float]:
    """Fit a logistic curve from votes to probabilities (Platt scaling) using Newton's method.

    Targets are smoothed away from 0 and 1 so the fit stays finite on perfectly separable data.
    """
    n_toxic = np.count_nonzero(toxic)
    n_non_toxic = np.count_nonzero(~toxic)
    if not (n_toxic and n_non_toxic):
        return lambda vote: float(n_toxic > 0)
    targets = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = 1 / (1 + np.exp(-inputs @ coefficients))
        hessian = (inputs.T * (fitted * (1 - fitted))) @ inputs + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - fitted))
    slope, intercept = coefficients.tolist()
    return lambda vote: (1 + math.tanh((slope * vote + intercept) / 2)) / 2
