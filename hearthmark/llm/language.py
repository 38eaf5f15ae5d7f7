"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over hashed byte n-grams, counted over all labelled texts. A document is
split into short segments, each assumed to be in one language. Expectation-maximisation (EM) estimates the mixture
weights from the segment likelihoods. EM is then rerun on the top one, two, ... languages, and the set with the highest
penalised likelihood is selected, so an additional language is reported only if it explains enough of the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when

from hearthmark.llm.tables import null_to_empty
from hearthmark.llm.workers import (
    flatten_bytes,
    limit_arrow_batch_size,
    apply_per_batch,
    slices,
)
from hearthmark.sources.workspace import materialize

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS
KNUTH_HASH_MULTIPLIER = np.uint32(2654435761)

# Each copy of the model takes 1 MB per language. A task buffers counts for up to LANGUAGES_HELD languages, then flushes.
MAX_LANGUAGES = 256
LANGUAGES_HELD = 32

# Fraction of each language's probability mass that is spread uniformly to cover unseen n-grams.
SMOOTHING = 0.001

# Maps non-letter ASCII bytes to spaces, since they say little about the language. All other bytes are unchanged.
BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)
PADDING = " " * (max(NGRAM_SIZES) - 1)

PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, mixture: array<struct<lang: string, share: double>>>"


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at every byte position for each n-gram size, and the byte offsets of the texts."""
    # Left-pad each text so that the trailing n-grams of the previous text cannot run into it.
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            PADDING, pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
    )
    windows = np.ndarray(
        len(data),
        "<u4",
        BYTE_NORMALIZATION_TABLE.take(data).tobytes() + PADDING.encode(),
        strides=1,
    ).copy()
    ngrams = (windows & np.uint32(256**length - 1) for length in NGRAM_SIZES)
    return [
        (ngram * KNUTH_HASH_MULTIPLIER >> 32 - BUCKET_BITS).astype(np.intp)
        for ngram in ngrams
    ], offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            lang, bucket_counts = counts.popitem()
            buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(buckets)),
                    "bucket": buckets,
                    "n": bucket_counts[buckets],
                }
            )

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            if lang not in counts and len(counts) == LANGUAGES_HELD:
                yield from flush_counts()
            bucket_counts = counts.setdefault(lang, np.zeros(NUM_BUCKETS, np.int64))
            for texts in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                bucket_counts += np.bincount(
                    np.concatenate(_hash_ngrams(texts)[0]), minlength=NUM_BUCKETS
                )
    yield from flush_counts()


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model with ``languages`` sorted alphabetically and one row of bucket log-probabilities for each."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "LanguageModel":
        """Fit on the full ``text`` of rows with a ``lang`` and at least one letter. Duplicate rows are all counted."""
        limit_arrow_batch_size(labelled_df.sparkSession)
        texts_df = labelled_df.select(
            col("lang").cast("string"), null_to_empty().alias("text")
        )
        texts_df = texts_df.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        partial_counts_df = texts_df.mapInArrow(
            _count_ngrams, "lang STRING, bucket LONG, n LONG"
        )
        totals_df = materialize(
            partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        )
        languages = sorted(
            row.lang
            for row in totals_df.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")

        table = totals_df.toArrow()
        counts = np.zeros((len(languages), NUM_BUCKETS), np.float32)
        lang_indices = pc.index_in(table["lang"], pa.array(languages, pa.string()))
        counts[lang_indices.to_numpy(), table["bucket"].to_numpy()] = table[
            "n"
        ].to_numpy()
        whitespace_buckets = [buckets[0] for buckets in _hash_ngrams(pa.array([""]))[0]]
        counts[:, whitespace_buckets] = 0
        log_probs = np.log(
            (1 - SMOOTHING) * counts / counts.sum(axis=1, keepdims=True)
            + SMOOTHING / NUM_BUCKETS
        )
        log_probs[:, whitespace_buckets] = 0
        return cls(languages, log_probs)


@dataclass(frozen=True)
class MixtureSettings:
    """Mixture parameters: ``stretch_bytes`` is the segment size, and each language costs ``penalty`` * log(text length)."""

    stretch_bytes: int = 64
    penalty: float = 1.0
    iterations: int = 10


def _segment_likelihoods(
    texts: pa.Array, log_probs: np.ndarray, segment_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's likelihood per language, relative to its best language, and the segment count per text."""
    ngrams, offsets = _hash_ngrams(texts)
    counts = np.maximum(1, np.diff(offsets) // segment_bytes)
    segment_indices = np.arange(counts.sum()) - np.repeat(
        np.cumsum(counts) - counts, counts
    )
    starts = np.repeat(offsets[:-1], counts) + segment_indices * segment_bytes
    scores = np.array(
        [
            sum(np.add.reduceat(row.take(buckets), starts) for buckets in ngrams)
            for row in log_probs
        ],
        np.float64,
    )
    # Each byte appears in sum(NGRAM_SIZES) n-grams, so rescale to count its evidence only once.
    log_ratios = (scores - scores.max(axis=0)) / sum(NGRAM_SIZES)
    return np.exp(np.maximum(log_ratios, -200)), counts


def _fit_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the mixture weights (languages by texts) and each text's log-likelihood under them."""
    starts = np.cumsum(counts) - counts
    weights = np.ones((len(likelihoods), len(counts)))
    joint = likelihoods
    for _ in range(iterations if len(likelihoods) > 1 else 0):
        weights = np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / counts
        joint = likelihoods * np.repeat(weights, counts, axis=1)
    return weights, np.add.reduceat(np.log(joint.sum(axis=0)), starts)


def _select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, settings: MixtureSettings
) -> np.ndarray:
    """Return each text's mixture weights, adding languages in rank order while the penalised likelihood improves."""
    ranking = np.argsort(
        -_fit_mixture_weights(likelihoods, counts, settings.iterations)[0],
        axis=0,
        kind="stable",
    )
    ranked = np.take_along_axis(likelihoods, np.repeat(ranking, counts, axis=1), axis=0)
    penalties = settings.penalty * np.log(counts * settings.stretch_bytes)
    best_weights = np.zeros(ranking.shape)
    best_scores = np.full(len(counts), -np.inf)
    is_active = np.ones(len(counts), bool)
    for k in range(1, len(likelihoods) + 1):
        if not len(indices := np.flatnonzero(is_active)):
            break
        weights, log_likelihood = _fit_mixture_weights(
            ranked[:k, np.repeat(is_active, counts)],
            counts[indices],
            settings.iterations,
        )
        scores = log_likelihood - k * penalties[indices]
        improved = is_active[indices] = scores > best_scores[indices]
        indices = indices[improved]
        best_scores[indices], best_weights[ranking[:k, indices], indices] = (
            scores[improved],
            weights[:, improved],
        )
    return best_weights


def _predict_mixtures(
    texts: pa.Array, model: LanguageModel, settings: MixtureSettings
) -> Iterator[tuple]:
    likelihoods, counts = _segment_likelihoods(
        texts, model.log_probabilities, settings.stretch_bytes
    )
    posteriors = (
        np.add.reduceat(
            likelihoods / likelihoods.sum(axis=0), np.cumsum(counts) - counts, axis=1
        )
        / counts
    )
    for weights, posterior in zip(
        _select_languages(likelihoods, counts, settings).T.tolist(),
        posteriors.T.tolist(),
    ):
        lang_indices = sorted(
            (i for i, weight in enumerate(weights) if weight), key=lambda i: -weights[i]
        )
        mixture = [(model.languages[i], weights[i]) for i in lang_indices]
        yield model.languages[lang_indices[0]], min(
            1.0, posterior[lang_indices[0]]
        ), mixture


def identify_languages(
    docs: DataFrame, model: LanguageModel, settings: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Add or replace the ``language`` struct column, predicted from the full ``text`` only.

    ``mixture`` lists ``(lang, share)`` by descending share, with ties broken alphabetically. ``lang_pred`` is the top
    language, and ``score`` is its mean posterior probability over the segments, each scored independently. If the text
    is null or has no letters, or the model has no languages, the result is 'und' with score 0 and an empty mixture.
    No shuffle is needed; null ids, duplicate rows, other columns and empty DataFrames pass through unchanged.
    """
    undetermined = struct(lit(UNDETERMINED), lit(0.0), array()).cast(PREDICTION_SCHEMA)
    if not model.languages:
        return docs.withColumn("language", undetermined)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_probabilities)
    )

    def predict_batch(texts: pa.Array) -> list[tuple]:
        return [
            pred
            for chunk in slices(texts)
            for pred in _predict_mixtures(
                chunk, LanguageModel(*broadcast_model.value), settings
            )
        ]

    prediction = apply_per_batch(predict_batch, PREDICTION_SCHEMA, null_to_empty())
    return docs.withColumn(
        "language",
        when(null_to_empty().rlike(r"\p{L}"), prediction).otherwise(undetermined),
    )
