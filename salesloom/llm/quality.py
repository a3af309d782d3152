"""Quality filtering using length and repetition rules, then a calibrated logistic regression on hashed n-grams."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.frames import with_struct_fields
from salesloom.llm.logistic import (
    Calibration,
    fit_calibration,
    fit_logistic,
    sample_labelled_documents,
)
from salesloom.llm.ragged import (
    Ragged,
    Tokens,
    is_space,
    pair_ids,
    is_utf8_start_byte,
    to_python_strings,
)
from salesloom.llm.tasks import Columns, make_text_udf
from salesloom.scratch import staging

MAX_TRAINING_ROWS = 5_000
MAX_TRAINING_VALUES = 8_000_000

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_REPEAT_WINDOW = 3

_WORD_NGRAMS = (1, 2)
_CHARACTER_NGRAMS = (2, 3)
_BUCKET_BITS = 18
# Features are relative frequencies per n-gram type, scaled by this factor so that prose has a vector norm of about 1.
_FEATURE_SCALE = 8.0

_QUALITY_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, probability double, kept boolean"
)


class QualityThresholds(NamedTuple):
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


class QualityModel(NamedTuple):
    """Weights per hash bucket, and the calibration that maps a text's raw score to its probability of high quality."""

    weights: np.ndarray
    calibration: Calibration


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    max_rows: int = MAX_TRAINING_ROWS,
    max_values: int = MAX_TRAINING_VALUES,
) -> QualityModel:
    """Train a classifier for ``labels.quality`` on full texts that pass the base rules, as it only decides on those.

    The sample is capped at ``max_rows`` documents and ``max_values`` total feature values (eight bytes each).
    A quarter is held out for calibration. If the training split lacks either positive or negative examples,
    the returned model accepts every text.
    """
    features_udf = make_text_udf(
        lambda: partial(_extract_training_features, thresholds),
        "base_failed boolean, buckets array<int>, amounts array<float>",
    )
    with staging(docs.sparkSession) as stage:
        sample = with_struct_fields(
            sample_labelled_documents(docs, labels, "quality", max_rows),
            features_udf("text"),
        )
        eligible = stage(
            sample.where(~F.col("base_failed"))
            .drop("text")
            .withColumn("values", F.size("buckets"))
        )
        feature_counts = eligible.select("draw", "values").toArrow().sort_by("draw")
        hashes_within_limit = feature_counts["draw"].filter(
            np.cumsum(feature_counts["values"].to_numpy()) <= max_values
        )
        examples = eligible.where(
            F.col("draw") <= F.lit(pc.max(hashes_within_limit).as_py())
        ).orderBy("draw")
        train_split, calibration_split = (
            examples.where(F.col("calibrates") == flag) for flag in (False, True)
        )

        buckets, feature_values, targets = _collect_examples(train_split)
        if targets.all() or not targets.any():
            return QualityModel(
                np.zeros(2**_BUCKET_BITS, np.float32), Calibration(0.0, np.inf)
            )
        weights, intercept = fit_logistic(
            buckets, feature_values, targets, 2**_BUCKET_BITS, penalty=1.0
        )

        buckets, feature_values, targets = _collect_examples(calibration_split)
        scores = buckets.sums(weights[buckets.values] * feature_values, float)
        return QualityModel(
            weights.astype(np.float32),
            fit_calibration(scores, targets, Calibration(1.0, intercept)),
        )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text statistics, ``base_failed``, the predicted ``probability`` of high quality, and the ``kept`` flag.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts the
    characters ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated trigram. Text fails the base rules if it is too short
    (including null or empty) or too repetitive. A value equal to its threshold passes. The output depends only on
    the text, so duplicate rows get identical results.
    """
    return with_struct_fields(docs, _build_quality_column(model, thresholds))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their columns unchanged."""
    return docs.where(_build_quality_column(model, thresholds)["kept"])


def _build_quality_column(model: QualityModel, thresholds: QualityThresholds) -> Column:
    return make_text_udf(
        lambda: partial(_score_batch, model, thresholds), _QUALITY_RESULT_SCHEMA
    )("text")


def _score_batch(
    model: QualityModel, thresholds: QualityThresholds, texts: pa.Array
) -> Columns:
    words = Ragged.of_bytes(texts).words()
    statistics = _compute_text_statistics(words, thresholds)
    scores = sum(
        ngrams.sums(model.weights[ngrams.values], float)
        * _compute_occurrence_weight(ngrams)
        for ngrams in _hash_ngrams(texts, words)
    )
    probability = model.calibration(scores)
    keep_mask = ~statistics["base_failed"] & (probability >= thresholds.min_probability)
    return {**statistics, "probability": probability, "kept": keep_mask}


def _compute_text_statistics(
    words: Tokens, thresholds: QualityThresholds
) -> dict[str, np.ndarray]:
    utf8 = words.texts
    n_words = np.diff(words.bounds)
    n_repeat_words = _count_repeated_words(words.ids())
    too_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    return {
        "n_words": n_words,
        "word_chars": utf8.sums(
            is_utf8_start_byte(utf8.values) & ~is_space(utf8.values)
        ),
        "n_symbols": utf8.sums(
            np.logical_or.reduce([utf8.values == symbol for symbol in _SYMBOLS])
        ),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < thresholds.min_words) | too_repetitive,
    }


def _count_duplicate_lines(words: Tokens) -> np.ndarray:
    lines = words.texts.tokens(words.texts.values != ord("\n"))
    non_blank_lines = lines.ids().where(
        np.searchsorted(words.starts, lines.starts)
        < np.searchsorted(words.starts, lines.ends)
    )
    is_duplicate = np.ones(len(non_blank_lines.values), bool)
    is_duplicate[
        np.unique(
            pair_ids(non_blank_lines.owners(), non_blank_lines.values),
            return_index=True,
        )[1]
    ] = False
    return non_blank_lines.sums(is_duplicate)


def _count_repeated_words(words: Ragged) -> np.ndarray:
    starts = np.flatnonzero(words.window_starts(_REPEAT_WINDOW))
    window_ids = words.owners()[starts]
    for offset in range(_REPEAT_WINDOW):
        window_ids = pair_ids(window_ids, words.values[starts + offset])
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[
        starts[np.bincount(window_ids)[window_ids] > 1, None]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    return words.sums(is_repeated)


def _hash_ngrams(texts: pa.Array, words: Tokens) -> Iterator[Ragged]:
    """For each n-gram type, yield the hash bucket of every occurrence."""
    for tokens, sizes in (
        (words.hashes(), _WORD_NGRAMS),
        (Ragged.of_characters(to_python_strings(texts)), _CHARACTER_NGRAMS),
    ):
        for size in sizes:
            hashes, bounds = tokens.ngrams(size)
            yield Ragged((hashes >> (64 - _BUCKET_BITS)).view(np.int64), bounds)


def _compute_occurrence_weight(ngrams: Ragged) -> np.ndarray:
    """Return the contribution of one n-gram occurrence to its feature value, per text."""
    return _FEATURE_SCALE / np.maximum(ngrams.lengths, 1)


def _extract_training_features(
    thresholds: QualityThresholds, texts: pa.Array
) -> Columns:
    words = Ragged.of_bytes(texts).words()
    ngram_groups = list(_hash_ngrams(texts, words))
    doc_bucket_keys = np.concatenate(
        [ngrams.owners() << _BUCKET_BITS | ngrams.values for ngrams in ngram_groups]
    )
    unique_keys, inverse_indices = np.unique(doc_bucket_keys, return_inverse=True)
    feature_values = np.bincount(
        inverse_indices,
        np.concatenate(
            [
                np.repeat(_compute_occurrence_weight(ngrams), ngrams.lengths)
                for ngrams in ngram_groups
            ]
        ),
    )
    bounds = np.searchsorted(unique_keys >> _BUCKET_BITS, np.arange(len(texts) + 1))
    return {
        "base_failed": _compute_text_statistics(words, thresholds)["base_failed"],
        "buckets": Ragged(unique_keys % 2**_BUCKET_BITS, bounds).to_lists(),
        "amounts": Ragged(feature_values.astype(np.float32), bounds).to_lists(),
    }


def _collect_examples(examples: DataFrame) -> tuple[Ragged, np.ndarray, np.ndarray]:
    table = examples.select("buckets", "amounts", "label").toArrow()
    buckets, feature_values = (
        Ragged.of_lists(table[name].combine_chunks()) for name in ("buckets", "amounts")
    )
    return buckets, feature_values.values, table["label"].to_numpy()
