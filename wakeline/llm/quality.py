"""Document quality scoring with an additive model over simple full-text statistics.

The features need no word lists, so they work for any whitespace-delimited language. Each score is a
sum of lookup table entries, each interpretable as the effect of one feature or a pair of features.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import sizes_to_row_indices, row_sums, find_run_offsets
from wakeline.llm.boosting import AdditiveModel, logistic
from wakeline.llm.tasks import (
    map_text_batches,
    sample_by_hash,
    select_id_and_text,
    share,
)
from wakeline.llm.words import shingles, split_words, text_bytes, translate
from wakeline.operators.combining import null_safe_join
from wakeline.session import materialize

# Byte classes whose proportions are used as features. All other bytes count as symbols.
BYTE_CLASSES = {
    "lower": bytes(range(ord("a"), ord("z") + 1)),
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": b" \t\r\n",
    "stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "bracket": b"\"'()[]-",
    "wide": bytes(range(128, 256)),
}
CLASS_NAMES = (*BYTE_CLASSES, "symbol")
CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(BYTE_CLASSES.values())
            if byte in members
        ),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)
NOT_NEWLINE = bytes(byte != ord("\n") for byte in range(256))
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 16


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row fractions of elements that duplicate any earlier value and the most frequent value."""
    sizes = np.diff(offsets)
    row_bits = len(sizes).bit_length()
    keys = np.sort(
        sizes_to_row_indices(sizes).view(np.uint64) << (64 - row_bits)
        | hashes >> row_bits
    )
    run_offsets = find_run_offsets(keys)
    first_runs = np.searchsorted(run_offsets, offsets)
    max_counts = np.ones(len(sizes), np.int64)
    max_counts[sizes > 0] = np.maximum.reduceat(
        np.diff(run_offsets), first_runs[:-1][sizes > 0]
    )
    return (sizes - np.diff(first_runs)) / np.maximum(sizes, 1), (
        max_counts - 1
    ) / np.maximum(sizes, 1)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the model features for each text, keyed by name. All features are 0 for an empty text."""
    content, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    num_classes = len(CLASS_NAMES)
    bins = np.repeat(np.arange(len(texts)) * num_classes, sizes) + translate(
        content, CLASS_OF_BYTE
    )
    class_ratios = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    ).T / np.maximum(sizes, 1)

    words = split_words(texts)
    lines = split_words(texts, NOT_NEWLINE)
    word_counts = np.diff(words.borders)
    line_counts = np.diff(lines.borders)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.borders) / np.maximum(word_counts, 1)

    repeats_previous = np.append(words.hashes == np.roll(words.hashes, 1), False)
    repeats_previous[words.borders] = False
    duplicate_word_ratio, top_word_ratio = _repetition_ratios(
        words.hashes, words.borders
    )
    duplicate_trigram_ratio, top_trigram_ratio = _repetition_ratios(*shingles(words, 3))
    return {
        **{f"{name}_share": ratios for name, ratios in zip(CLASS_NAMES, class_ratios)},
        "log_words": np.log1p(word_counts),
        "log_lines": np.log1p(line_counts),
        "words_per_line": word_counts / np.maximum(line_counts, 1),
        "bytes_per_word": mean_per_word(words.byte_lengths),
        "short_words": mean_per_word(words.byte_lengths <= SHORT_WORD_BYTES),
        "long_words": mean_per_word(words.byte_lengths >= LONG_WORD_BYTES),
        "stuttered_words": mean_per_word(repeats_previous[:-1]),
        "repeated_words": duplicate_word_ratio,
        "commonest_word": top_word_ratio,
        "repeated_trigrams": duplicate_trigram_ratio,
        "commonest_trigram": top_trigram_ratio,
        "repeated_lines": _repetition_ratios(lines.hashes, lines.borders)[0],
    }


FEATURES = tuple(text_statistics(pa.array([""])))


def _feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in FEATURES])


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the `FEATURES` computed from each row's full `text`."""
    schema = ", ".join(f"{name} double" for name in FEATURES)
    return map_text_batches(
        select_id_and_text(documents),
        lambda texts: list(text_statistics(texts).values()),
        schema,
    )


def train_quality_model(
    features: DataFrame, labels: DataFrame, sample_rows: int = 50_000
) -> AdditiveModel:
    """Fit a model on at most `sample_rows` labelled feature rows, sampled by hash.

    `labels` has `doc_id` and `quality` (0 or 1). Other values and null ids are ignored, and multiple
    labels for the same document are averaged.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("target"))
    sample = sample_by_hash(null_safe_join(features, targets, ["doc_id"]), sample_rows)
    return AdditiveModel(_feature_matrix(sample), sample["target"].to_numpy())


def apply_quality_model(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability of label 1, for each feature row."""
    broadcast_model = share(features.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = broadcast_model.value.log_odds(_feature_matrix(batch))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": logistic(log_odds)}
            )

    return features.mapInArrow(score_batches, "doc_id bigint, score double")


def score_quality(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 50_000
) -> DataFrame:
    """Train on the labelled documents and assign every row a `score` from 0 to 1, reading each text once.

    The score depends only on the full `text`, with null treated as empty. Rows with a null or duplicate
    `doc_id` are scored normally. With no labels, every score is 0.5. Empty input produces empty output,
    and other columns are ignored.
    """
    features = materialize(extract_text_features(documents))
    return apply_quality_model(
        features, train_quality_model(features, labels, sample_rows)
    )
