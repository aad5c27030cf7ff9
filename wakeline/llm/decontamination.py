"""Detect benchmark contamination in training documents.

Items are indexed in segments of at most `segment_words`. Documents are split into passages that overlap by
that many words, so a copied segment is always fully contained in some passage. Each passage is a BM25 query.
Every segment above the threshold is retrieved, and its item is verified against the full document by
measuring how much of the question and of the answer is covered by word n-grams shared with the document.

No BM25 threshold gives full recall, since the covered words may be common, span segments or be far apart
in the document. An item is therefore also retrieved if it shares enough n-grams with the full document
to be a leak. This detects the same leaks as verifying every item against every document.

Documents are never shuffled. A benchmark too large for one broadcast is indexed in partitions, with one
document scan each. All partitions are scored with the BM25 statistics of the full benchmark.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.llm.arrays import (
    sizes_to_offsets,
    distinct,
    sizes_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from wakeline.llm.retrieval import Bm25Index, CorpusStatistics
from wakeline.llm.tasks import select_id_and_text, share, split_batches, sanitize_text
from wakeline.llm.words import ALPHANUMERIC, Words, hash_ngrams, split_words, text_bytes
from wakeline.operators.combining import broadcast_if_small, null_safe_join, union_all
from wakeline.session import materialize, create_empty_df

OVERLAP_SCHEMA = "doc_id bigint, item_id bigint, bm25_share double, question_overlap double, answer_overlap double, is_leak boolean"
# Non-ASCII punctuation in UTF-8, as (lead byte, min second byte, max second byte, length). Covers
# U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)
UP_TO_LAST_SENTENCE = r"(?s)^.*(?:[.?!]\s|\n)(?=\s*+\S)"
# The n-gram prefilter table has at least 2^PREFILTER_BITS slots per indexed n-gram.
PREFILTER_BITS = 3


@dataclass(frozen=True)
class LeakSettings:
    """Settings for candidate retrieval and leak detection."""

    segment_words: int = 32
    passage_words: int = 96
    # Minimum BM25 score for a passage, as a fraction of the segment's score against itself.
    least_score: float = 0.6
    ngram_words: int = 5
    # Minimum fraction of covered words for a question or answer to count as matched.
    least_overlap: float = 0.5
    # Matched fields must total this many covered words, or this fraction of the item's words. A verbatim
    # run of this many words, and at least one n-gram long, is a leak regardless of item length.
    least_words: int = 13
    least_item_share: float = 0.8
    # Target text size per index partition.
    part_bytes: int = 8 << 20

    def __post_init__(self):
        if self.passage_words < 2 * self.segment_words:
            raise ValueError("passage_words must be at least twice segment_words")


def normalize_words(texts: pa.Array) -> Words:
    """Tokenise texts into words, ignoring case, punctuation and whitespace."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    data, lead_positions = data.copy(), np.flatnonzero(data >= 0xC2)
    first_bytes = data[lead_positions]
    second_bytes = data[lead_positions + 1]
    for lead_byte, min_second, max_second, length in MULTIBYTE_PUNCTUATION:
        starts = lead_positions[
            (first_bytes == lead_byte)
            & (second_bytes >= min_second)
            & (second_bytes <= max_second)
        ]
        data[starts[:, None] + np.arange(length)] = ord(" ")
    cleaned = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return split_words(cleaned, ALPHANUMERIC)


def _isin_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, queries, "right") > np.searchsorted(
        sorted_values, queries
    )


class NgramIndex:
    """An inverted index from fixed-size n-grams to items, with one posting per occurrence."""

    def __init__(self, size: int, runs: list[tuple[int, np.ndarray]]):
        ngrams_per_run = [hash_ngrams(words, size) for _, words in runs]
        ngrams = np.concatenate(ngrams_per_run)
        order = np.argsort(ngrams)
        self.size = size
        self.borders = find_run_offsets(ngrams[order])
        self.grams = ngrams[order[self.borders[:-1]]]
        self.items = np.repeat(
            np.array([item for item, _ in runs], np.int32), [*map(len, ngrams_per_run)]
        )[order]
        self.screen = np.zeros(1 << len(self.grams).bit_length() + PREFILTER_BITS, bool)
        self.screen[self.grams & len(self.screen) - 1] = True

    def shared(self, words: Words) -> dict[int, np.ndarray]:
        """Map each document that contains indexed n-grams to their positions in the index."""
        ngrams = hash_ngrams(words.hashes, self.size)
        starts = np.flatnonzero(self.screen[ngrams & len(self.screen) - 1])
        positions = np.searchsorted(self.grams, ngrams[starts])
        doc_indices = np.searchsorted(words.borders, starts, "right") - 1
        is_match = self.grams.take(positions, mode="clip") == ngrams[starts]
        is_match &= starts + self.size <= words.borders[doc_indices + 1]
        positions, doc_indices = positions[is_match], doc_indices[is_match]
        offsets = find_run_offsets(doc_indices)
        return {
            int(doc_indices[start]): distinct(positions[start:end])
            for start, end in zip(offsets, offsets[1:])
        }

    def holders(self, positions: np.ndarray) -> np.ndarray:
        """Return the items containing the n-grams at these index positions, including duplicates."""
        return self.items[
            concat_ranges(
                self.borders[positions],
                self.borders[positions + 1] - self.borders[positions],
            )
        ]


class SegmentedItems:
    """Benchmark items split into segments. Field `2 * i` is the question of item `i`; `2 * i + 1` is its answer."""

    def __init__(self, items: pa.Table, settings: LeakSettings):
        self.settings = settings
        self.item_ids = items["item_id"].to_pylist()
        fields = [
            item[name] for item in items.to_pylist() for name in ("question", "answer")
        ]
        self.words, self.field_borders, _ = normalize_words(
            pa.array(fields, pa.string())
        )

        # A field that is too short to be evidence on its own is indexed together with the item's other field.
        field_sizes = np.diff(self.field_borders).reshape(-1, 2)
        item_sizes = field_sizes.sum(axis=1, keepdims=True)
        field_sizes = np.where(
            field_sizes.min(axis=1, keepdims=True) < settings.least_words,
            item_sizes * [1, 0],
            field_sizes,
        )
        field_sizes = np.where(
            item_sizes < settings.ngram_words, 0, field_sizes
        ).ravel()

        segment_counts = -(-field_sizes // settings.segment_words)
        field_indices = sizes_to_row_indices(segment_counts)
        segment_indices = concat_ranges(0, segment_counts)
        starts, ends = (
            (segment_indices + step)
            * field_sizes[field_indices]
            // segment_counts[field_indices]
            for step in (0, 1)
        )
        self.item_of_segment = field_indices // 2
        self.segment_sizes = ends - starts
        self.segment_words = self.words[
            concat_ranges(
                self.field_borders[field_indices] + starts, self.segment_sizes
            )
        ]


class ItemIndex(SegmentedItems):
    """A search index over benchmark items. For a single partition, `statistics` cover the full benchmark."""

    def __init__(
        self,
        items: pa.Table,
        settings: LeakSettings,
        statistics: CorpusStatistics | None = None,
    ):
        SegmentedItems.__init__(self, items, settings)
        segment_sizes = self.segment_sizes
        item_sizes = np.diff(self.field_borders[::2])
        self.segments = (
            Bm25Index(self.segment_words, segment_sizes, statistics)
            if len(segment_sizes)
            else None
        )
        self.least_evidence = np.minimum(
            settings.least_words, settings.least_item_share * item_sizes
        )
        self._index_ngrams()

    def _index_ngrams(self) -> None:
        """Index the n-grams that `verify` can count as evidence.

        A field shorter than an n-gram, such as "yes", matches too many documents to be worth indexing. It is
        assumed to match, unless that alone would meet the item's evidence threshold.
        """
        ngram_size = self.settings.ngram_words
        runs_by_size = defaultdict(list)
        self.assumed = np.zeros(len(self.item_ids), np.int64)
        for item in np.flatnonzero(np.diff(self.field_borders[::2]) >= ngram_size):
            start, answer_start, end = self.field_borders[2 * item : 2 * item + 3]
            runs_by_size[ngram_size].append((item, self.words[start:end]))
            fields = sorted(
                (self.words[start:answer_start], self.words[answer_start:end]), key=len
            )
            for field in (field for field in fields if 0 < len(field) < ngram_size):
                if self.assumed[item] + len(field) < self.least_evidence[item]:
                    self.assumed[item] += len(field)
                else:
                    runs_by_size[len(field)].append((item, field))
        self.ngram_indexes = [
            NgramIndex(*size_and_runs) for size_and_runs in runs_by_size.items()
        ]

    def retrieve(self, words: Words) -> Iterator[tuple[int, dict[int, float | None]]]:
        """Yield each document that has candidate items, with their best scores (None if below the threshold)."""
        scores = self._best_scores(words)
        ngram_matches = [(index, index.shared(words)) for index in self.ngram_indexes]
        for doc_idx in sorted(
            set(scores).union(*(positions for _, positions in ngram_matches))
        ):
            # Each n-gram covers at most n words, so this is an upper bound on the evidence.
            max_covered = self.assumed.copy()
            for index, positions in ngram_matches:
                if doc_idx in positions:
                    np.add.at(
                        max_covered, index.holders(positions[doc_idx]), index.size
                    )
            is_candidate = (max_covered > 0) & (max_covered >= self.least_evidence)
            candidates = dict.fromkeys(np.flatnonzero(is_candidate)) | scores.get(
                doc_idx, {}
            )
            if candidates:
                yield doc_idx, candidates

    def _best_scores(self, words: Words) -> dict[int, dict[int, float]]:
        """Return the best passage score per document and item, omitting scores below the threshold."""
        overlap = self.settings.segment_words
        stride = self.settings.passage_words - overlap
        word_counts = np.diff(words.borders)
        passage_counts = -(-word_counts // stride)
        terms = self.segments.terms_of(words.hashes)
        in_vocabulary = terms >= 0
        passages, positions = np.divmod(
            concat_ranges(sizes_to_offsets(passage_counts)[:-1] * stride, word_counts)[
                in_vocabulary
            ],
            stride,
        )
        terms = terms[in_vocabulary]

        in_overlap = (positions < overlap) & (concat_ranges(0, passage_counts) > 0)[
            passages
        ]
        queries = np.concatenate([passages, passages[in_overlap] - 1]), np.concatenate(
            [terms, terms[in_overlap]]
        )
        passage_to_doc = sizes_to_row_indices(passage_counts)
        scores_by_doc = defaultdict(dict)
        for passage, segment, score in self.segments.search(
            *queries, self.settings.least_score
        ):
            scores = scores_by_doc[passage_to_doc[passage]]
            item = self.item_of_segment[segment]
            scores[item] = max(score, scores.get(item, 0.0))
        return scores_by_doc

    def verify(
        self, item: int, doc_words: np.ndarray, ngram_cache: dict
    ) -> tuple[float | None, float | None, bool]:
        """Return (question overlap, answer overlap, is leak). `ngram_cache` holds the document's n-grams by size."""
        settings = self.settings
        overlaps = []
        evidence = 0
        start, answer_start, end = self.field_borders[2 * item : 2 * item + 3]

        def match_ngrams(words: np.ndarray, size: int) -> np.ndarray:
            if size not in ngram_cache:
                ngram_cache[size] = np.sort(hash_ngrams(doc_words, size))
            return _isin_sorted(ngram_cache[size], hash_ngrams(words, size))

        for field in (self.words[start:answer_start], self.words[answer_start:end]):
            size = min(len(field), settings.ngram_words)
            if not size:
                overlaps.append(None)
                continue
            num_covered = np.count_nonzero(
                np.convolve(match_ngrams(field, size), np.ones(size))
            )
            overlaps.append(num_covered / len(field))
            evidence += num_covered if overlaps[-1] >= settings.least_overlap else 0
        min_run_length = max(settings.least_words, settings.ngram_words)
        return *overlaps, bool(
            evidence >= self.least_evidence[item]
            or match_ngrams(self.words[start:end], min_run_length).any()
        )


def _score_overlaps(
    shared_index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = shared_index.value
    types = [
        pa.int64(),
        pa.int64(),
        pa.float64(),
        pa.float64(),
        pa.float64(),
        pa.bool_(),
    ]
    names = [
        "doc_id",
        "item_id",
        "bm25_share",
        "question_overlap",
        "answer_overlap",
        "is_leak",
    ]
    for batch in split_batches(batches):
        words, rows = normalize_words(batch["text"]), []
        for doc_idx, scores in index.retrieve(words):
            doc_id, doc_words, ngram_cache = (
                batch["doc_id"][doc_idx].as_py(),
                words.hashes[slice(*words.borders[doc_idx : doc_idx + 2])],
                {},
            )
            rows += [
                (
                    doc_id,
                    index.item_ids[item],
                    scores[item],
                    *index.verify(item, doc_words, ngram_cache),
                )
                for item in scores
            ]
        if rows:
            yield pa.record_batch(
                [pa.array(column, dtype) for column, dtype in zip(zip(*rows), types)],
                names,
            )


def _segment_items(
    settings: LeakSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = SegmentedItems(pa.table(batch), settings)
        words = pa.ListArray.from_arrays(
            sizes_to_offsets(items.segment_sizes), items.segment_words.view(np.int64)
        )
        yield pa.record_batch(
            {"part": batch["part"].take(items.item_of_segment), "words": words}
        )


def _iter_part_statistics(
    items: DataFrame, num_partitions: int, settings: LeakSettings
) -> Iterator[CorpusStatistics]:
    """Yield benchmark-wide segment statistics for each partition, restricted to that partition's vocabulary."""
    segments = materialize(
        items.mapInArrow(
            partial(_segment_items, settings), "part bigint, words array<bigint>"
        )
    )
    num_segments, mean_size = segments.agg(F.count("*"), F.avg(F.size("words"))).first()
    grouped_by_word = segments.select(
        "part", F.explode(F.array_distinct("words")).alias("word")
    ).groupBy("word")
    doc_frequencies = materialize(
        grouped_by_word.agg(
            F.count("*").alias("spread"), F.collect_set("part").alias("parts")
        )
    )
    for partition in range(num_partitions):
        partition_terms = (
            doc_frequencies.filter(F.array_contains("parts", partition))
            .drop("parts")
            .toArrow()
        )
        yield CorpusStatistics(
            num_segments,
            mean_size,
            partition_terms["word"].to_numpy().view(np.uint64),
            partition_terms["spread"].to_numpy(),
        )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split `text` into question and answer. The last sentence or line is the answer, unless it is the only one."""
    prefix = F.regexp_extract(sanitize_text(), UP_TO_LAST_SENTENCE, 0)
    question = F.when(prefix == "", sanitize_text()).otherwise(prefix)
    answer = F.substr(sanitize_text(), F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_overlaps(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Find candidate items (`item_id`, `question`, `answer`), including all leaks, in each document's full `text`.

    Returns `doc_id`, `item_id`, the best `bm25_share` (null if no passage reaches `least_score`),
    `question_overlap` and `answer_overlap` (null if the field is null or has no words), and the
    `is_leak` flag. Null and empty texts produce no matches.

    Items shorter than one n-gram are too common to indicate a leak and are skipped. Items are deduplicated,
    but every document row is searched regardless of its id. The result is empty if either input is empty.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    fields = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    items = items.select(
        F.col("item_id").cast("bigint").alias("item_id"), *fields
    ).distinct()
    (total_bytes,) = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))
    ).first()
    num_partitions = math.ceil((total_bytes or 0) / settings.part_bytes)
    items = items.withColumn(
        "part", F.pmod(F.xxhash64(*items.columns), F.lit(max(num_partitions, 1)))
    )

    overlap_dfs = [create_empty_df(spark, StructType.fromDDL(OVERLAP_SCHEMA))]
    for partition, statistics in enumerate(
        _iter_part_statistics(items, num_partitions, settings)
        if num_partitions > 1
        else [None] * num_partitions
    ):
        index = ItemIndex(
            items.filter(F.col("part") == partition).toArrow(), settings, statistics
        )
        if index.segments:
            overlap_dfs.append(
                texts.mapInArrow(
                    partial(_score_overlaps, share(spark, index)), OVERLAP_SCHEMA
                )
            )
    return union_all(overlap_dfs)


def flag_contaminated(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return a `contaminated` flag, the leaked `item_ids` and their maximum overlaps for each document row.

    Rows with the same `doc_id`, including null, are evaluated as one group.
    """
    overlap_cols = ("question_overlap", "answer_overlap")
    leaks = (
        find_overlaps(documents, items, settings).filter("is_leak").groupBy("doc_id")
    )
    leaks = leaks.agg(
        F.collect_set("item_id").alias("item_ids"),
        *(F.max(name).alias(name) for name in overlap_cols),
    )
    return null_safe_join(
        select_id_and_text(documents).select("doc_id"), leaks, ["doc_id"], "left"
    ).select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in overlap_cols),
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    leaks = find_overlaps(documents, items, settings).filter("is_leak")
    contaminated_ids = broadcast_if_small(
        leaks.select(F.col("doc_id").alias("leaked")).distinct()
    )
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["leaked"]),
        "anti",
    )
