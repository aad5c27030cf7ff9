"""A BM25 inverted index with block-max WAND search (Ding and Suel 2011), vectorized across queries.

Blocks are fixed document id ranges shared by all posting lists (Dimopoulos, Nepomnyachiy and Suel
2013). The block maxima of a query's terms can therefore be summed for all blocks at once, and cursors
visit only the blocks whose sum reaches the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wakeline.llm.arrays import (
    distinct,
    factorize,
    sizes_to_row_indices,
    lookup_indices,
    slice_by_size,
    concat_ranges,
    row_sums,
    find_run_offsets,
)

# Standard BM25 parameters.
BM25_K1 = 1.2
BM25_B = 0.75

BLOCK_ENTRIES = 8
# Fixed-point scale for weights, so that upper bounds are free of rounding error.
SCORE_SCALE = 1 << 24
CURSORS_AT_A_TIME = 1 << 17


class CorpusStatistics(NamedTuple):
    """Corpus-wide document count, mean document length, and document frequency (`spreads`) of each of `words`."""

    entries: int
    mean_size: float
    words: np.ndarray
    spreads: np.ndarray


class Bm25Index:
    """An inverted index over documents (entries), each a non-empty sequence of word hashes.

    A document's BM25 score is normalized by its score for a query containing all of its words, so one
    threshold works for both long and short documents. An index over one shard gives the same scores as
    a full index when passed the corpus-wide `statistics` for the shard's words.
    """

    def __init__(
        self,
        words: np.ndarray,
        doc_lengths: np.ndarray,
        statistics: CorpusStatistics | None = None,
    ):
        self.entries = len(doc_lengths)
        self.blocks = -(-self.entries // BLOCK_ENTRIES)
        self.vocabulary, term_ids = factorize(words)
        self.postings, term_freqs = np.unique(
            term_ids * np.int64(self.entries) + sizes_to_row_indices(doc_lengths),
            return_counts=True,
        )
        term_ids, doc_ids = np.divmod(self.postings, self.entries)

        corpus_stats = statistics or CorpusStatistics(
            self.entries, doc_lengths.mean(), self.vocabulary, np.bincount(term_ids)
        )
        doc_freqs = corpus_stats.spreads[
            lookup_indices(corpus_stats.words, self.vocabulary)
        ][term_ids]
        idf = np.log1p((corpus_stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = BM25_K1 * (
            1 - BM25_B + BM25_B * doc_lengths[doc_ids] / corpus_stats.mean_size
        )
        weights = idf * term_freqs * (BM25_K1 + 1) / (term_freqs + length_norm)
        self.weights = np.ceil(
            SCORE_SCALE * weights / np.bincount(doc_ids, weights)[doc_ids]
        )

        # The `stretch_*` arrays describe segments. A segment holds one term's postings within one block.
        self.stretch_borders = find_run_offsets(
            term_ids * self.blocks + doc_ids // BLOCK_ENTRIES
        )
        segment_starts = self.stretch_borders[:-1]
        self.stretch_block = doc_ids[segment_starts] // BLOCK_ENTRIES
        self.stretch_max = np.maximum.reduceat(self.weights, segment_starts)
        self.term_borders = find_run_offsets(term_ids[segment_starts])

    def terms_of(self, words: np.ndarray) -> np.ndarray:
        """Return the term id of each word, or -1 if it is not in the vocabulary."""
        return lookup_indices(self.vocabulary, words)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, min_score: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query id, document id, score) with a score of at least `min_score`.

        The inputs are parallel arrays: query `query_ids[i]` contains term `term_ids[i]`.
        """
        query_ids, term_ids = np.divmod(
            distinct(query_ids * len(self.vocabulary) + term_ids), len(self.vocabulary)
        )
        query_offsets = find_run_offsets(query_ids)
        threshold = min_score * SCORE_SCALE
        first_segments = self.term_borders[term_ids]
        segment_counts = self.term_borders[term_ids + 1] - first_segments
        cursor_counts = row_sums(segment_counts, query_offsets)

        for batch in slice_by_size(cursor_counts + self.blocks, CURSORS_AT_A_TIME):
            term_slice = slice(query_offsets[batch.start], query_offsets[batch.stop])
            segments = concat_ranges(
                first_segments[term_slice], segment_counts[term_slice]
            )
            pair_ids = (
                sizes_to_row_indices(cursor_counts[batch]) * self.blocks
                + self.stretch_block[segments]
            )
            is_candidate = (
                np.bincount(pair_ids, self.stretch_max[segments]) >= threshold
            )[pair_ids]
            for pair_id, doc_id, score in self._wand(
                pair_ids[is_candidate], segments[is_candidate], threshold
            ):
                yield int(
                    query_ids[query_offsets[batch.start + pair_id // self.blocks]]
                ), doc_id, min(score / SCORE_SCALE, 1.0)

    def _wand(
        self, pair_ids: np.ndarray, segments: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND on a batch of (query, block) pairs, advancing their cursors one pivot at a time.

        With cursors sorted by document id, a pair's pivot is the first document at which the cumulative
        block maxima reach the threshold. No earlier document can qualify, so the cursors skip to the
        pivot and score it.
        """
        cursors = self.stretch_borders[segments]
        while len(pair_ids):
            doc_ids = self.postings[cursors] % self.entries
            order = np.argsort(pair_ids * BLOCK_ENTRIES + doc_ids % BLOCK_ENTRIES)
            pair_ids = pair_ids[order]
            segments = segments[order]
            cursors = cursors[order]
            doc_ids = doc_ids[order]
            pair_offsets = find_run_offsets(pair_ids)
            pair_starts = pair_offsets[:-1]
            cursor_to_pair = sizes_to_row_indices(np.diff(pair_offsets))
            block_maxima = self.stretch_max[segments]
            upper_bounds = np.cumsum(block_maxima)
            upper_bounds -= (upper_bounds - block_maxima)[pair_starts][cursor_to_pair]
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= threshold, doc_ids, self.entries), pair_starts
            )

            pivot_postings = self.postings[cursors] - doc_ids + pivots[cursor_to_pair]
            cursors = np.maximum(
                cursors, np.searchsorted(self.postings, pivot_postings)
            )
            segment_ends = self.stretch_borders[segments + 1]
            on_pivot = (cursors < segment_ends) & (
                self.postings.take(cursors, mode="clip") == pivot_postings
            )
            scores = np.bincount(
                cursor_to_pair[on_pivot],
                self.weights[cursors[on_pivot]],
                len(pair_starts),
            )
            hits = (scores >= threshold) & (pivots < self.entries)
            yield from zip(
                pair_ids[pair_starts][hits].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
            )

            cursors += on_pivot
            is_active = cursors < segment_ends
            pair_ids = pair_ids[is_active]
            segments = segments[is_active]
            cursors = cursors[is_active]
