"""N-gram Jaccard self-join with Bayesian candidate pruning (Satuluri and Parthasarathy 2012).

1. Documents with identical shingle sets are deduplicated to one *leader*, the one with the lowest id.
2. Leaders whose MinHash signatures match in a band share an LSH bucket. A frequently copied passage can
   skew a bucket with dissimilar documents, so those with too many unique shingles to match any other are
   dropped. Large buckets are then split into parts, and each pair of parts forms a *tile* of bounded size.
3. Each pair is assigned to its first matching band, so it is evaluated only once. Signatures are compared
   incrementally, and the pair is pruned once its posterior probability of reaching the threshold falls
   below the tolerance.
4. The remaining pairs are verified against their full shingle sets.

Pairs are held only as arrays within a tile's task, and as lists in one row per tile and leader.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    sizes_to_offsets,
    factorize,
    mix64,
    sizes_to_row_indices,
    slice_by_size,
    concat_ranges,
    row_sums,
    find_run_offsets,
)
from wakeline.llm.tasks import (
    map_text_batches,
    select_id_and_text,
    split_batches,
    sanitize_text,
)
from wakeline.llm.words import GOLDEN_RATIO_64, shingles, split_words
from wakeline.operators.combining import broadcast_if_small, null_safe_join
from wakeline.operators.components import local_connected_components, with_component
from wakeline.operators.selection import first_per_key
from wakeline.session import materialize

PAIR_BATCH_SIZE = 1 << 18
# The low bits of a bucket id encode its band index.
BAND_BITS = 10
TILE_KEYS = ["bucket", "tile"]
SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, signature binary"
CANDIDATE_SCHEMA = (
    "bucket bigint, tile bigint, leader bigint, copies bigint, partners array<bigint>"
)
LINK_SCHEMA = "leader bigint, partners array<bigint>, similarities array<double>, n_links bigint, root bigint"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity, recall and memory settings for the Jaccard join."""

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 160
    hashes_per_step: int = 32
    # Maximum probability that a pair exactly at the threshold matches in no band (a false negative).
    miss_chance: float = 1e-5
    # A pair is pruned once its posterior probability of reaching the threshold falls below this value.
    tolerance: float = 1e-6
    # Expected size of each part of a large bucket. Bounds memory use without affecting results.
    part_leaders: int = 512
    part_shingles: int = 400_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.hashes <= 1 << BAND_BITS:
            raise ValueError(
                f"threshold must be in (0, 1] and hashes from 1 to {1 << BAND_BITS}"
            )
        if (1 - self.threshold) ** self.hashes > self.miss_chance:
            raise ValueError(
                f"{self.hashes} hashes are too few for a threshold of {self.threshold}"
            )

    def banding(self) -> tuple[int, int]:
        """Return the most selective (band count, band width) that satisfies `miss_chance`."""
        miss_probs = {
            width: (1 - self.threshold**width) ** (self.hashes // width)
            for width in range(1, self.hashes + 1)
        }
        width = max(
            width for width, prob in miss_probs.items() if prob <= self.miss_chance
        )
        return self.hashes // width, width

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches among `n_compared` hashes for a pair to avoid pruning.

        Under a uniform prior, `m` matches give the similarity a Beta(m + 1, n_compared - m + 1) posterior.
        Its mass above the threshold is the probability of at most `m` successes in `n_compared + 1` trials.
        """
        trials, p = n_compared + 1, self.threshold
        probs = (
            math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
            for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(probs))


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word shingle hashes of each lowercased text, with per-text offsets."""
    hashes, offsets = shingles(split_words(pc.utf8_lower(texts)), size)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(row_sums(is_first[:-1], offsets))


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _compute_minhash_sketches(
    settings: JoinSettings, texts: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each shingle set's size, 128-bit fingerprint and MinHash signature (16 bits per value)."""
    hashes, offsets = build_shingle_sets(texts, settings.shingle_words)
    sizes = np.diff(offsets)
    fingerprints = np.column_stack(
        [row_sums(values, offsets, np.uint64) for values in (hashes, mix64(hashes))]
    )

    multipliers = (
        mix64(
            np.arange(1, settings.hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).astype(np.uint32)
        | 1
    )
    hashes32 = hashes.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    signatures = np.zeros((len(texts), settings.hashes), np.uint16)
    signatures[sizes > 0] = np.column_stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    return sizes, _to_binary_array(fingerprints), _to_binary_array(signatures)


def _deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row with the lowest text hash."""
    hashed = documents.select(
        "doc_id",
        F.xxhash64(sanitize_text()).alias("digest"),
        F.struct("*").alias("content"),
    )
    return first_per_key(hashed, ["doc_id"], ["digest"]).select("content.*")


def _get_leader_texts(leaders: DataFrame, texts: DataFrame) -> DataFrame:
    leader_ids = broadcast_if_small(
        leaders.select(F.col("leader").alias("doc_id")).distinct()
    )
    return _deduplicate_by_doc_id(
        texts.join(leader_ids, "doc_id", "semi")
    ).withColumnRenamed("doc_id", "leader")


def _count_shingle_frequencies(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct shingles, each with its document frequency and one leader that contains it."""
    for rows in split_batches(batches):
        hashes, offsets = build_shingle_sets(rows["text"], size)
        distinct_hashes, first_indices, doc_freqs = np.unique(
            hashes.view(np.int64), return_index=True, return_counts=True
        )
        leaders = rows["leader"].take(
            sizes_to_row_indices(np.diff(offsets))[first_indices]
        )
        yield pa.record_batch(
            {"shingle": distinct_hashes, "holders": doc_freqs, "leader": leaders}
        )


def _drop_unmatchable_members(
    members: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Drop members that share too few shingles with all other members combined to reach the threshold."""
    count_frequencies = partial(_count_shingle_frequencies, settings.shingle_words)
    doc_freqs = _get_leader_texts(members, texts).mapInArrow(
        count_frequencies, "shingle bigint, holders bigint, leader bigint"
    )
    doc_freqs = doc_freqs.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("leader").alias("leader")
    )
    unique_counts = (
        doc_freqs.filter(F.col("holders") == 1)
        .groupBy("leader")
        .agg(F.count("*").alias("own"))
    )
    n_shared = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    return (
        members.join(unique_counts, "leader", "left")
        .filter(n_shared / F.col("n_shingles") >= settings.threshold)
        .drop("own")
    )


def _find_candidate_buckets(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return buckets with at least two members, each with its `parts` count and `is_crowded` skew flag."""
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("leaders"), F.sum("n_shingles").alias("shingles")
    )
    n_leaders = F.col("leaders")
    load_factor = F.greatest(
        n_leaders / settings.part_leaders, F.col("shingles") / settings.part_shingles
    )
    return bucket_sizes.filter(n_leaders > 1).select(
        "bucket",
        F.least(F.ceil(load_factor), n_leaders).alias("parts"),
        (n_leaders > settings.part_leaders).alias("is_crowded"),
    )


def _tile_members(
    leaders: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return one row per leader and tile. A tile pairs two parts of a bucket, or one part with itself."""
    n_bands, width = settings.banding()
    band_values = (
        F.substring("signature", 2 * width * band + 1, 2 * width)
        for band in range(n_bands)
    )
    bucket_ids = F.array(
        *(
            F.shiftleft(F.xxhash64(value), BAND_BITS) + band
            for band, value in enumerate(band_values)
        )
    )
    members = leaders.select(
        "leader", "n_shingles", F.explode(bucket_ids).alias("bucket")
    )

    candidate_buckets = broadcast_if_small(_find_candidate_buckets(members, settings))
    candidates = members.join(candidate_buckets, "bucket")
    if not candidate_buckets.filter("is_crowded").isEmpty():
        skewed_members = materialize(
            candidates.filter("is_crowded").select(*members.columns)
        )
        skewed_members = materialize(
            _drop_unmatchable_members(skewed_members, texts, settings)
        )
        filtered_candidates = null_safe_join(
            skewed_members,
            _find_candidate_buckets(skewed_members, settings),
            ["bucket"],
        )
        candidates = candidates.filter("NOT is_crowded").unionByName(
            filtered_candidates
        )
    candidates = candidates.select("bucket", "parts", "leader").join(leaders, "leader")

    salted = candidates.withColumn("part", F.pmod(F.xxhash64("leader"), "parts"))
    replicated = salted.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tile = (
        F.least("part", "other") * F.col("parts") + F.greatest("part", "other")
    ).alias("tile")
    side = F.signum(F.col("part") - F.col("other")).cast("int").alias("side")
    return replicated.select(
        "bucket", tile, side, "leader", "copies", "n_shingles", "signature"
    )


def _find_tile_offsets(rows: pa.RecordBatch) -> np.ndarray:
    return np.union1d(*(find_run_offsets(rows[name].to_numpy()) for name in TILE_KEYS))


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = int(_find_tile_offsets(rows)[-2])
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _prune_candidates(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep leaders with an unpruned candidate pair in their tile. Each pair is listed on its first row."""
    n_bands, width = settings.banding()
    step_ends = [
        *range(settings.hashes_per_step, settings.hashes, settings.hashes_per_step),
        settings.hashes,
    ]
    steps = [
        (start, end, settings.least_matches(end))
        for start, end in zip([0, *step_ends], step_ends)
    ]
    band_weights = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1

    for rows in _align_batches_to_tiles(batches):
        sizes, side, bucket = (
            rows[name].to_numpy() for name in ("n_shingles", "side", "bucket")
        )
        signatures = np.frombuffer(
            b"".join(rows["signature"].to_pylist()), np.uint16
        ).reshape(len(rows), -1)
        row_indices = np.arange(len(rows))
        band_hashes = (
            signatures[:, : n_bands * width].reshape(-1, n_bands, width) @ band_weights
        ).view(np.int64)
        earlier_bands = np.where(
            np.arange(n_bands)[:, None] < bucket % (1 << BAND_BITS),
            band_hashes.T,
            row_indices,
        )

        # Within a single part, pair each row with all later rows. Otherwise, cross join the lower and higher parts.
        tile_offsets = _find_tile_offsets(rows)
        tile_indices = sizes_to_row_indices(np.diff(tile_offsets))
        tile_end = tile_offsets[1:][tile_indices]
        n_pairs = np.select(
            [side == 0, side < 0],
            [
                tile_end - row_indices - 1,
                row_sums(side > 0, tile_offsets)[tile_indices],
            ],
        )

        candidate_pairs = []
        for chunk in slice_by_size(n_pairs, PAIR_BATCH_SIZE):
            left = np.repeat(row_indices[chunk], n_pairs[chunk])
            right = concat_ranges((tile_end - n_pairs)[chunk], n_pairs[chunk])
            for values in earlier_bands:
                keep_mask = values[left] != values[right]
                left, right = left[keep_mask], right[keep_mask]
            keep_mask = (
                np.minimum(sizes[left], sizes[right])
                / np.maximum(sizes[left], sizes[right])
                >= settings.threshold
            )
            left = left[keep_mask]
            right = right[keep_mask]
            matches = 0
            for start, end, min_matches in steps:
                matches = matches + (
                    signatures[left, start:end] == signatures[right, start:end]
                ).sum(axis=1)
                keep_mask = matches >= min_matches
                left = left[keep_mask]
                right = right[keep_mask]
                matches = matches[keep_mask]
            candidate_pairs.append([left, right])

        left, right = np.hstack(candidate_pairs)
        partner_offsets = sizes_to_offsets(np.bincount(left, minlength=len(rows)))
        partners = pa.ListArray.from_arrays(partner_offsets, rows["leader"].take(right))
        yield rows.select([*TILE_KEYS, "leader", "copies"]).append_column(
            "partners", partners
        ).take(np.union1d(left, right))


def _count_common_shingles(
    hashes: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets, using bitsets of the shingles that occur more than once."""
    _, shingle_ids = factorize(hashes)
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    bit_indices = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    width = int(is_shared.sum()) // 64 + 1
    bitsets = np.zeros((len(sizes), width), np.uint64)
    np.add.at(
        bitsets.ravel(),
        sizes_to_row_indices(sizes)[shared_mask] * width + (bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).view(np.uint64),
    )
    chunks = slice_by_size(np.full(len(left), width), PAIR_BATCH_SIZE)
    return np.concatenate(
        [
            np.bitwise_count(bitsets[left[chunk]] & bitsets[right[chunk]]).sum(
                1, np.int64
            )
            for chunk in chunks
        ]
    )


def _verify_candidates(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each leader's verified partners, their total document count and its component root, per tile."""
    for rows in _align_batches_to_tiles(split_batches(batches)):
        leaders = rows["leader"].to_numpy()
        copies = rows["copies"].to_numpy()
        hashes, set_offsets = build_shingle_sets(rows["text"], settings.shingle_words)
        sizes = np.diff(set_offsets)
        n_partners = rows["partners"].value_lengths().to_numpy()
        left = sizes_to_row_indices(n_partners)
        partners = rows["partners"].flatten().to_numpy()
        pair_offsets = sizes_to_offsets(n_partners)

        right = np.empty_like(left)
        n_common = np.empty_like(left)
        tile_offsets = _find_tile_offsets(rows)
        for start, end in zip(tile_offsets, tile_offsets[1:]):
            pairs = slice(pair_offsets[start], pair_offsets[end])
            right[pairs] = start + np.searchsorted(leaders[start:end], partners[pairs])
            tile_hashes = hashes[set_offsets[start] : set_offsets[end]]
            n_common[pairs] = _count_common_shingles(
                tile_hashes, sizes[start:end], left[pairs] - start, right[pairs] - start
            )

        similarities = n_common / (sizes[left] + sizes[right] - n_common)
        is_link = similarities >= settings.threshold
        left, right = left[is_link], right[is_link]
        link_offsets = sizes_to_offsets(np.bincount(left, minlength=len(rows)))
        n_links = np.bincount(left, copies[right], len(rows)) + np.bincount(
            right, copies[left], len(rows)
        )
        yield pa.record_batch(
            {
                "leader": leaders,
                "partners": pa.ListArray.from_arrays(link_offsets, leaders[right]),
                "similarities": pa.ListArray.from_arrays(
                    link_offsets, similarities[is_link]
                ),
                "n_links": n_links.astype(np.int64),
                "root": leaders[local_connected_components(len(rows), left, right)],
            }
        ).filter(n_links > 0)


class JaccardJoin:
    """Links documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    The full `text` is lowercased and split on ASCII whitespace, and shingles are identified by 64-bit
    hashes. A text shorter than the shingle size forms a single shingle. Texts that are null or contain no
    words match nothing. Rows are deduplicated by `doc_id`, keeping the text with the lowest hash, and rows
    with a null id are excluded. Empty input produces empty results, and other columns are ignored. The
    join runs eagerly on construction.
    """

    def __init__(self, documents: DataFrame, settings: JoinSettings = JoinSettings()):
        self.documents = documents
        texts = select_id_and_text(documents).filter(F.col("doc_id").isNotNull())
        hashed = texts.withColumn("digest", F.xxhash64("text"))
        sketches = map_text_batches(
            hashed, partial(_compute_minhash_sketches, settings), SKETCH_SCHEMA
        )
        self._sketches = materialize(first_per_key(sketches, ["doc_id"], ["digest"]))
        by_shingle_set = self._sketches.filter(F.col("n_shingles") > 0).groupBy(
            "fingerprint", "n_shingles", "signature"
        )
        self._leaders = materialize(
            by_shingle_set.agg(
                F.min("doc_id").alias("leader"), F.count("*").alias("copies")
            )
        )

        tiles = (
            _tile_members(self._leaders, texts, settings)
            .repartition(*TILE_KEYS)
            .sortWithinPartitions(*TILE_KEYS, "side")
        )
        candidates = materialize(
            tiles.mapInArrow(partial(_prune_candidates, settings), CANDIDATE_SCHEMA)
        )

        with_texts = candidates.join(_get_leader_texts(candidates, texts), "leader")
        tiles = with_texts.repartition(*TILE_KEYS).sortWithinPartitions(
            *TILE_KEYS, "leader"
        )
        self._links = materialize(
            tiles.mapInArrow(partial(_verify_candidates, settings), LINK_SCHEMA)
        )

    def pairs(self) -> DataFrame:
        """Return all linked leader pairs: `leader`, `partner` (the higher id) and their exact `similarity`."""
        links = self._links.select(
            "leader", F.inline(F.arrays_zip("partners", "similarities"))
        )
        return links.select(
            F.least("leader", "partners").alias("leader"),
            F.greatest("leader", "partners").alias("partner"),
            F.col("similarities").alias("similarity"),
        )

    def classes(self) -> DataFrame:
        """Return one row per document with its near-duplicate cluster.

        `class_id` is the lowest id in the document's connected component, `n_links` counts the other documents
        directly linked to it, including duplicates, and `leader` is its representative in `pairs`.
        """
        degrees = self._links.groupBy("leader").agg(F.sum("n_links").alias("n_links"))
        components = with_component(
            degrees, "leader", self._links.select("leader", "root")
        )
        leaders = self._leaders.select("fingerprint", "leader", "copies").join(
            components, "leader", "left"
        )
        with_link_counts = leaders.withColumn(
            "n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
        )
        members = self._sketches.join(
            with_link_counts.filter(F.col("n_links") > 0), "fingerprint", "left"
        )
        return members.select(
            "doc_id",
            F.coalesce("component", "leader", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("leader", "doc_id").alias("leader"),
        )

    def keep_one_per_class(self) -> DataFrame:
        """Keep the row with the lowest id in each cluster and all rows with a null id, preserving all columns."""
        documents = self.documents
        doc_id = F.col("doc_id")

        def join_on_doc_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
            return rows.join(ids, rows["doc_id"] == ids["listed"], how)

        ids_to_drop = self.classes().filter(F.col("class_id") != doc_id)
        duplicate_ids = documents.groupBy(doc_id).count().filter(F.col("count") > 1)
        ids_to_drop, duplicate_ids = (
            broadcast_if_small(ids.select(doc_id.alias("listed")))
            for ids in (ids_to_drop, duplicate_ids)
        )
        retained_docs = join_on_doc_id(documents, ids_to_drop, "anti")
        if duplicate_ids.isEmpty():
            return retained_docs
        return join_on_doc_id(retained_docs, duplicate_ids, "anti").union(
            _deduplicate_by_doc_id(join_on_doc_id(retained_docs, duplicate_ids, "semi"))
        )
