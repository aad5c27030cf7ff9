"""Pack documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining chunk, and a subset-sum search over the other lengths
minimizes the unused space (Gupta and Ho 1999, with the initialization of Fleszar and Hindi 2002).
Chunks of equal length are interchangeable, so the search only needs a length histogram, which has at
most `capacity` entries regardless of corpus size. The packing plan is global, so no space is wasted at
partition boundaries. Spark counts the chunks, ranks them and joins each to its slot.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import sizes_to_row_indices, concat_ranges
from wakeline.llm.encoding import ENCODING_CHUNK_BYTES, Encoder
from wakeline.llm.tasks import select_id_and_text, share, split_batches
from wakeline.operators.sequences import number_rows
from wakeline.session import materialize

SEQUENCE_TOKENS = 2048
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    documents: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each `text` in full and split it into chunks of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`,
    and `ids` as little-endian unsigned 32-bit integers. Null or empty text produces only the end token.
    Each row is treated as a document, even if its `doc_id` is null or duplicated. Other columns are ignored.
    """
    shared_encoder = share(documents.sparkSession, encoder)

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODING_CHUNK_BYTES):
            ids, doc_offsets = shared_encoder.value.encode(batch["text"])
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = sizes_to_row_indices(chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            offsets = np.append(
                doc_offsets[row_indices] + chunk_indices * capacity, len(ids)
            )
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(ids.astype("<i4", copy=False)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(offsets),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(row_indices), buffers
                    ),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        encode_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def find_best_fill(length_counts: Mapping[int, int], free_space: int) -> Counter:
    """Return the number of chunks of each length that best fill `free_space`.

    `length_counts` maps each length to its available chunk count, in descending order of length.
    Bit `n` of `sums` is set if some subset of chunks sums to `n`. Counts are split into groups of 1, 2, 4
    and so on (binary decomposition). The search stops at the first exact fit, which saves short chunks
    for later gaps.
    """
    sums = 1
    capacity_mask = (2 << free_space) - 1
    steps = []
    for length, count in length_counts.items():
        remaining = min(count, free_space // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, sums))
            sums |= (sums << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if sums.bit_length() > free_space:
            break

    selected_counts = Counter()
    total = sums.bit_length() - 1
    for length, group_size, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            selected_counts[length] += group_size
            total -= length * group_size
    return selected_counts


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (length combination, sequence count) pairs until all chunks are assigned.

    A combination remains the best fit while enough chunks are available, so all its sequences are
    allocated at once. This leaves at least one length with fewer than `capacity` chunks and less than half
    its previous count, which bounds the number of combinations at roughly `capacity * log2(capacity)`.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        free_space = capacity - longest
        candidates = {
            length: count - (length == longest)
            for length, count in remaining.items()
            if length <= free_space
        }
        combination = find_best_fill(candidates, free_space)
        combination[longest] += 1
        num_sequences = min(
            remaining[length] // per_sequence
            for length, per_sequence in combination.items()
        )
        for length, per_sequence in combination.items():
            remaining[length] -= per_sequence * num_sequences
            if not remaining[length]:
                del remaining[length]
        yield combination, num_sequences


def _build_slot_table(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table that maps ranges of chunk ranks (ordered by length) to sequence slots."""
    lengths = sorted(length_counts)
    next_rank = dict(
        zip(
            lengths,
            accumulate((length_counts[length] for length in lengths), initial=1),
        )
    )
    slot_ranges, first_sequence = [], 0
    for combination, num_sequences in plan_sequences(length_counts, capacity):
        offset = 0
        for length, per_sequence in sorted(combination.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            slot_ranges.append(
                (
                    length,
                    first_rank,
                    next_rank[length] - 1,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += num_sequences
    return pa.table(
        list(np.array(slot_ranges, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        names=SLOT_COLUMNS,
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` within that sequence, leaving no gaps.

    `length` must be between 1 and `capacity`. Existing `sequence_id` and `offset` columns are replaced,
    and all others are preserved. Chunks of equal length are assigned slots in row-hash order, and
    duplicate rows each get their own slot. Empty input produces empty output.
    """
    materialized = materialize(
        chunks.drop("sequence_id", "offset").select(F.struct("*").alias("content"))
    )
    length = F.col("content.length")
    (invalid_count,) = materialized.agg(
        F.count_if(length.isNull() | ~length.between(1, capacity))
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(
            dict(materialized.groupBy(length).count().collect()), capacity
        )
    )

    ranked = number_rows(materialized, [length, F.xxhash64("content")], "rank")
    rank = F.col("rank")
    joined = ranked.join(
        F.broadcast(slots),
        (length == slots.length) & rank.between(slots.first_rank, slots.last_rank),
    )
    return joined.select(
        "content.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with `length`, `ids`, `doc_ids` and `offsets`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
