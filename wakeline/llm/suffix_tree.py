"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby 1996).

A context is an n-gram of up to `max_depth` words, and its parent is the same n-gram without the oldest word.
Every n-gram that occurs at least `least_count` times in training is a candidate, regardless of corpus size.
A candidate is retained if its next-word distribution diverges enough from its parent's, and each token is
scored in the longest retained context.

The vocabulary, the contexts and their next-word counts grow with the corpus. They are never truncated or
collected on a single node. The corpus is stored once as blocks of word ids, and the tree is split into two
parts. The split point only affects which task does the work:

- The trunk is the root and the few contexts that are too frequent for one task. A block sends its distinct
  (context, word) keys with their local counts to hash-partitioned shards, and receives the global counts.
  Even a hot key is sent only once per block.
- A branch is the subtree rooted at a context just beyond the trunk. Its tokens are shuffled to one shard,
  which counts, prunes and applies it, and returns only its contribution (gain) to each document's score.
  A token's longest context in the trunk, where its branch attaches, is called its tip.

Each token is therefore shuffled once, however many of its contexts are candidates. Contexts that end in
different words share only the root, so tokens are split by their preceding word into passes, indexed by
`wave`. Each pass's temporary files are deleted before the next pass starts.

Blocks and shard replies are stored in the shared directory with the same partitioning and sort order. A task
merge-joins them one block at a time, so executor memory does not depend on the size of the corpus.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    sizes_to_offsets,
    factorize,
    mix64,
    sizes_to_row_indices,
    pack,
    pack_rows,
    lookup_indices,
    row_sums,
    find_run_offsets,
    unpack,
    unpack_rows,
)
from wakeline.llm.tasks import select_id_and_text, split_batches
from wakeline.llm.words import GOLDEN_RATIO_64, split_words
from wakeline.operators.combining import union_all
from wakeline.session import (
    MAX_PARTITIONS,
    materialize,
    materialize_with_partitioning,
    scratch_table,
    short_lived_shuffles,
)

END = np.uint64(0)
# Sentinel for an end token or a rare word; word ids start at 1. No candidate context extends back past it.
STOP = 0
MAX_PASSES = 6
# Target shard size as a fraction of a block, and the fraction of a shard at which a context moves into the trunk.
SHARD_SHARE, BRANCH_SHARE = 1 / 2, 1 / 4
# The trunk is chosen from a sample of tokens. A context needs this many occurrences in the sample to qualify.
TRUNK_SAMPLES = 32
# One task pre-aggregates the gains of this many shards by document before the shuffle.
SHARDS_PER_MERGE = 16
# Divergences are summed in fixed point, so the result does not depend on how tokens are sharded.
UNITS_PER_NAT = 1 << 30
# Long arrays are processed in chunks of this length to keep intermediate results in the CPU cache.
CHUNK_SIZE = 1 << 15

BLOCK_SCHEMA = (
    "doc_ids array<bigint>, trains array<boolean>, n_tokens array<bigint>, "
    "n_words bigint, vocabulary binary, words binary"
)
# A message between a block and a shard holds the delta-encoded, block-local indices of its keys or documents.
MESSAGE_SCHEMA = "block bigint, wave bigint, shard bigint, place_gaps binary"
REQUEST_SCHEMA = f"{MESSAGE_SCHEMA}, context_gaps binary, words binary, counts binary"
TOKEN_SCHEMA = (
    f"{MESSAGE_SCHEMA}, trains binary, words binary, tips binary, paths binary"
)
GAIN_SCHEMA = f"{MESSAGE_SCHEMA}, tips binary, gains binary, depths binary"
# Along with its replies, a shard returns one extra row with a negative block id that holds its trunk totals.
RESPONSE_SCHEMA = (
    f"{MESSAGE_SCHEMA}, counts binary, numbers binary, "
    "context array<bigint>, occurrences array<bigint>, followers array<bigint>"
)
BRANCH_SCHEMA = f"{GAIN_SCHEMA}, context array<bigint>, surplus array<double>"
SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, mean_depth double"


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for growing, smoothing and pruning the tree."""

    max_depth: int = 4
    # Minimum number of training occurrences for a candidate context.
    least_count: int = 4
    # Smoothing moves `discount` from each seen word's count to the parent, which also adds `strength` pseudo-counts.
    discount: float = 0.9
    strength: float = 20.0
    # Divergence threshold for retaining a context, in nats summed over all its occurrences.
    least_divergence: float = 3.0
    # Target block size, which also determines the shard size. It bounds memory and does not affect the model.
    block_tokens: int = 1_500_000


class Trunk:
    """The most frequent contexts, with ids in breadth-first order. Input contexts list their most recent word first."""

    def __init__(self, contexts: Sequence[Sequence[int]]):
        ordered = sorted(
            [(), *map(tuple, contexts)], key=lambda context: (len(context), context)
        )
        context_ids = {
            context: context_id for context_id, context in enumerate(ordered)
        }
        self.size = len(ordered)
        self.depths = np.array([len(context) for context in ordered], np.int32)
        self.parents = np.array([context_ids[context[:-1]] for context in ordered])
        self.edges = (
            np.array([(STOP, *context)[-1] for context in ordered]) * self.size
            + self.parents
        )

    def children(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the id of each context extended by one older word, or 0 if that child is not in the trunk."""
        return np.maximum(lookup_indices(self.edges, words * self.size + contexts), 0)

    def ancestors(self, depth: int) -> np.ndarray:
        """Return the id of every context truncated to at most `depth` words."""
        contexts = np.arange(self.size)
        for _ in range(depth, self.depths[-1]):
            contexts = np.where(
                self.depths[contexts] > depth, self.parents[contexts], contexts
            )
        return contexts


class Tree(NamedTuple):
    """Model state needed by tasks, excluding the data exchanged between blocks and shards."""

    settings: TreeSettings
    train_tokens: int
    known_words: int
    # The number of shards in each pass.
    shards: tuple[int, ...] = ()
    trunk: Trunk | None = None
    # Per trunk context: its training count, its number of distinct next words, and whether it is retained.
    occurrences: np.ndarray | None = None
    followers: np.ndarray | None = None
    retained: np.ndarray | None = None

    def root_chances(
        self, counts: np.ndarray, own: np.ndarray | bool = False
    ) -> np.ndarray:
        """Return add-one smoothed unigram probabilities, with a single class for all unknown words.

        Where `own` is true, the token's own occurrence is excluded (leave-one-out).
        """
        return (counts - own + 1) / (self.train_tokens + self.known_words + 1 - own)

    def chances(
        self,
        parent_probs: np.ndarray,
        counts: np.ndarray,
        occurrences: np.ndarray,
        followers: np.ndarray,
        own: np.ndarray | bool = False,
    ) -> np.ndarray:
        """Return next-word probabilities, interpolated with those of the parent contexts.

        Where `own` is true, the token's own occurrence is excluded (leave-one-out).
        """
        discount = self.settings.discount
        strength = self.settings.strength
        adjusted_counts = counts - own
        parent_weight = strength + discount * (
            followers - (own & (adjusted_counts == 0))
        )
        return (
            parent_weight * parent_probs + np.maximum(adjusted_counts - discount, 0)
        ) / (strength + occurrences - own)


class TrunkStep(NamedTuple):
    """The tokens that have a trunk context at a given depth, as indices into the tokens of their pass."""

    places: np.ndarray
    contexts: np.ndarray
    keys: np.ndarray


class BranchLevel(NamedTuple):
    """A shard's contexts at the same distance from the trunk."""

    # Per token with a candidate context: its index, that context and the gain in log10 probability.
    tokens: np.ndarray
    contexts: np.ndarray
    gains: np.ndarray
    # Per context: its parent in the previous level, and its divergence in excess of the threshold.
    parents: np.ndarray
    surplus: np.ndarray


class Block:
    """Whole documents concatenated into one token sequence, with the shard replies received so far."""

    def __init__(self, row: pa.StructScalar, tree: Tree):
        self.row, self.tree = row, tree
        self.n_tokens = row["n_tokens"].values.to_numpy()
        self.words = unpack(row["words"].as_py(), np.int32)
        n_words = row["n_words"].as_py()
        self.word_numbers, self.word_counts = self.answered(
            "root_keys", 0, n_words, "numbers", "counts"
        )
        self.context_words = np.where(
            self.word_counts >= tree.settings.least_count, self.word_numbers, STOP
        )
        self.context_words[self.words[-1]] = STOP

    def answered(self, column: str, wave: int, size: int, *fields: str) -> np.ndarray:
        """Decode a pass's shard replies into one array of length `size` per field. Missing entries are 0."""
        values = np.zeros((len(fields), size), np.int64)
        replies = self.row[column].values
        if replies is not None:
            replies = replies.filter(pc.equal(replies.field("wave"), wave))
            indices = _delta_decode(replies.field("place_gaps"))
            for field_values, field in zip(values, fields):
                field_values[indices] = _unpack_values(replies.field(field))
        return values

    def before(self, tokens: np.ndarray, distance: int) -> np.ndarray:
        """Return the context word `distance` positions before each token, wrapping to the block's final end token."""
        return self.context_words.take(self.words.take(tokens - distance, mode="wrap"))

    def tokens_of(self, wave: int) -> np.ndarray:
        """Return the positions of a pass's tokens. Tokens whose only possible context is the root are in no pass."""
        in_pass = (self.context_words != STOP) & (
            self.context_words % len(self.tree.shards) == wave
        )
        return np.flatnonzero(in_pass[self.words]) + 1

    def walk(self, tokens: np.ndarray) -> tuple[list[TrunkStep], np.ndarray]:
        """Traverse the trunk. Return one step per depth and the keys they index, as `context * n_words + word`."""
        indices, contexts, visits, keys = (
            np.arange(len(tokens)),
            np.zeros(len(tokens), np.int32),
            [],
            [],
        )
        for depth in range(1, self.tree.settings.max_depth + 1):
            contexts = self.tree.trunk.children(
                contexts, self.before(tokens[indices], depth)
            )
            in_trunk = np.flatnonzero(contexts)
            indices = indices[in_trunk]
            contexts = contexts[in_trunk].astype(np.int64)
            visits.append((indices, contexts))
            keys.append(contexts * len(self.word_numbers) + self.words[tokens[indices]])
        offsets = sizes_to_offsets([len(depth_keys) for depth_keys in keys])
        keys, key_ids = _unique_with_inverse(np.concatenate(keys))
        return [
            TrunkStep(*visit, ids)
            for visit, ids in zip(visits, np.split(key_ids, offsets[1:-1]))
        ], keys


class Shard:
    """All tokens of a set of branches, with their probabilities in the longest context processed so far."""

    def __init__(self, messages: pa.Table, tree: Tree):
        self.tree = tree
        self.trains = _unpack_values(messages["trains"]).astype(bool)
        self.vocabulary, self.words = factorize(_unpack_values(messages["words"]))
        self.tips, self.borders = unpack_rows(messages["tips"])
        self.tip_depths = tree.trunk.depths[self.tips]
        self.paths = _unpack_values(messages["paths"]).reshape(len(self.tips), -1)
        self.chances, self.left_out = (
            tree.root_chances(self.paths[:, 0], own) for own in (False, self.trains)
        )

    def _refine(
        self,
        tokens: np.ndarray,
        contexts: np.ndarray,
        counts: np.ndarray,
        occurrences: np.ndarray,
        followers: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance tokens one level. Return each token's log10 probability gain and each context's divergence.

        The latter is the Kullback-Leibler divergence from the parent, times the context's occurrences in this
        shard. It is a leave-one-out estimate. Otherwise a large vocabulary makes every context look
        informative, merely because it overfits the rare words that followed it once.
        """
        gains = np.empty(len(tokens))
        log_ratios = np.empty(len(tokens))
        for chunk in _chunk_slices(tokens):
            indices = tokens[chunk]
            stats = (
                counts[chunk],
                occurrences[contexts[chunk]],
                followers[contexts[chunk]],
            )
            parent_probs = self.chances[indices]
            parent_loo_probs = self.left_out[indices]
            is_training = self.trains[indices]
            self.chances[indices] = probs = self.tree.chances(parent_probs, *stats)
            self.left_out[indices] = loo_probs = self.tree.chances(
                parent_loo_probs, *stats, is_training
            )
            gains[chunk], log_ratios[chunk] = (
                np.log10(probs / parent_probs),
                np.rint(np.log(loo_probs / parent_loo_probs) * UNITS_PER_NAT)
                * is_training,
            )
        return (
            gains,
            np.bincount(contexts, log_ratios, len(occurrences)) / UNITS_PER_NAT,
        )

    def cross_trunk(self) -> np.ndarray:
        """Advance every token to its tip. Return this shard's contribution to each trunk context's divergence."""
        tree = self.tree
        divergences = np.zeros(self.tree.trunk.size)
        for depth in range(1, tree.trunk.depths[-1] + 1):
            tokens = np.flatnonzero(self.tip_depths >= depth)
            contexts = tree.trunk.ancestors(depth)[self.tips[tokens]]
            counts = self.paths[tokens, depth]
            divergences += self._refine(
                tokens, contexts, counts, tree.occurrences, tree.followers
            )[1]
        return divergences

    def grow(self) -> Iterator[BranchLevel]:
        """Grow branches from the tips level by level, keeping only tokens whose context is a candidate."""
        settings = self.tree.settings
        n_words = len(self.vocabulary)
        tokens = np.arange(len(self.tips))
        contexts = self.tips
        n_parents = self.tree.trunk.size
        for level in range(1, settings.max_depth + 1):
            edge_words = _context_words_at_depth(
                self.paths, tokens, self.tip_depths[tokens] + level
            )
            active = np.flatnonzero(edge_words != STOP)
            tokens, (edges, contexts) = tokens[active], _unique_with_inverse(
                edge_words[active] * n_parents + contexts[active]
            )
            occurrences = np.bincount(
                contexts[self.trains[tokens]], minlength=len(edges)
            )

            is_candidate = occurrences >= settings.least_count
            active = np.flatnonzero(is_candidate[contexts])
            tokens = tokens[active]
            contexts = (np.cumsum(is_candidate) - 1)[contexts[active]]
            parents = edges[is_candidate] % n_parents
            occurrences = occurrences[is_candidate]
            del edge_words, active, edges

            keys, key_ids = _unique_with_inverse(
                contexts * n_words + self.words[tokens]
            )
            counts = np.bincount(key_ids[self.trains[tokens]], minlength=len(keys))
            followers = np.bincount(keys[counts > 0] // n_words, minlength=len(parents))
            gains, divergences = self._refine(
                tokens, contexts, counts[key_ids], occurrences, followers
            )
            yield BranchLevel(
                tokens,
                contexts,
                gains,
                parents,
                divergences - settings.least_divergence,
            )
            n_parents = len(parents)


def _chunk_slices(values: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, min(start + CHUNK_SIZE, len(values)))
        for start in range(0, len(values), CHUNK_SIZE)
    )


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index among them. May overwrite `values`."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits < 64:
        # Sorting values with their indices packed into the low bits is several times faster than argsort.
        for chunk in _chunk_slices(values):
            values[chunk] = values[chunk] << index_bits | np.arange(
                chunk.start, chunk.stop
            )
        values.sort()
        order = values.astype(np.int32)
        order &= (1 << index_bits) - 1
        values >>= index_bits
    else:
        order = np.argsort(values)
        values = values[order]
    is_first = np.ones(len(order), bool)
    inverse = np.empty(len(order), np.int32)
    last_id = -1
    is_first[1:] = values[1:] != values[:-1]
    for chunk in _chunk_slices(order):
        ids = np.cumsum(is_first[chunk], dtype=np.int32) + last_id
        inverse[order[chunk].astype(np.intp)], last_id = ids, ids[-1]
    return values.compress(is_first), inverse


def _rank_by_frequency(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices by descending count, and each entry's rank. Small ids for frequent words compress best."""
    order = np.argsort(-counts, kind="stable")
    ranks = np.empty(len(counts), np.int32)
    ranks[order] = np.arange(len(counts))
    return order, ranks


def _hash_partition(
    row: pa.StructScalar,
    wave: int,
    shards: int,
    contexts: np.ndarray,
    words: np.ndarray,
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Hash-partition a block's (context, word) pairs into one message per non-empty shard.

    Returns the message headers, the pair indices sorted by shard, and the message offsets into those indices.
    """
    hashes = mix64(contexts.view(np.uint64) * GOLDEN_RATIO_64 + words.view(np.uint64))
    shard_ids = ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    offsets = find_run_offsets(shard_ids[order])
    target_shards = shard_ids[order[offsets[:-1]]].astype(np.int64)
    source = {
        "block": np.full(len(target_shards), row["block"].as_py()),
        "wave": np.full(len(target_shards), wave),
    }
    return {**source, "shard": target_shards}, order, offsets


def _unpack_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_rows(column)[0]


def _delta_encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack_rows(deltas, offsets)


def _delta_decode(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    deltas, offsets = unpack_rows(column)
    deltas[offsets[1:-1]] -= row_sums(deltas, offsets)[:-1]
    return np.cumsum(deltas, out=deltas)


def _append_totals_row(
    replies: pa.Table, messages: pa.Table, **columns: np.ndarray
) -> pa.Table:
    """Append a row with the shard's totals to its replies."""
    block_id = -1 - (
        messages["shard"][0].as_py() * MAX_PASSES + messages["wave"][0].as_py()
    )
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }
    totals_row = pa.table({"block": [block_id], **list_columns})
    return pa.concat_tables(
        [replies, totals_row], promote_options="default"
    ).combine_chunks()


def _build_block_row(
    documents: Sequence[pa.RecordBatch], tokens: Sequence[np.ndarray]
) -> pa.RecordBatch:
    batch = pa.concat_batches(documents)
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(batch)], batch[name])
        for name in batch.column_names
    }
    vocabulary, words = factorize(np.concatenate(tokens))
    order, ranks = _rank_by_frequency(np.bincount(words))
    packed_columns = {
        "vocabulary": [pack(vocabulary[order])],
        "words": [pack(ranks[words])],
    }
    return pa.record_batch(
        {**list_columns, "n_words": [len(vocabulary)], **packed_columns}
    )


def _make_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    documents, tokens = [], []
    for batch in split_batches(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        n_tokens = np.diff(words.borders) + 1
        documents.append(
            pa.record_batch(
                {
                    "doc_ids": batch["doc_id"],
                    "trains": batch["trains"],
                    "n_tokens": n_tokens,
                }
            )
        )
        tokens.append(np.insert(words.hashes, words.borders[1:], END))
        if sum(map(len, tokens)) >= block_tokens:
            yield _build_block_row(documents, tokens)
            documents, tokens = [], []
    if documents:
        yield _build_block_row(documents, tokens)


def _map_blocks(
    blocks: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    *args: object,
) -> DataFrame:
    """Apply `func` to one block at a time, releasing each block's arrays before unpacking the next."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                pa.default_memory_pool().release_unused()
                yield from filter(len, func(row, *args))

    return blocks.mapInArrow(process_partition, schema)


def _spread(rows: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
    """Repartition to a fixed count. Spark would use the packed size, which is far below the in-memory size."""
    return rows.repartition(min(n_partitions, MAX_PARTITIONS), *keys)


def _map_shards(
    messages: DataFrame, shards: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return (
        _spread(messages, shards, "wave", "shard")
        .groupBy("wave", "shard")
        .applyInArrow(func, schema)
    )


def _group_replies_by_block(
    rows: DataFrame, n_partitions: int, fields: Sequence[str], *single: str
) -> DataFrame:
    """Materialize one row per block, co-partitioned with the blocks, collecting the shards' `fields` in `replies`."""
    replies = F.collect_list(F.struct("wave", "shard", *fields)).alias("replies")
    grouped = (
        _spread(rows, n_partitions, "block")
        .groupBy("block")
        .agg(replies, *(F.first(name).alias(name) for name in single))
    )
    return materialize_with_partitioning(grouped.sortWithinPartitions("block"))


def _join_replies(blocks: DataFrame, name: str, replies: DataFrame) -> DataFrame:
    return blocks.join(
        replies.select("block", F.col("replies").alias(name)).hint("merge"),
        "block",
        "left",
    )


def _num_shards(blocks: DataFrame, keys: float, settings: TreeSettings) -> int:
    return max(
        math.ceil(keys / settings.block_tokens),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )


def _sum_shard_totals(replies: DataFrame, size: int, *columns: str) -> list[np.ndarray]:
    """Sum the per-shard totals in `columns` for each of the `size` trunk contexts."""
    entries = replies.select(F.inline(F.arrays_zip("context", *columns)))
    sums = (
        entries.groupBy("context")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .toArrow()
    )
    return [
        np.bincount(sums["context"].to_numpy(), sums[name].to_numpy(), size)
        for name in columns
    ]


def _training_mask(row: pa.StructScalar) -> np.ndarray:
    """Return a boolean mask of the block's training tokens."""
    return np.repeat(
        row["trains"].values.to_numpy(zero_copy_only=False),
        row["n_tokens"].values.to_numpy(),
    )


def _build_requests(
    row: pa.StructScalar,
    wave: int,
    shards: int,
    contexts: np.ndarray,
    words: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Build per-shard requests from a block's keys and local training counts. Keys must be sorted by context."""
    headers, order, offsets = _hash_partition(row, wave, shards, contexts, words)
    return pa.record_batch(
        {
            **headers,
            "place_gaps": _delta_encode(order, offsets),
            "context_gaps": _delta_encode(contexts[order], offsets),
            "words": pack_rows(words[order], offsets),
            "counts": pack_rows(counts[order], offsets),
        }
    )


def _build_root_requests(row: pa.StructScalar, shards: int) -> Iterator[pa.RecordBatch]:
    """Build unigram count requests, keyed by word hash because the shards have not assigned word ids yet."""
    vocabulary = unpack(row["vocabulary"].as_py(), np.uint64)
    counts = np.bincount(
        unpack(row["words"].as_py(), np.int32)[_training_mask(row)],
        minlength=len(vocabulary),
    )
    yield _build_requests(
        row, 0, shards, np.zeros(len(vocabulary), np.int64), vocabulary, counts
    )


def _build_trunk_requests(row: pa.StructScalar, tree: Tree) -> Iterator[pa.RecordBatch]:
    block = Block(row, tree)
    is_training = _training_mask(row)
    for wave, shards in enumerate(tree.shards):
        tokens = block.tokens_of(wave)
        steps, keys = block.walk(tokens)
        train_key_ids = np.concatenate(
            [step.keys[is_training[tokens[step.places]]] for step in steps]
        )
        (contexts, words), counts = np.divmod(
            keys, len(block.word_numbers)
        ), np.bincount(train_key_ids, minlength=len(keys))
        yield _build_requests(
            row, wave, shards, contexts, block.word_numbers[words], counts
        )


def _aggregate_requests(requests: pa.Table, shards: int) -> pa.Table:
    """Sum a shard's counts by key and compute per-context totals. For root requests, also assign word ids."""
    contexts, context_indices = _unique_with_inverse(
        _delta_decode(requests["context_gaps"])
    )
    words, word_indices = factorize(_unpack_values(requests["words"]))
    keys, key_ids = _unique_with_inverse(
        context_indices * np.int64(len(words)) + word_indices
    )
    del context_indices, word_indices
    pa.default_memory_pool().release_unused()
    local_counts, offsets = unpack_rows(requests["counts"])
    counts = np.bincount(key_ids, local_counts).astype(np.int64)

    packed_word_ids = pa.nulls(len(requests), pa.binary())
    if not contexts.any():
        word_ids = (
            1
            + _rank_by_frequency(counts)[1] * np.int64(shards)
            + requests["shard"][0].as_py()
        )
        packed_word_ids = pack_rows(word_ids[key_ids], offsets)

    replies = requests.select(["block", "wave", "shard", "place_gaps"])
    replies = replies.append_column("counts", pack_rows(counts[key_ids], offsets))
    context_offsets = find_run_offsets(keys // len(words))
    totals = {
        "occurrences": row_sums(counts, context_offsets),
        "followers": row_sums(counts > 0, context_offsets),
    }
    return _append_totals_row(
        replies.append_column("numbers", packed_word_ids),
        requests,
        context=contexts,
        **totals,
    )


def _count(requests: DataFrame, shards: int, n_partitions: int) -> DataFrame:
    """Aggregate count requests by shard and materialize the replies, co-partitioned with the blocks."""
    replies = _map_shards(
        requests,
        shards,
        lambda rows: _aggregate_requests(rows, shards),
        RESPONSE_SCHEMA,
    )
    return _group_replies_by_block(
        replies,
        n_partitions,
        ["place_gaps", "counts", "numbers"],
        "context",
        "occurrences",
        "followers",
    )


def _sample_contexts(
    row: pa.StructScalar, tree: Tree, rate: float
) -> Iterator[pa.RecordBatch]:
    block = Block(row, tree)
    rng = np.random.default_rng(row["block"].as_py())
    tokens = rng.integers(len(block.words), size=rng.binomial(len(block.words), rate))
    ngrams = np.column_stack(
        [block.before(tokens, depth + 1) for depth in range(tree.settings.max_depth)]
    ).tolist()
    contexts = [
        ngram[: depth + 1]
        for ngram in ngrams
        for depth in range([*ngram, STOP].index(STOP))
    ]
    yield pa.record_batch({"context": pa.array(contexts, pa.list_(pa.int64()))})


def _plan_partitions(blocks: DataFrame, tree: Tree, total_tokens: int) -> Tree:
    """Choose the trunk and each pass's shard count from a sample. This only affects load balancing."""
    settings = tree.settings
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    rate = min(TRUNK_SAMPLES / (settings.block_tokens * SHARD_SHARE * BRANCH_SHARE), 1)
    sample = _map_blocks(blocks, _sample_contexts, "context array<bigint>", tree, rate)
    sample = materialize(sample.groupBy("context").count())
    trunk = Trunk(
        [
            row.context
            for row in sample.filter(F.col("count") >= TRUNK_SAMPLES).collect()
        ]
    )

    # Use fewer passes for a small corpus, so that each pass keeps all cores busy.
    n_passes = min(
        _num_shards(blocks, total_tokens / SHARD_SHARE, settings) // cores, MAX_PASSES
    )
    sample_counts = dict(
        sample.filter(F.size("context") == 1)
        .groupBy(F.col("context")[0] % n_passes)
        .sum("count")
        .collect()
    )
    shards = tuple(
        _num_shards(blocks, sample_counts.get(wave, 0) / rate / SHARD_SHARE, settings)
        for wave in range(n_passes)
    )
    return tree._replace(shards=shards, trunk=trunk)


def _context_words_at_depth(
    paths: np.ndarray, tokens: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Return the oldest word of each token's context at the given depth, which must be beyond its tip."""
    width = paths.shape[1]
    return np.where(
        depths < width, paths.take(tokens * width + depths, mode="clip"), STOP
    )


def _route_pass_tokens(
    row: pa.StructScalar, tree: Tree, wave: int
) -> Iterator[pa.RecordBatch]:
    """Route each token in a pass to its branch's shard, along with its tip (longest trunk context) and path.

    A token's path has one entry per depth, starting at the root. Up to the tip, the entry is the count of the
    token's word after that context. Beyond the tip, it is the oldest word of the context.
    """
    block = Block(row, tree)
    tokens = block.tokens_of(wave)
    steps, keys = block.walk(tokens)
    (counts,) = block.answered("trunk_keys", wave, len(keys), "counts")
    words = block.words[tokens]
    tips = np.zeros(len(tokens), np.int64)
    can_extend = np.ones(len(tokens), bool)
    paths = [block.word_counts[words]]
    for depth, step in enumerate(steps, 1):
        edge_words = block.before(tokens, depth)
        can_extend &= edge_words != STOP
        paths.append(np.where(can_extend, edge_words, STOP))
        paths[depth][step.places], tips[step.places] = counts[step.keys], step.contexts
    paths = np.column_stack(paths)

    # Tokens without a branch need not be co-located, so salt their keys to spread a hot tip over all shards.
    branch_keys = _context_words_at_depth(
        paths, np.arange(len(tokens)), tree.trunk.depths[tips] + 1
    )
    branch_keys = np.where(
        branch_keys == STOP, tokens + row["block"].as_py(), branch_keys
    )
    headers, order, offsets = _hash_partition(
        row, wave, tree.shards[wave], tips, branch_keys
    )
    doc_indices = sizes_to_row_indices(
        np.diff(np.searchsorted(tokens, sizes_to_offsets(block.n_tokens)))
    )
    yield pa.record_batch(
        {
            **headers,
            "place_gaps": _delta_encode(doc_indices[order], offsets),
            "trains": pack_rows(
                _training_mask(row)[tokens[order]].view(np.uint8), offsets
            ),
            "words": pack_rows(block.word_numbers[words[order]], offsets),
            "tips": pack_rows(tips[order], offsets),
            "paths": pack_rows(
                paths.take(order, axis=0).ravel(), offsets * paths.shape[1]
            ),
        }
    )


def _sum_gains(
    messages: pa.Table,
    message_indices: np.ndarray,
    tips: np.ndarray,
    gains: np.ndarray,
    depths: np.ndarray,
) -> pa.Table:
    """Sum gains and depths by document and tip, into replies to the messages at `message_indices`."""
    active = np.flatnonzero(depths)
    doc_indices = _delta_decode(messages["place_gaps"])[active]
    shape = (len(messages), doc_indices.max(initial=0) + 1, tips.max(initial=0) + 1)
    group_keys, group_ids = _unique_with_inverse(
        np.ravel_multi_index(
            (message_indices[active], doc_indices, tips[active]), shape
        )
    )
    message_indices, doc_indices, tips = np.unravel_index(group_keys, shape)
    offsets = find_run_offsets(message_indices)
    return pa.table(
        {
            **{
                name: messages[name].take(message_indices[offsets[:-1]])
                for name in ("block", "wave", "shard")
            },
            "place_gaps": _delta_encode(doc_indices, offsets),
            "tips": pack_rows(tips, offsets),
            # Reinterpret the float64 gains as uint64 so they can be packed.
            "gains": pack_rows(
                np.bincount(group_ids, gains[active]).view(np.uint64), offsets
            ),
            "depths": pack_rows(
                np.bincount(group_ids, depths[active]).astype(np.int64), offsets
            ),
        }
    )


def _apply_branches(messages: pa.Table, tree: Tree) -> pa.Table:
    """Grow, prune and apply a shard's branches. Gains stay grouped by tip because the trunk is pruned later."""
    shard = Shard(messages, tree)
    surplus = shard.cross_trunk()
    levels = list(shard.grow())
    # A context qualifies if it exceeds the divergence threshold, alone or together with its descendants.
    for parent_surplus, level in reversed(
        list(zip([surplus, *(level.surplus for level in levels)], levels))
    ):
        parent_surplus += np.bincount(
            level.parents, np.maximum(level.surplus, 0), len(parent_surplus)
        )

    gains = np.zeros(len(shard.tips))
    depths = np.zeros(len(shard.tips), np.int32)
    retained = np.ones(tree.trunk.size, bool)
    for level in levels:
        # A qualifying context is retained only if all its ancestors are.
        retained = retained[level.parents] & (level.surplus > 0)
        active = np.flatnonzero(retained[level.contexts])
        gains[level.tokens[active]] += level.gains[active]
        depths[level.tokens[active]] += 1

    message_indices = sizes_to_row_indices(np.diff(shard.borders))
    tips = shard.tips
    del shard, levels
    replies = _sum_gains(messages, message_indices, tips, gains, depths)
    contexts = np.flatnonzero(surplus)
    return _append_totals_row(
        replies, messages, context=contexts, surplus=surplus[contexts]
    )


def _prune_trunk(tree: Tree, surplus: np.ndarray) -> np.ndarray:
    """Return a mask of retained trunk contexts, given their divergences plus the surplus of their branches."""
    trunk, settings = tree.trunk, tree.settings
    surplus = np.where(
        tree.occurrences >= settings.least_count,
        surplus - settings.least_divergence,
        -np.inf,
    )
    levels = [
        np.flatnonzero(trunk.depths == depth)
        for depth in range(1, settings.max_depth + 1)
    ]
    for level in reversed(levels):
        np.add.at(surplus, trunk.parents[level], np.maximum(surplus[level], 0))
    retained = trunk.depths == 0
    for level in levels:
        retained[level] = retained[trunk.parents[level]] & (surplus[level] > 0)
    return retained


def _merge_partition_replies(
    retained: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(find_run_offsets(batch["block"].to_numpy())):
            replies = pa.table(batch[start:end])
            gains = _unpack_values(replies["gains"]).view(np.float64)
            depths = _unpack_values(replies["depths"])
            depths *= retained[_unpack_values(replies["tips"])]
            zeros = np.zeros_like(depths)
            yield from _sum_gains(replies, zeros, zeros, gains, depths).to_batches()


def _merge_replies(replies: DataFrame, retained: np.ndarray) -> DataFrame:
    """Sum replies by block within each partition, dropping branches of pruned tips. Sums use the root as their tip."""
    return replies.sortWithinPartitions("block", "shard").mapInArrow(
        partial(_merge_partition_replies, retained), GAIN_SCHEMA
    )


def _run_pass(blocks: DataFrame, tree: Tree, wave: int) -> tuple[DataFrame, np.ndarray]:
    """Run one pass. Return its branch gains per document and its surplus per trunk context."""
    tokens = _map_blocks(blocks, _route_pass_tokens, TOKEN_SCHEMA, tree, wave)
    replies = _map_shards(
        tokens,
        tree.shards[wave],
        lambda rows: _apply_branches(rows, tree),
        BRANCH_SCHEMA,
    )
    with short_lived_shuffles(blocks.sparkSession), scratch_table(replies) as replies:
        (surplus,) = _sum_shard_totals(replies, tree.trunk.size, "surplus")
        retained = _prune_trunk(tree, surplus)
        replies = replies.filter(F.col("block") >= 0).drop("context", "surplus")
        n_partitions = math.ceil(tree.shards[wave] / SHARDS_PER_MERGE)
        gains = _merge_replies(
            _spread(
                _merge_replies(replies.coalesce(n_partitions), retained),
                n_partitions,
                "block",
            ),
            retained,
        )
        return materialize_with_partitioning(gains), surplus


def _train_tree(
    blocks: DataFrame, tree: Tree, total_tokens: int, n_partitions: int
) -> tuple[DataFrame, Tree]:
    """Grow and prune the tree. Replies are co-partitioned with the blocks, so the joins need no further shuffle."""
    tree = _plan_partitions(blocks, tree, total_tokens)
    replies = _count(
        _map_blocks(blocks, _build_trunk_requests, REQUEST_SCHEMA, tree),
        sum(tree.shards),
        n_partitions,
    )
    occurrences, followers = _sum_shard_totals(
        replies, tree.trunk.size, "occurrences", "followers"
    )
    blocks, tree = _join_replies(blocks, "trunk_keys", replies), tree._replace(
        occurrences=occurrences, followers=followers
    )

    gains, surpluses = zip(
        *(_run_pass(blocks, tree, wave) for wave in range(len(tree.shards)))
    )
    gains = _group_replies_by_block(
        union_all(gains), n_partitions, ["place_gaps", "gains", "depths"]
    )
    return _join_replies(blocks, "branches", gains), tree._replace(
        retained=_prune_trunk(tree, sum(surpluses))
    )


def _score_block(row: pa.StructScalar, tree: Tree) -> Iterator[pa.RecordBatch]:
    block = Block(row, tree)
    offsets = sizes_to_offsets(block.n_tokens)
    unigram_probs = tree.root_chances(block.word_counts)
    n_known = row_sums((block.word_counts > 0)[block.words], offsets)
    base_columns = {
        "n_known": n_known,
        "base_score": row_sums(np.log10(unigram_probs)[block.words], offsets, float),
    }
    scores = base_columns["base_score"].copy()
    depths = np.zeros(len(block.n_tokens), np.int64)
    for wave in range(len(tree.shards)):
        tokens = block.tokens_of(wave)
        (steps, keys), probs = block.walk(tokens), unigram_probs[block.words[tokens]]
        (counts,) = block.answered("trunk_keys", wave, len(keys), "counts")
        for step in steps:
            active = np.flatnonzero(tree.retained[step.contexts])
            indices = step.places[active]
            contexts = step.contexts[active]
            key_counts = counts[step.keys[active]]
            parent_probs = probs[indices]
            doc_offsets = np.searchsorted(tokens[indices], offsets)
            probs[indices] = child_probs = tree.chances(
                parent_probs,
                key_counts,
                tree.occurrences[contexts],
                tree.followers[contexts],
            )
            scores += row_sums(np.log10(child_probs / parent_probs), doc_offsets, float)
            depths += np.diff(doc_offsets)
        gains, branch_depths = block.answered(
            "branches", wave, len(scores), "gains", "depths"
        )
        scores += gains.view(np.float64)
        depths += branch_depths
    model_columns = {"score": scores, "mean_depth": depths / block.n_tokens}
    yield pa.record_batch(
        {
            "doc_id": row["doc_ids"].values,
            "n_tokens": block.n_tokens,
            **base_columns,
            **model_columns,
        }
    )


def score_documents(
    documents: DataFrame, is_training: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train a tree on the rows where `is_training` is true, and score the full `text` of every row.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended. Words are
    identified by 64-bit hashes. Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, the log10 probability of the text under the unigram model (`base_score`) and under the
    tree (`score`), and the `mean_depth` of the contexts used.

    A null or empty text yields only the end token, and a long text enlarges its block. Rows with a null or
    duplicate `doc_id` are included. Without training rows all scores are 0, and empty input gives empty
    output. Other columns are only used to evaluate `is_training`.
    """
    rows = select_id_and_text(
        documents, F.coalesce(is_training, F.lit(False)).alias("trains")
    )
    blocks = rows.mapInArrow(partial(_make_blocks, settings.block_tokens), BLOCK_SCHEMA)
    with scratch_table(
        blocks.withColumn("block", F.monotonically_increasing_id())
    ) as blocks:
        token_counts = dict(
            blocks.select(F.inline(F.arrays_zip("trains", "n_tokens")))
            .groupBy("trains")
            .sum()
            .collect()
        )
        total_tokens = sum(token_counts.values())
        train_tokens = token_counts.get(True, 0)
        word_shards = _num_shards(
            blocks, blocks.agg(F.sum("n_words")).first()[0] or 0, settings
        )
        n_partitions = _num_shards(blocks, total_tokens, settings)
        replies = _count(
            _map_blocks(blocks, _build_root_requests, REQUEST_SCHEMA, word_shards),
            word_shards,
            n_partitions,
        )
        blocks = materialize_with_partitioning(
            _spread(
                blocks.drop("vocabulary"), n_partitions, "block"
            ).sortWithinPartitions("block")
        )

    (known_words,) = _sum_shard_totals(replies, 1, "followers")
    blocks = _join_replies(blocks, "root_keys", replies)
    tree = Tree(settings, train_tokens, int(known_words[0]))
    if settings.max_depth:
        blocks, tree = _train_tree(blocks, tree, total_tokens, n_partitions)
    scores = materialize(_map_blocks(blocks, _score_block, SCORE_SCHEMA, tree))
    train_tokens_col = F.lit(train_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        train_tokens_col,
        "base_score",
        "score",
        "mean_depth",
    )
