"""Test minimum bin slack packing against brute-force search, and packed sequences against source documents."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    prose,
    get_tokenizer_path,
    sort_rows,
)
from tests.support import make_df, sample
from wakeline.llm.encoding import Encoder
from wakeline.llm.packing import (
    assemble_sequences,
    chunk_documents,
    find_best_fill,
    pack_chunks,
    plan_sequences,
)
from wakeline.llm.queries import packed_pieces, plan_packing

TOKENIZER_FILE = "word_bpe_49k.json"


def expected_chunks(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(TOKENIZER_FILE, [text for _, text in rows], 0)
    ):
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, ids[start : start + capacity]


def test_find_best_fill_minimizes_slack():
    rng = random.Random(0)
    for _ in range(200):
        length_counts = {
            length: rng.randint(0, 5)
            for length in sorted(rng.sample(range(1, 40), 4), reverse=True)
        }
        capacity = rng.randint(0, 90)
        totals = (
            np.dot(list(length_counts), counts)
            for counts in product(
                *(range(count + 1) for count in length_counts.values())
            )
        )
        selected = find_best_fill(length_counts, capacity)
        assert selected <= Counter(length_counts)
        assert sum(selected.elements()) == max(
            total for total in totals if total <= capacity
        )


def test_outperforms_best_fit_decreasing():
    # Best-fit decreasing pairs the 5 with a 4 and therefore needs three sequences.
    assert list(plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


def test_plan_size_is_bounded_for_billions_of_chunks():
    rng = random.Random(1)
    length_counts = {
        length: rng.randrange(10**9) // length + 1 for length in range(1, 257)
    }
    plan = list(plan_sequences(length_counts, 256))
    packed_counts = Counter()
    for pattern, num_sequences in plan:
        packed_counts.update(
            {length: count * num_sequences for length, count in pattern.items()}
        )
    assert packed_counts == length_counts
    assert len(plan) < 256 * 8


def test_sequences_contain_exactly_the_input_chunks(spark, many_tasks):
    rows = (
        EDGE_CASE_ROWS
        + [(doc_id, prose(doc_id, doc_id)) for doc_id in range(80)]
        + [(99, "a " * 63), (98, "a " * 64)]
    )
    chunks_df = chunk_documents(
        documents(spark, rows), Encoder(get_tokenizer_path(TOKENIZER_FILE), 0), 64
    )
    packed_df = pack_chunks(chunks_df, 64)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected_chunks(rows, 64))
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(len(ids) for *_, ids in actual)


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    chunks_df = documents(spark, [(4,), (4,), (4,)], "length int")
    packed_df = pack_chunks(chunks_df, 8)
    assert set(packed_df.columns) == {*chunks_df.columns, "sequence_id"}
    assert sort_rows(packed_df.select("sequence_id", "offset", "rank").collect()) == [
        (0, 0, "extra"),
        (0, 4, "extra"),
        (1, 0, "extra"),
    ]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(make_df(spark, "length int", [(0,), (None,), (9,), (8,)]), 8)


def test_empty_table(spark):
    assert plan_packing(documents(spark, [])).collect() == []


def test_query_packs_within_one_sequence_of_lower_bound(spark, tiny_dir):
    table = sample(tiny_dir, "documents")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = [
        (*chunk_key, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *chunk_key, ids in expected_chunks(rows, 2048)
    ]
    actual = packed_pieces(spark, tiny_dir).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    assert (
        len({row.sequence_id for row in actual})
        <= math.ceil(sum(row.length for row in actual) / 2048) + 1
    )
