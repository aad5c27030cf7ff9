"""Test word splitting, array packing and the fragment-based encoder."""

import json
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, reference_token_ids, get_tokenizer_path
from wakeline.llm import encoding
from wakeline.llm.arrays import pack, pack_rows, slice_by_size, unpack, unpack_rows
from wakeline.llm.words import shingles, split_words

fast_settings = settings(deadline=None, database=None, max_examples=60)


@fast_settings
@given(st.lists(st.text("ab \n\t\x00é ", max_size=60), min_size=1, max_size=6))
def test_hashes_map_one_to_one_to_words(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    words = split_words(pa.array(["cut off", *texts])[1:])
    all_words = [word for doc_words in expected for word in doc_words]
    assert np.diff(words.borders).tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


def test_long_words_are_hashed_without_truncation():
    stem = "a" * 1000
    assert (
        len(set(split_words(pa.array([f"{stem}b {stem}c {stem} b{stem}"])).hashes)) == 4
    )


def test_shingles_do_not_cross_document_boundaries():
    hashes, offsets = shingles(
        split_words(pa.array(["a b c d", "", "c d", "b c d"])), 3
    )
    assert offsets.tolist() == [0, 2, 2, 3, 4]
    assert hashes[1] == hashes[3] != hashes[2]


@fast_settings
@given(st.lists(st.integers(0, 2**64 - 1), max_size=30))
def test_packing_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64)), np.uint64).tolist() == values


def test_row_packing_round_trips_empty_short_and_long_rows():
    values = np.random.default_rng(0).zipf(1.2, 200_000)
    offsets = np.array([0, 0, 5, 3000, 200_000])
    assert [part.tolist() for part in unpack_rows(pack_rows(values, offsets))] == [
        values.tolist(),
        offsets.tolist(),
    ]


def test_oversized_row_gets_its_own_slice():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding_as_cache_fills(name, monkeypatch):
    monkeypatch.setattr(encoding, "MEMORY_BYTES", 20_000)
    whitespace = "    \n\n\t\r\x1c\x85  ᠎    　﻿"
    symbols = [
        *whitespace,
        *"..,,'!aZ7éßΣİ×÷中😀́",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    rng = random.Random(1)
    encoder = encoding.Encoder(get_tokenizer_path(name), end_id=7)
    assert encoder.cuts_texts
    batches = [
        ["".join(rng.choices(symbols, k=rng.randint(0, 25))) for _ in range(700)]
        for _ in range(4)
    ]
    for texts in [
        [""],
        *batches,
        [text or "" for _, text in EDGE_CASE_ROWS],
        batches[0],
    ]:
        assert encode_texts(encoder, texts) == reference_token_ids(name, texts, 7)


def test_other_tokenizers_encode_full_texts_without_truncation(tmp_path):
    with open(get_tokenizer_path("byte_bpe_50k.json")) as file:
        config = json.load(file)
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = Tokenizer.from_str(json.dumps(config)).encode("one, two.\nthree").ids
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    encoder = encoding.Encoder(tmp_path / "prefixed.json", end_id=0)
    assert not encoder.cuts_texts
    assert encode_texts(encoder, ["one, two.\nthree", ""]) == [[*expected, 0], [0]]
