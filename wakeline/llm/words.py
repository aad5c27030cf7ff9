"""Tokenize batches of texts into words and word n-grams, represented as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.arrays import sizes_to_offsets, mix64, concat_ranges, row_sums

# Lookup tables that flag which bytes are part of a word. All non-ASCII bytes count as word bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# 2^64 divided by the golden ratio: an odd multiplier with evenly spread bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Hashed words for a batch of texts. The words of text `i` are at `borders[i]:borders[i + 1]`."""

    hashes: np.ndarray
    borders: np.ndarray
    byte_lengths: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit them."""
    large_texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = large_texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_texts.offset : large_texts.offset + len(large_texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def append_terminator(texts: pa.Array, terminator: str) -> pa.Array:
    """Append `terminator` to each text."""
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(terminator, texts.type)
    )


def translate(content: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(content.tobytes().translate(table), np.uint8)


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each byte span in 8-byte chunks."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(uint64_view[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        uint64_view[starts[span_idx] + offsets]
        & PREFIX_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(tail_chunks + offsets.view(np.uint64) * GOLDEN_RATIO_64),
        sizes_to_offsets(tail_counts),
        np.uint64,
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Tokenize non-null texts into maximal runs of word bytes. `word_bytes` must exclude the newline byte."""
    content, text_offsets = text_bytes(append_terminator(texts, "\n"))
    boundaries = np.flatnonzero(
        np.diff(translate(content, word_bytes).view(bool), prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    return Words(
        hash_spans(content, starts, lengths),
        np.searchsorted(starts, text_offsets),
        lengths,
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash per sliding window of `size` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, size):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of each text, including duplicates, and the per-text offsets.

    A text with fewer than `size` words yields one shingle, and a text with no words yields none.
    """
    word_counts = np.diff(words.borders)
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
    ngram_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    return hash_ngrams(padded, size)[
        concat_ranges(padded_offsets[:-1], ngram_counts)
    ], sizes_to_offsets(ngram_counts)
