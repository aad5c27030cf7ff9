"""Encode full texts as token ids using a `tokenizers` vocabulary file.

A few frequent words make up most of a corpus. When the tokenizer is known never to merge across certain
boundaries, texts are split there and each distinct fragment is encoded once per worker and cached. The
resulting ids are identical to those from encoding the full text.
"""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wakeline.llm.arrays import sizes_to_offsets, slice_by_size
from wakeline.llm.words import text_bytes, translate

# Larger chunks have a higher proportion of duplicate fragments.
ENCODING_CHUNK_BYTES = 6 << 20
# Size limits for the per-worker cache of fragments and their ids, and for the text in one tokenizer call.
MEMORY_BYTES = 24 << 20
TOKENIZER_CALL_BYTES = 32 << 10

# The normalizer and pre-tokenizer settings under which `_find_fragment_starts` is safe.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
LOCAL_PRE_TOKENIZERS = (
    {**BYTE_LEVEL, "use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [WORD_SPLIT, {**BYTE_LEVEL, "use_regex": False}],
    },
)
LOCAL_NORMALIZERS = (
    None,
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

IS_FRAGMENT_START = bytes(byte in b" \n.," for byte in range(256))
# The penultimate UTF-8 bytes of all non-ASCII whitespace characters.
IS_UNICODE_SPACE_PENULTIMATE_BYTE = bytes(
    byte in b"\x80\x81\x9a\xa0\xc2" for byte in range(256)
)
IS_ASCII_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))


def _find_fragment_starts(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, spaces or newlines after non-whitespace, and periods or commas after a letter."""
    padded = np.concatenate([np.zeros(2, np.uint8), content])
    positions = np.flatnonzero(translate(content, IS_FRAGMENT_START).view(bool))
    second_last = padded[positions]
    last = padded[1:][positions]
    after_space = (last <= 0x20) | (last >= 0x80) & translate(
        second_last, IS_UNICODE_SPACE_PENULTIMATE_BYTE
    ).view(bool)
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    after_letter = translate(last, IS_ASCII_LETTER).view(bool) | (
        second_last == 0xC3
    ) & (last != 0x97) & (last != 0xB7)
    is_start = np.zeros(len(content) + 1, bool)
    is_start[positions] = np.where(
        content[positions] <= 0x20, ~after_space, after_letter
    )
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _supports_fragment_encoding(config: dict) -> bool:
    normalizer = config["normalizer"]
    return (
        config["pre_tokenizer"] in LOCAL_PRE_TOKENIZERS
        and all(
            step in LOCAL_NORMALIZERS
            for step in (normalizer or {}).get("normalizers", [normalizer])
        )
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Encodes texts without added special tokens, padding or truncation, and appends `end_id` to each.

    The tokenizer file is read at construction time, so executors do not need a copy of it.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.cuts_texts = _supports_fragment_encoding(json.loads(self.definition))
        self._id_type = np.min_scalar_type(
            max(Tokenizer.from_str(self.definition).get_vocab().values())
        )
        self._tokenizer = None
        self._fragments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self._id_type)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and per-text offsets."""
        if self.cuts_texts:
            content, text_offsets = text_bytes(texts)
            starts = _find_fragment_starts(content, text_offsets).astype(np.int32)
            fragments = pa.StringArray.from_buffers(
                len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
            )
            fragments = fragments.dictionary_encode()
            ids = self._recall(fragments.dictionary).take(fragments.indices)
            offsets = ids.offsets.to_numpy()[
                np.searchsorted(starts, text_offsets.astype(np.int32))
            ]
        else:
            ids = self._call_library(texts)
            offsets = ids.offsets.to_numpy()
        # Arrow's allocator would otherwise retain the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        terminated_ids = np.insert(
            ids.values.to_numpy().astype(np.int32), offsets[1:], self.end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Return token ids for distinct fragments from an LRU cache, encoding any cache misses."""
        positions = pc.index_in(self._fragments, fragments)
        is_requested = positions.is_valid()
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(fragments)), hit_indices, assume_unique=True
        )
        ids = pa.concat_arrays(
            [
                self._ids.filter(is_requested),
                self._call_library(fragments.take(miss_indices)),
            ]
        )
        ids = ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

        unused_indices = pc.indices_nonzero(pc.invert(is_requested))
        if self._fragments.nbytes + self._ids.nbytes > MEMORY_BYTES:
            unused_indices = unused_indices[: len(unused_indices) // 2]
        self._fragments = pa.concat_arrays(
            [fragments, self._fragments.take(unused_indices)]
        )
        self._ids = pa.concat_arrays([ids, self._ids.take(unused_indices)])
        return ids

    def _call_library(self, texts: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            # Disable parallelism because Spark allocates one core per task.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.no_padding()
            self._tokenizer.no_truncation()
        ids, sizes = [np.empty(0, self._id_type)], []
        for chunk in slice_by_size(
            pc.binary_length(texts).to_numpy(), TOKENIZER_CALL_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), self._id_type))
            sizes += map(len, id_lists)
        return pa.ListArray.from_arrays(sizes_to_offsets(sizes), np.concatenate(ids))
