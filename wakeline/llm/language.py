"""Language identification by cross-parsing (Ziv and Merhav 1993).

Each text is greedily split into the longest phrases that occur in a language's sample, using a suffix
automaton of the sample with one transition per byte. A phrase costs the bits of a pointer into the sample,
which normalizes for sample size. The language with the lowest total cost is predicted.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import sizes_to_offsets, row_sums
from wakeline.llm.tasks import (
    map_text_batches,
    select_id_and_text,
    share,
    split_batches,
    sanitize_text,
    with_positional_names,
)
from wakeline.llm.words import append_terminator, text_bytes, translate
from wakeline.operators.selection import top_per_key

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 256
MAX_MODEL_BYTES = 128 << 20
# Each language is sampled from this many equal strata, so that no single task processes all its rows.
SAMPLE_STRATA = 32

# Parsing is vectorized across all windows in a chunk, so phrases cannot span window boundaries.
WINDOW_BYTES = 512
PARSING_CHUNK_BYTES = 2 << 20
# Phrases are strongly correlated, so it takes this many saved bits to double a language's odds.
BITS_PER_DOUBLING = 8

SPACE = ord(" ")
LETTERS_AND_SPACE = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else SPACE for byte in range(256)
)
PADDING, UNSEEN = 0, 1


def normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words separated and surrounded by single spaces; return bytes and offsets."""
    content, offsets = text_bytes(
        append_terminator(pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " "), " ")
    )
    content = translate(content, LETTERS_AND_SPACE)
    in_word = content != SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    return content[keep_mask], sizes_to_offsets(row_sums(keep_mask, offsets))


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return per-state transitions of the suffix automaton, which matches any substring of `sample` from state 0."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class PhraseParser:
    """A sample's suffix automaton, stored as a flat transition table indexed by state plus symbol.

    The first rows, one per symbol, represent the start of a new phrase with that symbol. Every missing
    transition leads to one of them, so the phrase count is the number of visits to these rows. The sample
    is truncated to keep the table within roughly `most_bytes`; each sample byte adds at most two rows.
    """

    def __init__(self, sample: bytes, most_bytes: int):
        symbol_by_byte = {
            byte: symbol for symbol, byte in enumerate(sorted(set(sample)), UNSEEN + 1)
        }
        self.alphabet = bytes(
            [PADDING, *(symbol_by_byte.get(byte, UNSEEN) for byte in range(1, 256))]
        )
        self.symbols = n_symbols = UNSEEN + 1 + len(symbol_by_byte)
        sample = sample[: max(most_bytes // (2 * n_symbols * np.int32().nbytes), 1)]
        # A phrase is encoded as either a position in the sample or a literal byte.
        self.bits_per_phrase = np.log2(len(sample) + 256)

        transitions = build_suffix_automaton(sample.translate(self.alphabet))
        edges = [
            (state, symbol, target)
            for state, outgoing in enumerate(transitions)
            for symbol, target in outgoing.items()
        ]
        state, symbol, target = np.array(edges).T
        table = np.tile(
            np.arange(n_symbols, dtype=np.int32), (n_symbols + len(transitions), 1)
        )
        table[n_symbols + state, symbol] = n_symbols + target
        for first_symbol, next_state in transitions[0].items():
            table[first_symbol] = table[n_symbols + next_state]
        table[:, PADDING] = n_symbols
        self.table = table.ravel() * np.int32(n_symbols)

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a padded byte matrix."""
        states = np.zeros(byte_matrix.shape[1], np.int32)
        phrase_counts = np.zeros(byte_matrix.shape[1], np.int16)
        for symbols in translate(byte_matrix, self.alphabet).reshape(byte_matrix.shape):
            states = self.table.take(states + symbols)
            phrase_counts += states < self.symbols**2
        return phrase_counts


class LanguageModel:
    """One phrase parser per language, within a total budget of `most_bytes`. Ties resolve to the first language."""

    def __init__(self, samples: Mapping[str, str], most_bytes: int = MAX_MODEL_BYTES):
        self.languages = list(samples)
        normalized_samples = (
            normalize_to_bytes(pa.array([text]))[0].tobytes()
            for text in samples.values()
        )
        self.parsers = [
            PhraseParser(sample, most_bytes // len(samples))
            for sample in normalized_samples
        ]

    def count_phrases(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of phrase counts with one row per text and one column per language."""
        content, offsets = normalize_to_bytes(texts)
        sizes = np.diff(offsets)
        window_offsets = sizes_to_offsets(-(-sizes // WINDOW_BYTES))
        window_sizes = np.full(window_offsets[-1], WINDOW_BYTES, np.int16)
        window_sizes[window_offsets[1:] - 1] = (sizes - 1) % WINDOW_BYTES + 1
        windows = np.full((len(window_sizes), WINDOW_BYTES), PADDING, np.uint8)
        windows[np.arange(WINDOW_BYTES, dtype=np.int16) < window_sizes[:, None]] = (
            content
        )
        byte_matrix = np.ascontiguousarray(windows.T[: window_sizes.max()])
        return np.column_stack(
            [
                row_sums(parser.count_phrases(byte_matrix), window_offsets)
                for parser in self.parsers
            ]
        )

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's predicted language and its confidence score, normalized over all languages."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        bit_costs = self.count_phrases(texts) * [
            parser.bits_per_phrase for parser in self.parsers
        ]
        scores = 1 / np.exp2(
            (bit_costs.min(axis=1, keepdims=True) - bit_costs) / BITS_PER_DOUBLING
        ).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN)
        predictions = pc.if_else(
            has_letter,
            pa.array(self.languages).take(bit_costs.argmin(axis=1)),
            UNDETERMINED,
        )
        return predictions, np.where(has_letter, scores, 0.0)


def train_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 256,
    sample_chars: int = 50_000,
    model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns of a bounded sample of rows.

    For each language, up to `sample_rows` texts are sampled by hash, each contributing an excerpt at a
    hash-derived offset. Excerpts total `sample_chars` characters, or fewer if the model would exceed
    `model_bytes`. Rows with no language label or no letters are ignored. Raises `ValueError` for more than
    `MAX_LANGUAGES` languages. Prediction ties are broken by highest row count, then by language name.
    """
    rows = select_id_and_text(
        labelled_docs, F.col("lang").cast("string").alias("lang")
    ).filter(F.col("lang") != UNDETERMINED)
    row_counts = dict(
        rows.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not row_counts:
        return LanguageModel({})

    excerpt_lengths = [
        max(sample_chars // min(n_rows, sample_rows), 1)
        for n_rows in row_counts.values()
    ]
    excerpt_length = F.map_from_arrays(F.lit(list(row_counts)), F.lit(excerpt_lengths))[
        F.col("lang")
    ]
    offset = F.pmod(
        "draw", F.greatest(F.length("text") - excerpt_length + 1, F.lit(1))
    ).cast("int")
    hashed = rows.filter(F.col("text").rlike(LETTER_PATTERN)).withColumn(
        "draw", F.xxhash64("text")
    )
    excerpts = hashed.select(
        "lang", "draw", F.substring("text", offset + 1, excerpt_length).alias("excerpt")
    )
    n_strata = min(SAMPLE_STRATA, sample_rows)
    sampled = top_per_key(
        excerpts,
        ["lang", F.pmod("draw", F.lit(n_strata))],
        ["draw"],
        sample_rows // n_strata,
        "place",
    )

    excerpts_by_lang = {lang: [] for lang in row_counts}
    for _, lang, excerpt in sorted(sampled.select("draw", "lang", "excerpt").collect()):
        excerpts_by_lang[lang].append(excerpt)
    samples = {
        lang: " ".join(dict.fromkeys(parts))
        for lang, parts in excerpts_by_lang.items()
        if parts
    }
    return LanguageModel(samples, model_bytes)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (0 to 1) for each row, based only on its full `text`.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has no
    languages. Rows with a null or duplicate `doc_id` are processed normally, empty input produces an
    empty result, and other columns are ignored.
    """
    shared_model = share(documents.sparkSession, model)
    return map_text_batches(
        select_id_and_text(documents),
        lambda texts: shared_model.value.identify(texts),
        "lang_pred string, score double",
        PARSING_CHUNK_BYTES,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, score_threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `text` scores above `score_threshold` for a trained language, preserving all columns."""
    shared_model = share(documents.sparkSession, model)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, PARSING_CHUNK_BYTES):
            _, scores = shared_model.value.identify(chunk["text"])
            yield chunk.filter(scores > score_threshold)

    sanitized = documents.withColumn("text", sanitize_text())
    return with_positional_names(sanitized).mapInArrow(filter_batches, sanitized.schema)
