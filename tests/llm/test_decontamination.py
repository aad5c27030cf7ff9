"""Test block-max WAND against brute-force BM25, and leak detection on synthetic benchmark items."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, mutate_text, prose
from tests.support import make_df, sample
from wakeline.llm import decontamination, retrieval
from wakeline.llm.queries import benchmark_overlaps

ITEM_SCHEMA = "item_id bigint, question string, answer string"


def reference_bm25_scores(entries, queries):
    doc_freq = Counter(word for entry in entries for word in set(entry))
    avg_length = np.mean([*map(len, entries)])
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        weights = {
            word: math.log(
                1 + (len(entries) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            * tf
            / (tf + length_norm)
            for word, tf in Counter(entry).items()
        }
        for query_id, words in enumerate(queries):
            yield (query_id, entry_id), sum(
                weights.get(word, 0) for word in set(words)
            ) / sum(weights.values())


@pytest.mark.parametrize("threshold", [0.11, 0.43, 0.87])
def test_wand_retrieves_all_entries_meeting_threshold(threshold, monkeypatch):
    monkeypatch.setattr(retrieval, "CURSORS_AT_A_TIME", 2000)
    rng = np.random.default_rng(0)
    entries = [(rng.zipf(1.3, rng.integers(1, 20)) % 90).tolist() for _ in range(101)]
    queries = [(rng.zipf(1.2, rng.integers(1, 60)) % 120).tolist() for _ in range(150)]
    index = retrieval.Bm25Index(np.concatenate(entries), np.array([*map(len, entries)]))
    query_ids = np.repeat(np.arange(150), [*map(len, queries)])
    term_ids = index.terms_of(np.concatenate(queries))

    actual = list(
        index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    )
    expected = {
        pair: score
        for pair, score in reference_bm25_scores(entries, queries)
        if score >= threshold
    }
    assert len(actual) == len(expected) > 0
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in actual
    } == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("part_bytes", [1 << 20, 3000])
def test_detects_leaks_at_any_offset_and_keeps_clean_documents(spark, part_bytes):
    items = [
        (item_id, prose(f"q{item_id}", 30), prose(f"a{item_id}", 16))
        for item_id in range(20)
    ]
    items += [
        (20, prose("long", 400), "Yes"),
        (21, "the sky is blue today", None),
        (22, "on an", ""),
        (23, None, None),
    ]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    rows = [
        (offset, f"{prose(offset, offset)} {item_texts[0]} {prose(-offset, 9)}")
        for offset in range(140)
    ]
    leaks = {
        200: "“" + item_texts[1].upper().replace(" ", "”, — “"),
        201: f"{prose(0, 50)} {items[2][1]} {prose(1, 50)}",
        202: f"{prose(0, 50)} {items[3][2]}",
        203: f"{prose(5, 30_000)} {mutate_text(item_texts[4], 0, 2)}",
        204: f"{item_texts[20]} {item_texts[21]}",
    }
    clean_rows = [
        (300, " ".join(sorted(item_texts[5].split()))),
        (301, " ".join(item_texts[6].split()[:8])),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, [*rows, *leaks.items(), *clean_rows])
    benchmark_df = documents(spark, [*items, items[0]], ITEM_SCHEMA)
    settings = decontamination.LeakSettings(part_bytes=part_bytes)

    results = decontamination.flag_contaminated(
        docs_df, benchmark_df, settings
    ).collect()
    contaminated = {row.doc_id: row for row in results if row.contaminated}
    expected = {
        **dict.fromkeys(range(140), [0]),
        200: [1],
        201: [2],
        202: [3],
        203: [4],
        204: [20, 21],
    }
    assert len(results) == docs_df.count()
    assert {doc_id: row.item_ids for doc_id, row in contaminated.items()} == expected
    assert [contaminated[doc_id][3:] for doc_id in (200, 201, 202)] == [
        (1, 1),
        (1, 0),
        (0, 1),
    ]
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df, settings)
    assert (clean_df.columns, clean_df.count()) == (docs_df.columns, len(clean_rows))


def find_leaked_pairs(spark, texts, items):
    overlaps_df = decontamination.find_overlaps(
        documents(spark, list(enumerate(texts))), make_df(spark, ITEM_SCHEMA, items)
    )
    return {(row.doc_id, row.item_id) for row in overlaps_df.collect() if row.is_leak}


def test_retrieval_matches_brute_force_verification(spark):
    lengths = [(47, 16), (26, 26), (33, 1), (9, 4), (4, 3), (4, 1), (12, 12)]
    items = [
        (i, prose(f"q{i}", question_len), prose(f"a{i}", answer_len))
        for i, (question_len, answer_len) in enumerate(lengths)
    ]
    items.append((len(items), "row your boat " * 6, None))
    texts = []
    for _, question, answer in items:
        words = f"{question} {answer or ''}".split()
        excerpts = [
            words[start : start + size]
            for size in (4, 5, 12, 15, 25, 30)
            for start in range(len(words))
        ]
        texts += [
            f"{prose(seed, seed % 70)} {' '.join(excerpt)} {prose(-seed, 9)}"
            for seed, excerpt in enumerate(excerpts)
        ]
        filler = f" {prose('gap', 120)} "
        texts.append(
            filler.join(
                " ".join(words[start : start + 5]) for start in range(0, len(words), 5)
            )
        )
        texts.append(filler.join([answer or "", question]))

    items_table = pa.table([*zip(*items)], ["item_id", "question", "answer"])
    index, expected = (
        decontamination.ItemIndex(items_table, decontamination.LeakSettings()),
        set(),
    )
    for doc_id, text in enumerate(texts):
        words, cache = decontamination.normalize_words(pa.array([text])).hashes, {}
        expected |= {
            (doc_id, item_id)
            for item_id in range(len(items))
            if index.verify(item_id, words, cache)[-1]
        }
    assert {item_id for _, item_id in expected} == set(range(len(items)))
    assert find_leaked_pairs(spark, texts, items) == expected


def test_detects_13_gram_overlap_at_every_offset_of_long_item(spark):
    words = prose("long", 240).split()
    texts = [
        " ".join(words[start : start + size])
        for start in range(len(words) - 12)
        for size in (13, 12)
    ]
    items = [(7, " ".join(words[:200]), " ".join(words[200:]))]
    assert find_leaked_pairs(spark, texts, items) == {
        (doc_id, 7) for doc_id in range(0, len(texts), 2)
    }


def test_scores_are_independent_of_shard_count(spark):
    items = [
        (item_id, prose(f"q{item_id}", 18 + item_id), prose(f"a{item_id}", 16))
        for item_id in range(20)
    ]
    docs_df = documents(
        spark,
        [
            (item_id, mutate_text(question, item_id, 6))
            for item_id, question, _ in items
        ],
    )

    def compute_scores(part_bytes):
        settings = decontamination.LeakSettings(part_bytes=part_bytes)
        overlaps = decontamination.find_overlaps(
            docs_df, make_df(spark, ITEM_SCHEMA, items), settings
        ).collect()
        return {(row.doc_id, row.item_id): row.bm25_share for row in overlaps}

    single_shard_scores = compute_scores(1 << 20)
    assert any(score and score < 0.9 for score in single_shard_scores.values())
    assert compute_scores(2000) == single_shard_scores


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = ["Why? Because.", "One. Two.\nThree 3.5 four. ", "Only this.", None]
    split_df = decontamination.split_items(
        make_df(spark, "item_id bigint, text string", list(enumerate(texts)))
    )
    expected = [
        ("Why? ", "Because."),
        ("One. Two.\n", "Three 3.5 four. "),
        ("Only this.", ""),
        ("", ""),
    ]
    assert [row[1:] for row in sorted(split_df.collect())] == expected


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, prose(1, 20))])
    items_df = make_df(spark, ITEM_SCHEMA, [(1, prose(1, 20), None)])
    assert decontamination.flag_contaminated(docs_df, items_df.limit(0)).collect() == [
        (1, False, [], 0.0, 0.0)
    ]
    assert decontamination.flag_contaminated(docs_df.limit(0), items_df).collect() == []


def test_query_flags_verbatim_leaks_in_sample_data(spark, small_dir):
    items = sample(small_dir, "benchmark")["text"].to_pylist()
    docs = sample(small_dir, "documents").to_pylist()
    verbatim_ids = {
        row["doc_id"] for row in docs if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_overlaps(spark, small_dir).filter("contaminated").collect()
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids - verbatim_ids) <= 2
