"""Test the distributed suffix tree against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import get_executed_plan
from wakeline import session
from wakeline.llm import suffix_tree
from wakeline.llm.queries import suffix_tree_scores
from wakeline.llm.suffix_tree import TreeSettings, score_documents


def iter_token_contexts(text, max_depth):
    """Yield each token with its preceding contexts, shortest first."""
    tokens = (*(text or "").encode().lower().split(), None)
    for index, token in enumerate(tokens):
        yield token, [
            tokens[index - size : index] for size in range(min(max_depth, index) + 1)
        ]


def reference_scores(rows, settings):
    train_events = [
        event
        for _, text, is_train in rows
        if is_train
        for event in iter_token_contexts(text, settings.max_depth)
    ]
    token_counts = defaultdict(Counter)
    for token, contexts in train_events:
        for context in contexts:
            token_counts[context][token] += 1
    totals = Counter(
        {context: counts.total() for context, counts in token_counts.items()}
    )

    def iter_probabilities(token, contexts, leave_out):
        prob = (token_counts[()][token] - leave_out + 1) / (
            len(train_events) - leave_out + len(token_counts[()]) + 1
        )
        yield (), prob
        for context in (
            context
            for context in contexts[1:]
            if totals[context] >= settings.least_count
        ):
            count = token_counts[context][token] - leave_out
            backoff_weight = settings.strength + settings.discount * (
                len(token_counts[context]) - (leave_out and not count)
            )
            prob = max(count - settings.discount, 0) + backoff_weight * prob
            prob /= settings.strength + totals[context] - leave_out
            yield context, prob

    net_gain = defaultdict(lambda: -settings.least_divergence)
    for event in train_events:
        steps = list(iter_probabilities(*event, leave_out=1))
        for (_, parent_prob), (context, prob) in zip(steps, steps[1:]):
            net_gain[context] += math.log(prob / parent_prob)
    for context in sorted(net_gain, key=len, reverse=True):
        net_gain[context[1:]] += max(net_gain[context], 0)

    def is_retained(context):
        return all(net_gain[context[start:]] > 0 for start in range(len(context)))

    for doc_id, text, _ in rows:
        doc_events = list(iter_token_contexts(text, settings.max_depth))
        paths = [
            [
                prob
                for context, prob in iter_probabilities(*event, leave_out=0)
                if is_retained(context)
            ]
            for event in doc_events
        ]
        in_vocab_count = sum(token in token_counts[()] for token, _ in doc_events)
        base_score, score = (
            sum(math.log10(path[index]) for path in paths) for index in (0, -1)
        )
        yield doc_id, len(doc_events), in_vocab_count, len(
            train_events
        ), base_score, score, sum(len(path) - 1 for path in paths) / len(doc_events)


@pytest.mark.parametrize("least_count", [4, 7])
def test_matches_reference_across_many_blocks_and_shards(
    spark, many_tasks, least_count
):
    rng = random.Random(0)
    phrases = ["The ship sails north", "a ship SAILS south", "the Crew sleeps", "É é"]
    texts = [
        " ".join(rng.choice([*phrases, prose(rng.random(), 3)]) for _ in range(25))
        for _ in range(90)
    ]
    rows = [(doc_id, text, doc_id % 5 > 0) for doc_id, text in enumerate(texts)]
    rows += [
        (doc_id, text, {906: False, 907: None}.get(doc_id, True))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    settings = TreeSettings(max_depth=3, least_count=least_count, block_tokens=5000)
    docs_df = documents(spark, rows, "doc_id bigint, text string, learn boolean")

    actual = sorted(
        score_documents(docs_df, F.col("learn"), settings).collect(),
        key=lambda row: repr(row[:2]),
    )
    expected = sorted(reference_scores(rows, settings), key=lambda row: repr(row[:2]))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]
    assert 1 < max(row.mean_depth for row in actual) < 3


def test_retains_rare_context_in_large_corpus(spark):
    rows = [(doc_id, "calm " * 7000, True) for doc_id in range(80)]
    rows += [
        (doc_id, "hoist the storm jib", doc_id < 105) for doc_id in range(100, 106)
    ]
    docs_df = documents(spark, rows, "doc_id bigint, text string, learn boolean")

    actual = sorted(score_documents(docs_df, F.col("learn")).collect())
    assert actual[-1].mean_depth > 0
    assert [tuple(row) for row in actual] == [
        pytest.approx(row, rel=1e-9) for row in reference_scores(rows, TreeSettings())
    ]


def test_scoring_plan_has_no_cache_hash_join_shuffle_or_sort(spark, monkeypatch):
    plans, materialize = [], suffix_tree.materialize

    def capture_plan(df):
        if "score" in df.columns:
            plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(suffix_tree, "materialize", capture_plan)
    docs_df = documents(
        spark, [(doc_id, "the ship sails north") for doc_id in range(9)]
    )
    assert score_documents(docs_df, F.lit(True), TreeSettings(max_depth=1)).count() == 9
    (plan,) = plans
    assert [
        operator
        for operator in ("InMemory", "HashJoin", "Exchange", "Sort [")
        if operator in plan
    ] == []
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize("max_depth", [0, 4])
def test_matches_reference_when_skewed_long_contexts_exceed_one_shard(spark, max_depth):
    rng = random.Random(1)
    phrases = ["the ship sails north by east", "a ship sails south", "the crew sleeps"]
    texts = [
        " ".join(rng.choice([*phrases, prose(rng.random(), 2)]) for _ in range(30))
        for _ in range(60)
    ]
    texts += [" ".join(rng.choices(["port", "starboard"], k=200)) for _ in range(20)]
    rows = [(doc_id, text, doc_id % 5 > 0) for doc_id, text in enumerate(texts)]
    rows += [(100, "calm " * 1500, True), (101, "crew ship " * 700, False)]
    settings = TreeSettings(max_depth=max_depth, block_tokens=1500)
    docs_df = documents(spark, rows, "doc_id bigint, text string, learn boolean")

    actual = sorted(score_documents(docs_df, F.col("learn"), settings).collect())
    assert [tuple(row) for row in actual] == [
        pytest.approx(row, rel=1e-9) for row in reference_scores(rows, settings)
    ]


def list_temp_files(spark):
    """Return the paths of the session's shuffle, checkpoint and temporary table files."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    shuffle_files = {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }
    return shuffle_files | set(
        Path(session.shared_folder(spark).removeprefix("file:")).rglob("part-*")
    )


def test_disk_usage_scales_linearly_with_corpus_when_more_contexts_become_candidates(
    spark, monkeypatch
):
    disk_usage = []
    materialize = suffix_tree.materialize

    def record_disk_usage(df):
        if "score" in df.columns:
            disk_usage.append(
                sum(
                    path.stat().st_size
                    for path in list_temp_files(spark) - existing_files
                )
            )
        return materialize(df)

    monkeypatch.setattr(suffix_tree, "materialize", record_disk_usage)
    # Other sessions may also write to the shared directory, so use only this session's checkpoint directory.
    session.shared_folder(spark)
    monkeypatch.setattr(
        session, "shared_folder", lambda _: spark.sparkContext.getCheckpointDir()
    )
    text_col = F.explode(F.lit([prose(seed, 2000) for seed in range(40)])).alias("text")
    # Few contexts reach `least_count` in two copies of the texts, and all do in four.
    for copies in (2, 4):
        existing_files = list_temp_files(spark)
        docs_df = spark.range(copies, numPartitions=copies).select(
            F.col("id").alias("doc_id"), text_col
        )
        assert score_documents(docs_df, F.lit(True)).count() == 40 * copies
    assert 0 < disk_usage[1] < 2.1 * disk_usage[0]


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert sorted(map(tuple, untrained_df.collect())) == [
        (1, 3, 0, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0, 0),
    ]
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []


def test_outperforms_unigram_baseline_on_held_out_documents(spark, tiny_dir):
    rows = suffix_tree_scores(spark, tiny_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
