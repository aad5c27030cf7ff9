"""Test the boosted models on known target functions, and quality scoring accuracy on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import make_df, sample
from wakeline.llm.boosting import AdditiveModel, BoostedTrees
from wakeline.llm.quality import score_quality, text_statistics
from wakeline.llm.queries import quality_scores

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_feature_interaction_is_detected_and_required_for_accuracy():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def accuracy(model):
        return np.mean((model.log_odds(features[3000:]) > 0) == labels[3000:])

    interaction_model = AdditiveModel(features[:3000], labels[:3000], pairs=1)
    assert (1, 3) in interaction_model.tables
    assert accuracy(interaction_model) > 0.93
    assert accuracy(AdditiveModel(features[:3000], labels[:3000], pairs=0)) < 0.6
    assert accuracy(BoostedTrees(features[:3000], labels[:3000], trees=20)) > 0.93


def test_text_statistics_match_hand_computed_values():
    stats = text_statistics(pa.array(["go", "go go go!\nUp 12\nUp 12", "", "12"]))
    assert {values[2] for values in stats.values()} == {0}
    assert stats["stuttered_words"].tolist() == [0, 1 / 7, 0, 0]
    expected = {
        "upper_share": 2 / 21,
        "repeated_words": 3 / 7,
        "repeated_lines": 1 / 3,
        "words_per_line": 7 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)


def test_edge_case_rows_and_labels(spark):
    rows = [
        (doc_id, prose(doc_id, 50) if doc_id % 2 else f"BUY{doc_id} " * 50)
        for doc_id in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (5, 7),
        (5000, 0),
    ]
    trailing_spam_row = (99, prose(1, 50) + " BUY1" * 5000)
    scored_rows = score_quality(
        documents(spark, [*rows, *EDGE_CASE_ROWS, trailing_spam_row]),
        make_df(spark, LABEL_SCHEMA, labels),
    ).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) + len(EDGE_CASE_ROWS) + 1
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[901] == scores[902]
    assert [round(scores[doc_id]) for doc_id in range(60, 80)] == [0, 1] * 10
    assert scores[99] < 0.3


def test_empty_labels_or_documents(spark):
    assert score_quality(
        documents(spark, [(1, "a")]), make_df(spark, LABEL_SCHEMA, [])
    ).collect() == [(1, 0.5)]
    assert (
        score_quality(
            documents(spark, []), make_df(spark, LABEL_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )


def test_held_out_accuracy(spark, small_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in sample(small_dir, "labels").to_pylist()
    }
    rows = [
        row
        for row in quality_scores(spark, small_dir).filter("held_out").collect()
        if row.doc_id in labels
    ]
    assert (
        sum(row.predicted == labels[row.doc_id] for row in rows) >= 0.97 * len(rows) > 0
    )
