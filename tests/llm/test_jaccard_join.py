"""Test the Jaccard similarity join against a brute-force pairwise comparison of Python sets."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, mutate_text, prose, sort_rows
from tests.support import sample
from wakeline.llm import jaccard_join
from wakeline.llm.jaccard_join import JaccardJoin, JoinSettings
from wakeline.llm.queries import near_duplicate_classes


def reference_similar_pairs(rows):
    def get_shingles(text):
        words = text.lower().encode().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in sorted(rows)}
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    similarities = {
        (a, b): overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def reference_clusters(rows):
    edges = reference_similar_pairs(rows)
    clusters = {doc_id: doc_id for doc_id, _ in rows}
    while any(clusters[a] != clusters[b] for a, b in edges):
        for a, b in edges:
            clusters[a] = clusters[b] = min(clusters[a], clusters[b])
    return [
        (doc_id, cluster_id, sum(doc_id in edge for edge in edges))
        for doc_id, cluster_id in clusters.items()
    ]


def test_finds_each_similar_pair_once_in_tiled_buckets(spark, many_tasks):
    base_text = prose(0, 150)
    long_text_words = prose(1, 400).split()
    shared_passage = prose(2, 80)
    texts = [mutate_text(base_text, seed, seed % 4) for seed in range(70)]
    texts += [
        " ".join(long_text_words[start : start + 100]) for start in range(0, 200, 8)
    ]
    texts += [shared_passage + " " + prose(seed, 40) for seed in range(100, 130)]
    # This pair shares four of five shingles, so its similarity is exactly at the threshold.
    texts += ["a b c d e f g h", "a b c d e f g h i"]
    texts += [base_text.upper(), texts[1].replace(" ", "\n"), "so short", "So  short"]
    rows = [(i * 37 % 211, text) for i, text in enumerate(texts)]

    join = JaccardJoin(documents(spark, rows), JoinSettings(part_leaders=8))
    clusters = join.classes().collect()
    assert sort_rows(row[:3] for row in clusters) == sort_rows(reference_clusters(rows))
    leaders = {row.leader for row in clusters}
    expected = [
        (*pair, similarity)
        for pair, similarity in reference_similar_pairs(rows).items()
        if leaders.issuperset(pair)
    ]
    assert sort_rows(join.pairs().collect()) == sort_rows(expected)
    assert 0.8 in {similarity for *_, similarity in expected}


def test_shared_boilerplate_produces_no_pairs(spark, monkeypatch):
    tiled_dfs = []
    original_tile_members = jaccard_join._tile_members

    def spy_tile_members(*args):
        tiled_dfs.append(original_tile_members(*args))
        return tiled_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_tile_members", spy_tile_members)
    rows = [
        (doc_id, f"{prose('notice', 150)} {doc_id} {prose(doc_id, 50)}")
        for doc_id in range(1000)
    ]
    join = JaccardJoin(
        documents(spark, [*rows, (1000, rows[7][1] + " more")]),
        JoinSettings(part_leaders=8),
    )
    assert [row[:2] for row in join.pairs().collect()] == [(7, 1000)]
    assert tiled_dfs[0].count() < 100


@pytest.mark.parametrize("compared", [32, 160])
def test_prunes_pairs_when_posterior_is_below_tolerance(compared):
    settings = JoinSettings()
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches):
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = settings.least_matches(compared)
    assert posterior(min_matches - 1) < settings.tolerance <= posterior(min_matches)


def test_edge_case_rows(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (950, mutate_text(dict(EDGE_CASE_ROWS)[906], 0, 50)),
            (951, None),
            (None, "twin"),
        ],
    )
    join = JaccardJoin(docs_df)
    clusters = join.classes().collect()
    assert sorted(row.doc_id for row in clusters) == [
        -(2**63),
        *range(901, 910),
        950,
        951,
    ]
    duplicates = [
        row[:3] for row in clusters if row.n_links or row.class_id != row.doc_id
    ]
    assert sort_rows(duplicates) == [(906, 906, 1), (950, 906, 1)]

    deduplicated_df = join.keep_one_per_class()
    assert deduplicated_df.columns == docs_df.columns
    expected = [(doc_id,) for doc_id in (None, None, -(2**63), *range(901, 910), 951)]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(expected)


def test_empty_table(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.pairs().collect() == join.keep_one_per_class().collect() == []


def test_query_matches_reference_on_sample_data(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in sample(tiny_dir, "documents").to_pylist()
    ]
    assert sort_rows(near_duplicate_classes(spark, tiny_dir).collect()) == sort_rows(
        reference_clusters(rows)
    )
