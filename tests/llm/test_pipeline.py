"""End-to-end tests for the corpus pipeline, using synthetic documents that exercise each stage."""

import zlib

import numpy as np

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    reference_token_ids,
    prose,
    sort_rows,
)
from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = f"{prose('question', 25)}? {prose('answer', 8)}."


def write_data_dir(spark, path, rows):
    docs_df = documents(
        spark,
        [(doc_id, text, lang, None, None) for doc_id, text, lang in rows],
        DOCUMENT_SCHEMA,
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    make_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM), (None, None)]
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [
        (doc_id, prose(doc_id + 50, 120, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 5)
    ]
    rows += [
        (20, rows[0][1], "north"),
        (21, mutate_text(rows[1][1], 0, 1), None),
        (22, f"{prose(22, 90)} {BENCHMARK_ITEM}", "north"),
    ]
    rows += [(23, f"{prose(23, 30)} someone@example.com", "north")]
    rows += [
        (doc_id, text, None)
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id in (901, 902, 903, 904, 908, 909, None)
    ]
    data_dir = write_data_dir(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_columns, ids_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append(sort_rows(docs_df.select("doc_id").collect()))

    final_ids = [*range(10), 23, 908, 909, None]
    expected = [
        [*final_ids, 20, 21, 22, 908, 909],
        [*final_ids, 22],
        final_ids,
        final_ids,
        final_ids,
    ]
    assert ids_by_stage == [sort_rows(zip(doc_ids)) for doc_ids in expected]
    redacted_text = f"{prose(23, 30)} [EMAIL]"
    assert spark.read.parquet(f"{data_dir}/personal_data").filter(
        "doc_id = 23"
    ).first().n_chars == len(redacted_text)
    (token_ids,) = reference_token_ids("word_bpe_49k.json", [redacted_text], 0)
    assert docs_df.filter("doc_id = 23").first().ids_crc32 == zlib.crc32(
        np.array(token_ids, "<u4")
    )


def test_run_on_empty_table(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, []))
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result_df.collect() == []
