"""Test the ORC token store: exact round trips, file layout and predicate pushdown."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    prose,
    get_tokenizer_path,
    sort_rows,
)
from tests.support import sample, settings
from wakeline.llm.encoding import Encoder
from wakeline.llm.queries import stored_tokens
from wakeline.llm.token_store import read_token_store, write_token_store

TOKENIZER_FILE = "byte_bpe_50k.json"


def stored(spark, rows, path, **options):
    write_token_store(
        documents(spark, rows),
        str(path),
        Encoder(get_tokenizer_path(TOKENIZER_FILE), 2),
        **options,
    )
    return read_token_store(spark, str(path))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, many_tasks):
    rows = EDGE_CASE_ROWS + [(doc_id, prose(doc_id, 20)) for doc_id in range(60)]
    actual = sorted(stored(spark, rows, tmp_path).collect(), key=lambda row: row.start)
    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_ids(TOKENIZER_FILE, [text for _, text in rows], 2),
    )
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    files = sorted(tmp_path.glob("tokens/*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file, ["doc_id"])["doc_id"].to_pylist()
    ]
    assert len(files) > 1
    assert (
        stored_doc_ids
        == [row.doc_id for row in actual]
        == [None, *sorted(stored_doc_ids[1:])]
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert stored(spark, [], tmp_path).collect() == []
    with pytest.raises(AnalysisException):
        stored(spark, [(1, "late")], tmp_path)


def count_scanned_rows(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    rows = [(2 * i, prose(i, 30)) for i in range(6000)]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        store_df = stored(spark, rows, tmp_path, stripe_bytes=65_536)
    (file,) = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(file).nstripes > 2
    assert orc.ORCFile(file).row_index_stride == 1000
    assert (
        "EqualTo(doc_id,4000)"
        in store_df.filter("doc_id = 4000")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )

    tokens_df = spark.read.orc(str(file))
    assert 0 < count_scanned_rows(tokens_df.filter("doc_id = 4000")) <= 1000
    # An odd ID is absent but within the min/max statistics, so only a Bloom filter can rule it out.
    assert count_scanned_rows(tokens_df.filter("doc_id = 4001")) == 0
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        assert (
            tokens_df.selectExpr("doc_id", "spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .count()
            > 2
        )


def test_query_returns_offsets_and_checksums(spark, tiny_dir):
    table = sample(tiny_dir, "documents").sort_by("doc_id")
    token_ids = reference_token_ids(TOKENIZER_FILE, table["text"].to_pylist(), 2)
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids]
    expected = zip(
        table["doc_id"].to_pylist(),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert sort_rows(stored_tokens(spark, tiny_dir).collect()) == sort_rows(expected)
