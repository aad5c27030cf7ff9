"""Tests for the corpus query CLI."""

from wakeline.llm.__main__ import main
from wakeline.llm.token_store import read_token_store


def test_cli_writes_token_store_and_output(spark, tiny_dir, tmp_path):
    store_path = str(tmp_path / "store")
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "stored_tokens",
                "--data",
                tiny_dir,
                "--store",
                store_path,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(output_path).count()
        == read_token_store(spark, store_path).count()
        > 0
    )
