"""Compare each job that has a reference SQL query with that query's DuckDB result on the same tables."""

import pytest

from tests.awkward import write_edge_case_dataset
from tests.support import assert_matches_reference_sql, append_input_file, sample
from wakeline import catalog
from wakeline.schemas import INPUT_TABLES
from wakeline.statements import has_statement


@pytest.fixture(scope="module")
def data_dir(small_dir, tmp_path_factory):
    """Build a dataset that combines the sample tables with synthetic edge-case rows."""
    dataset_dir = write_edge_case_dataset(tmp_path_factory.mktemp("tables"), seed=1)
    for table_name in INPUT_TABLES:
        append_input_file(dataset_dir, table_name, sample(small_dir, table_name))
    return dataset_dir


@pytest.mark.parametrize(
    "name", [name for name in catalog.get_all_jobs() if has_statement(name)]
)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_reference_sql(
        catalog.get_all_jobs()[name](spark, data_dir), data_dir, name
    )


@pytest.mark.parametrize(
    "name", [name for name in catalog.steps() if has_statement(name)]
)
def test_step_matches_reference_sql(spark, tiny_dir, name):
    assert_matches_reference_sql(catalog.steps()[name](spark, tiny_dir), tiny_dir, name)
