"""Helpers for building small synthetic inputs and comparing results."""

import io
import json
import math
import zipfile
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.folders import Folder
from wakeline.schemas import INPUT_TABLES
from wakeline.statements import build_statement

START = datetime(2025, 10, 24)


def at(**offset):
    return START + timedelta(**offset)


def make_arrow_table(name, rows):
    """Build an Arrow input table from dicts. Omitted columns are null, except `loaded_at`, which defaults to START."""
    return pa.Table.from_pylist(
        [{"loaded_at": START, **row} for row in rows],
        to_arrow_schema(INPUT_TABLES[name]),
    )


def make_input_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def make_df(spark, schema_ddl, rows):
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def append_input_file(data_dir, name, rows):
    """Append one Parquet file to an input table and return the dataset directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )
    return str(data_dir)


def write_dataset(data_dir, **tables):
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        append_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def sample(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def position(
    seq, mmsi="257000001", latitude=60.0, longitude=5.0, received_at=START, **fields
):
    return {
        "seq": seq,
        "mmsi": mmsi,
        "latitude": latitude,
        "longitude": longitude,
        "received_at": received_at,
        **fields,
    }


def report(
    imo_number="1234567",
    reporting_period=2023,
    co2=100.0,
    distance=1000.0,
    ship_type="Tanker",
    **fields,
):
    metrics = {"total_co2_emissions_mt": co2, "distance_travelled_nm": distance}
    return {
        "imo_number": imo_number,
        "reporting_period": reporting_period,
        "ship_type": ship_type,
        **metrics,
        **fields,
    }


def make_ais_message(
    seq, received_at="2025-10-24 00:00:00", kind="PositionReport", vessel=None, **fields
):
    payload = {
        "MessageType": kind,
        "MetaData": {"MMSI": 257000001} if vessel is None else vessel,
        "Message": {"PositionReport": {"Latitude": 60.0, "Longitude": 5.0, **fields}},
    }
    return {"seq": seq, "received_at": received_at, "payload": json.dumps(payload)}


def make_forecast_response(
    response_id, wave_heights, fetched_at=START, latitude=60.5, longitude=5.0
):
    """Build a forecast response from a mapping of timestamp string to wave height."""
    series = [
        {
            "time": time,
            "data": {"instant": {"details": {"sea_surface_wave_height": height}}},
        }
        for time, height in wave_heights.items()
    ]
    point = {"latitude": latitude, "longitude": longitude}
    payload = json.dumps({"properties": {"timeseries": series}})
    return {
        "response_id": response_id,
        "fetched_at": fetched_at,
        "payload": payload,
        **point,
    }


def make_file_record(file_id, content, file_name="eu_mrv_2023.csv", folder="spring"):
    content = content.encode() if isinstance(content, str) else content
    return {
        "file_id": file_id,
        "folder": folder,
        "file_name": file_name,
        "content": content,
    }


def workbook(rows):
    """Build .xlsx bytes from a mapping of row number to cells. The first sheet is stored as sheet2.xml."""
    shared_strings = []

    def render_cell(col_index, row_number, value):
        address = f"{'A' if col_index >= 26 else ''}{chr(ord('A') + col_index % 26)}{row_number}"
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if col_index % 2:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number):
        cells = (
            render_cell(col_index, row_number, value)
            for col_index, value in enumerate(rows[row_number])
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    body = "".join(map(render_row, rows))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            '<workbook xmlns="urn:main" xmlns:r="urn:links">'
            '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships><Relationship Id="a" Type="x/worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Type="x/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            '<Relationship Id="c" Type="x/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        )
        archive.writestr(
            "xl/worksheets/sheet1.xml",
            '<worksheet xmlns="urn:main"><sheetData/></worksheet>',
        )
        archive.writestr(
            "xl/worksheets/sheet2.xml",
            f'<worksheet xmlns="urn:main"><sheetData>{body}</sheetData></worksheet>',
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="urn:main">{"".join(shared_strings)}</sst>',
        )
    return buffer.getvalue()


def collect_tuples(df, *columns):
    """Collect a DataFrame, or only the given columns, as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating floating-point error from a different summation order."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_tuples(actual), key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(value, rel=1e-10, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
            assert actual_row == tuple(approx_values)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table present in `data_dir`."""
    conn = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return conn


def run_reference_sql(data_dir, name, query="FROM stated"):
    """Run the named reference SQL statement, or a query over it, in DuckDB and return the rows."""
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH stated AS ({build_statement(name)}) {query}")
        .fetchall()
    )


def assert_matches_reference_sql(df, data_dir, name):
    expected = connect_duckdb(data_dir).sql(build_statement(name))
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def reference_distance_nm(point_a, point_b):
    """Return the great-circle distance in nautical miles between (latitude, longitude) pairs, using chord length."""

    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 3440.065
        * math.asin(
            min(1.0, math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
        )
    )


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def list_table_files(warehouse, table):
    """Return the table's current data files."""
    return set(warehouse.read(table).inputFiles())


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopped_before_note(table, skip=0):
    """Inject and expect a failure after a table's data is written but before its commit metadata is."""
    create_json, committed = Folder.create_json, []

    def fail_before_commit(folder, name, content):
        if folder.path.endswith(f"/{table}") and name.endswith(".json"):
            if len(committed) >= skip:
                raise RuntimeError("the job was stopped")
            committed.append(name)
        create_json(folder, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="the job was stopped"
    ):
        patch.setattr(Folder, "create_json", fail_before_commit)
        yield
