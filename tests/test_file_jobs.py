"""Tests that compare jobs on the sample emissions and registry files with a single-process reference implementation."""

import csv
import io
import re
import zipfile
from collections import Counter, defaultdict
from xml.dom import minidom

import pytest

from tests.support import assert_same_rows, write_dataset, sample, run_reference_sql
from wakeline import schemas
from wakeline.plans import build, loads, merges
from wakeline.quality import deliveries
from wakeline.sources.emission_files import HEADER_ALIASES
from wakeline.sources.forecasts import FORECAST_KEY, MEASURE_KEYS
from wakeline.sources.messages import POSITION_COLUMNS
from wakeline.steps import loading

COLUMN_BY_HEADER = {
    alias: column for column, aliases in HEADER_ALIASES.items() for alias in aliases
}
COLUMN_TYPES = {field.name: field.dataType for field in schemas.RAW_EMISSIONS}
NUMERIC_TYPES = (schemas.DOUBLE, schemas.INTEGER)


def csv_sheet(content):
    header, *rows = [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ]
    return 1, header, rows


def workbook_sheet(content):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node):
        return (
            node.data
            if node.nodeType == node.TEXT_NODE
            else "".join(map(get_text, node.childNodes))
        )

    part_paths = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in read_elements("_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = [
        get_text(element) for element in read_elements("sharedStrings.xml", "si")
    ]
    grid = defaultdict(dict)
    for cell in read_elements(
        part_paths[read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        col_ref, row_no = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
        grid[int(row_no)][col_ref] = (
            shared_strings[int(get_text(cell))]
            if cell.getAttribute("t") == "s"
            else get_text(cell)
        )
    header_row = 1 if "IMO" in grid[1].get("A", "") else 3
    rows = [
        [cells.get(col_ref, "") for col_ref in grid[header_row]]
        for row_no, cells in grid.items()
        if row_no > header_row
    ]
    return header_row, list(grid[header_row].values()), rows


def read_sheet(file):
    try:
        return {"csv": csv_sheet, "xlsx": workbook_sheet}[
            file["file_name"].rpartition(".")[2]
        ](file["content"])
    except (KeyError, ValueError, zipfile.BadZipFile):
        return None


def map_cells_to_columns(sheet, resolve_column):
    _, header, rows = sheet
    columns = [resolve_column(name.strip()) for name in header]
    return [
        {
            column: (row + [""] * len(header))[columns.index(column)]
            for column in columns
        }
        for row in rows
    ]


def cast_cell(column, cell):
    if cell is None:
        return None
    if COLUMN_TYPES[column] == schemas.BOOLEAN:
        return cell.strip().upper() in ("YES", "TRUE", "1", "X")
    if COLUMN_TYPES[column] == schemas.STRING:
        return None if cell in ("", "N/A") else cell
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell.strip()):
        return None
    number = float(cell)
    return (
        number
        if COLUMN_TYPES[column] == schemas.DOUBLE
        else int(number) if number.is_integer() else None
    )


@pytest.fixture(scope="module")
def files(small_dir):
    selected_ids = {
        file_id for file_id, _, _ in run_reference_sql(small_dir, "scan_periods")
    }
    file_records = sample(small_dir, "emission_files").to_pylist()
    return [
        file | {"chosen": file["file_id"] in selected_ids, "sheet": read_sheet(file)}
        for file in file_records
    ]


def expected_cells(files):
    return [
        (
            file["file_id"],
            row_no,
            {column: cells.get(column) for column in HEADER_ALIASES},
        )
        for file in files
        if file["sheet"]
        for row_no, cells in enumerate(
            map_cells_to_columns(file["sheet"], COLUMN_BY_HEADER.get), 1
        )
    ]


def expected_reports(files):
    return [
        {"file_id": file_id, "row_no": row_no}
        | {column: cast_cell(column, cell) for column, cell in cells.items()}
        for file_id, row_no, cells in expected_cells(files)
    ]


@pytest.fixture(scope="module")
def reports(files):
    return expected_reports(file for file in files if file["chosen"])


@pytest.fixture(scope="module")
def registrations(small_dir):
    def parse_cell(column, cell):
        if column == "has_x_bow":
            return {"true": True, "false": False}.get(cell.lower())
        return (
            (int(cell) if cell.isdigit() else None)
            if column == "build_year"
            else cell or None
        )

    return [
        {"file_id": file["file_id"], "row_no": row_no}
        | {
            name: parse_cell(name, cells.get(name, ""))
            for name in schemas.RAW_REGISTRY.names
        }
        for file in sample(small_dir, "registry_files").to_pylist()
        if read_sheet(file)
        for row_no, cells in enumerate(
            map_cells_to_columns(read_sheet(file), str.lower), 1
        )
    ]


def test_ingest_emissions(spark, small_dir, reports):
    assert len(reports) > 100
    assert_same_rows(
        loads.ingest_emissions(spark, small_dir), (row.values() for row in reports)
    )


@pytest.mark.parametrize("job", [loads.ingest_registry, loading.scan_registry])
def test_registry_rows_match_reference(spark, small_dir, registrations, job):
    assert_same_rows(job(spark, small_dir), (row.values() for row in registrations))


@pytest.mark.parametrize(
    ("ending", "step"),
    [(".csv", loading.scan_emissions_csv), (".xlsx", loading.scan_emissions_workbooks)],
)
def test_scan_emissions_by_file_format(spark, small_dir, files, ending, step):
    expected = expected_reports(
        file for file in files if file["file_name"].endswith(ending)
    )
    assert_same_rows(step(spark, small_dir), (row.values() for row in expected))


def test_header_normalization_and_type_casting(spark, small_dir, files):
    rows = expected_cells(files)
    assert_same_rows(
        loading.conform_headers(spark, small_dir),
        ((*key, *cells.values()) for *key, cells in rows),
    )
    cells = [
        (*key, column, cell, cast_cell(column, cell))
        for *key, record in rows
        for column, cell in record.items()
    ]
    assert_same_rows(
        loading.parse_flag(spark, small_dir),
        (cell for cell in cells if COLUMN_TYPES[cell[2]] == schemas.BOOLEAN),
    )
    numeric_cells = (
        (*cell, None if value is None else float(value))
        for *cell, value in cells
        if COLUMN_TYPES[cell[2]] in NUMERIC_TYPES
    )
    assert_same_rows(loading.coerce_numeric(spark, small_dir), numeric_cells)


def test_union_of_stored_and_incoming_periods(spark, small_dir, reports):
    union_df = loading.union_periods(spark, small_dir)
    rows = sample(small_dir, "raw_emissions").to_pylist() + reports
    assert_same_rows(union_df, (map(row.get, union_df.columns) for row in rows))


def test_file_audit(spark, small_dir, files):
    def build_audit_row(file):
        extension = file["file_name"].rpartition(".")[2]
        sheet = file["sheet"]
        sheet_stats = (True, sheet[0], len(sheet[2])) if sheet else (False, None, None)
        file_format = extension if extension in ("csv", "xlsx", "xls") else "other"
        return (
            file["file_id"],
            file["folder"],
            file["file_name"],
            file_format,
            file["chosen"],
            *sheet_stats,
        )

    assert_same_rows(
        deliveries.emission_file_audit(spark, small_dir), map(build_audit_row, files)
    )


def test_header_drift_and_column_deduplication(spark, small_dir, files):
    header_counts = Counter()
    source_headers = defaultdict(list)
    for file in (file for file in files if file["sheet"]):
        header_counts.update({name.strip() for name in file["sheet"][1]} - {""})
        for name in (
            name for name in file["sheet"][1] if name.strip() in COLUMN_BY_HEADER
        ):
            source_headers[file["file_id"], COLUMN_BY_HEADER[name.strip()]].append(name)
    used = Counter(names[0].strip() for names in source_headers.values())
    shadowed = Counter(
        name.strip() for names in source_headers.values() for name in names[1:]
    )
    expected = (
        (name, COLUMN_BY_HEADER.get(name), count, used[name], shadowed[name])
        for name, count in header_counts.items()
    )
    assert_same_rows(deliveries.header_drift(spark, small_dir), expected)
    selected_headers = (
        (*key, names[0], len(names) - 1) for key, names in source_headers.items()
    )
    assert_same_rows(loading.drop_duplicate_columns(spark, small_dir), selected_headers)


def test_unparsed_numbers(spark, small_dir, files):
    expected = [
        (file_id, row_no, column, cell)
        for file_id, row_no, cells in expected_cells(
            file for file in files if file["chosen"]
        )
        for column, cell in cells.items()
        if COLUMN_TYPES[column] in NUMERIC_TYPES
        and cell not in (None, "N/A")
        and cell.strip()
        and cast_cell(column, cell) is None
    ]
    assert expected
    assert_same_rows(deliveries.unparsed_numbers(spark, small_dir), expected)


def test_registry_changes(spark, small_dir, registrations):
    def group_attributes_by_imo(rows):
        attributes_by_imo = defaultdict(set)
        for row in (row for row in rows if row["imo_number"] is not None):
            values = ((name, row[name]) for name in schemas.RAW_REGISTRY.names[1:])
            attributes_by_imo[row["imo_number"]] |= {
                (name, v.strip(" ") if isinstance(v, str) else v) for name, v in values
            }
        return dict(attributes_by_imo)

    old = group_attributes_by_imo(sample(small_dir, "raw_registry").to_pylist())
    new = group_attributes_by_imo(registrations)
    expected = [(imo, "added", None) for imo in new.keys() - old] + [
        (imo, "removed", None) for imo in old.keys() - new
    ]
    for imo in old.keys() & new:
        changed_columns = ",".join(sorted({name for name, _ in old[imo] ^ new[imo]}))
        expected.append(
            (imo, "changed", changed_columns)
            if changed_columns
            else (imo, "unchanged", None)
        )
    assert_same_rows(deliveries.registry_changes(spark, small_dir), expected)


def test_reload_emission_years(spark, small_dir, reports):
    reloaded_years = {row["reporting_period"] for row in reports} - {None}
    stored_rows = sample(small_dir, "raw_emissions").to_pylist()
    rows_by_year = defaultdict(list)
    for row in stored_rows + reports:
        if (row["reporting_period"] in reloaded_years) == ("file_id" in row):
            rows_by_year[row["reporting_period"]].append(
                (row["imo_number"], row["total_co2_emissions_mt"])
            )
    expected = (
        (
            year,
            year in reloaded_years,
            len(rows),
            len({imo for imo, _ in rows} - {None}),
            sum(co2 or 0.0 for _, co2 in rows),
        )
        for year, rows in rows_by_year.items()
    )
    assert_same_rows(merges.reload_emission_years(spark, small_dir), expected)


def test_upsert_emissions(spark, small_dir, reports):
    def get_version_key(row):
        return [
            (row[name] is not None, row[name]) for name in merges.STORED_REPORT_VERSION
        ]

    def index_by_merge_key(rows):
        return {(row["imo_number"], row["reporting_period"]): row for row in rows}

    old = index_by_merge_key(
        sorted(sample(small_dir, "raw_emissions").to_pylist(), key=get_version_key)
    )
    new = index_by_merge_key(
        sorted(reports, key=lambda row: (row["file_id"], row["row_no"]))
    )
    merged_df = merges.upsert_emissions(spark, small_dir)
    expected = (
        (
            *map(row.get, merged_df.columns[:-1]),
            "kept" if key not in new else "updated" if key in old else "inserted",
        )
        for key, row in (old | new).items()
        if None not in key
    )
    assert_same_rows(merged_df, expected)


def test_full_refresh(spark, small_dir, reports, registrations, tmp_path):
    forecast_columns = [*FORECAST_KEY, *MEASURE_KEYS]
    ingested_rows = {
        "raw_emissions": reports,
        "raw_positions": [
            dict(zip(POSITION_COLUMNS, row))
            for row in run_reference_sql(small_dir, "ingest_positions")
        ],
        "raw_weather": [
            dict(zip(forecast_columns, row[2:]))
            for row in run_reference_sql(small_dir, "ingest_weather")
        ],
        "raw_registry": registrations,
    }
    retained_rows = {
        name: sample(small_dir, name).to_pylist()
        for name in ("raw_emissions", "raw_positions")
    }
    raw_tables = {
        name: retained_rows.get(name, []) + rows for name, rows in ingested_rows.items()
    }
    refreshed_dir = write_dataset(tmp_path, **raw_tables)
    failure_counts = Counter(
        relation
        for relation, *_, passed in run_reference_sql(refreshed_dir, "quality_report")
        if not passed
    )
    expected = [
        (name, len(ingested_rows[name]), len(rows), None)
        for name, rows in raw_tables.items()
    ]
    expected += [
        (name, None, row_count, failure_counts[name])
        for name, _, row_count in run_reference_sql(refreshed_dir, "build_marts")
    ]
    assert_same_rows(build.full_refresh(spark, small_dir), expected)
