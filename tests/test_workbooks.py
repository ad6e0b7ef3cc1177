"""Round-trip tests for Excel workbook ingestion. The corrupt files are synthetic."""

import io
import zipfile
from datetime import date

import pytest

from tests.data_sets import (
    EDGE_CASE_TEXTS,
    HEADERS,
    RawCell,
    build_extract_workbook,
    sheet_row,
    build_workbook,
    write_tables,
)
from tests.support import PlanRuns, assert_same_rows, to_sorted_tuples
from tillsight.schema import FEED_SCHEMA, ROLLUP_GEOGRAPHY, SHEET_COLUMNS, TARGET

WORKBOOK_PLANS = [
    "scan_workbooks",
    "ingest_workbooks",
    "audit_workbooks",
    "schema_drift",
    "stream_workbook_ingest",
]
WORKBOOK_PLANS += ["scan_first_sheet"]

MIXED_ROWS = [
    sheet_row(),
    sheet_row(),
    sheet_row(None),
    sheet_row(geography=ROLLUP_GEOGRAPHY),
    sheet_row(time_label="soon"),
]
EDGE_CASE_TEXT_ROWS = [
    sheet_row(2.0, product_description=text or None) for text in EDGE_CASE_TEXTS[1:]
]
RENAMED_HEADERS = [
    "Product" if header == "Product Description" else header for header in HEADERS
]
EDGE_CASE_FILENAME = "_a b/50%25+[é]: *@/@" + "продажи_" * 14 + ".xlsx._COPYING_"

EDGE_CASE_CELLS = sheet_row(
    RawCell('t="e"><v>#N/A</v>'),
    geography=RawCell('t="str"><f>A1</f><v>North</v>'),
    product_description=RawCell(
        't="inlineStr"><is><r><t>MOSS </t></r><r><t>HILL</t></r><rPh><t>x</t></rPh></is>'
    ),
    upc=RawCell("><v>1.7E3</v>"),
    price_per_unit="3.49",
    price_per_volume=RawCell('s="1">'),
)
EXPECTED_EDGE_CASE_VALUES = sheet_row(
    None,
    product_description="MOSS HILL",
    upc="1700",
    price_per_unit=None,
    price_per_volume=None,
)


def truncate_sheet_xml(content: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for name in source.namelist():
            target.writestr(
                name,
                source.read(name)[:-20] if "worksheets" in name else source.read(name),
            )
    return buffer.getvalue()


FILES = {
    "a.xlsx": build_extract_workbook(MIXED_ROWS),
    EDGE_CASE_FILENAME: build_extract_workbook(MIXED_ROWS),
    "renamed.xlsx": build_extract_workbook(
        EDGE_CASE_TEXT_ROWS, RENAMED_HEADERS, inline=True
    ),
    "reordered.xlsx": build_workbook(
        {
            "Notes": [["see the next sheet"]],
            "POS": [
                ["Note", *HEADERS[::-1], None, "Time"],
                [],
                [
                    None,
                    *reversed(EDGE_CASE_CELLS.values()),
                    5,
                    "under the second of two headers",
                ],
                ["only a note"],
            ],
        }
    ),
    "bare.xlsx": build_extract_workbook([]),
    "narrow.xlsx": build_extract_workbook([sheet_row()], HEADERS[:-1]),
    "other_sheet.xlsx": build_workbook({"pos": [HEADERS[:1], ["South"]]}),
    "cut_file.xlsx": build_extract_workbook(MIXED_ROWS)[:-40],
    "cut_sheet.xlsx": truncate_sheet_xml(build_extract_workbook(MIXED_ROWS)),
    "no_bytes.xlsx": b"",
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    rows = [
        {
            "file_name": name,
            "source_year": 2018 if name == "a.xlsx" else 2019,
            "content": content,
        }
        for name, content in FILES.items()
    ]
    with PlanRuns(
        spark, write_tables(tmp_path_factory.mktemp("archive"), workbooks=rows)
    ) as runs:
        yield runs.start(WORKBOOK_PLANS)


def test_all_cell_types_round_trip(archive):
    rows_by_file = {
        "a.xlsx": enumerate(MIXED_ROWS, 2),
        EDGE_CASE_FILENAME: enumerate(MIXED_ROWS, 2),
        "renamed.xlsx": enumerate(EDGE_CASE_TEXT_ROWS, 2),
        "reordered.xlsx": [(3, EXPECTED_EDGE_CASE_VALUES), (4, {})],
        "narrow.xlsx": [(2, sheet_row(incremental_dollars=None))],
    }
    expected = [
        (
            name,
            row_number,
            2018 if name == "a.xlsx" else 2019,
            *map(row.get, SHEET_COLUMNS),
        )
        for name, rows in rows_by_file.items()
        for row_number, row in rows
    ]
    assert_same_rows(archive.table("scan_workbooks"), expected)


def test_first_sheet_is_read_regardless_of_name_unless_it_has_no_known_header(archive):
    named_sheet_rows = [
        row
        for row in to_sorted_tuples(archive.table("scan_workbooks"))
        if row[0] != "reordered.xlsx"
    ]
    assert_same_rows(
        archive.table("scan_first_sheet"),
        [*named_sheet_rows, ("other_sheet.xlsx", 2, 2019, "South", *[None] * 23)],
    )


def test_audit_reports_status_and_counts_per_file(archive):
    null_counts = (None,) * 5
    assert {
        name: tuple(fields)
        for name, _, *fields in to_sorted_tuples(archive.table("audit_workbooks"))
    } == {
        "a.xlsx": ("ok", 24, 5, 1, 1, 1),
        EDGE_CASE_FILENAME: ("ok", 24, 5, 1, 1, 1),
        "renamed.xlsx": ("ok", 24, len(EDGE_CASE_TEXT_ROWS), 0, 0, 1),
        "reordered.xlsx": ("ok", 26, 2, 0, 0, 27),
        "bare.xlsx": ("ok", 24, 0, 0, 0, 0),
        "narrow.xlsx": ("missing_columns", 23, 1, 0, 0, 1),
        "other_sheet.xlsx": ("no_sheet", *null_counts),
        **dict.fromkeys(
            ["cut_file.xlsx", "cut_sheet.xlsx", "no_bytes.xlsx"],
            ("unreadable", *null_counts),
        ),
    }


def test_schema_drift_compares_raw_headers_to_earliest_file(archive):
    assert to_sorted_tuples(archive.table("schema_drift")) == [
        ("narrow.xlsx", "Incremental Dollars", 2019, "missing"),
        ("renamed.xlsx", "Product", 2019, "extra"),
        ("renamed.xlsx", "Product Description", 2019, "missing"),
        ("reordered.xlsx", "Note", 2019, "extra"),
    ]


def test_batch_and_streaming_ingest_clean_each_valid_file_independently(archive):
    totals = {
        "a.xlsx": (2, 10.0),
        EDGE_CASE_FILENAME: (2, 10.0),
        "renamed.xlsx": (12, 24.0),
        "reordered.xlsx": (1, 0.0),
    }
    batch_totals = (
        archive.frame("ingest_workbooks")
        .groupby("file_name")[TARGET]
        .agg(["size", "sum"])
        .reset_index()
    )
    assert_same_rows(
        batch_totals, [(name, *metrics) for name, metrics in totals.items()]
    )
    expected_stream_rows = [
        (name, 2018, *metrics, date(2018, 1, 14)) for name, metrics in totals.items()
    ]
    assert_same_rows(archive.table("stream_workbook_ingest"), expected_stream_rows)


def test_audit_scan_and_ingest_are_consistent_on_delivered_workbooks(delivered):
    audit = (
        delivered.start(WORKBOOK_PLANS).frame("audit_workbooks").set_index("file_name")
    )
    scanned = delivered.frame("scan_workbooks")
    ingested = delivered.frame("ingest_workbooks")
    assert (
        scanned.file_name.value_counts().to_dict()
        == audit.rows_raw[audit.rows_raw > 0].to_dict()
    )
    assert set(audit.status[ingested.file_name]) == {"ok"}
    totals = ingested.groupby(["file_name", "year"]).agg(
        {"brand": "size", TARGET: "sum", "week_ending": "max"}
    )
    assert_same_rows(delivered.table("stream_workbook_ingest"), totals.reset_index())
