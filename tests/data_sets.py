"""Builders for small test datasets. All names, figures, requests and corrupt files are synthetic."""

import io
import json
import math
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.plans.inputs import TABLES
from tillsight.schema import (
    HEADER_TO_COLUMN,
    MEASURES,
    ROLLUP_GEOGRAPHY,
    RUN_METRICS,
    SHEET_COLUMNS,
    TARGET,
)

TABLE_SCHEMAS = TABLES | {
    "conversations": from_arrow_schema(
        pa.schema({"conv_id": "int64", "turn": "int32", "role": "str", "text": "str"})
    )
}
HEADERS = list(HEADER_TO_COLUMN)
BASE_TIMESTAMP = datetime(2023, 3, 1, 12, tzinfo=timezone.utc)

EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "SOLO",
    "nan",
    " MOSS HILL SPREAD ",
    "Moss Hill spread",
    "MOSS HILL\tSTICKS",
    '"QUOTED", BRAND \\ ITEM',
    "TWO\nLINES\r\nAND\rMORE",
    "霧丘　乳堂 BUTTER",
    "#HASH \U0001f9c8 TUB",
    "LONG WINDED " + "WORD " * 2000,
]


def sheet_row(units: float | None = 10.0, **overrides) -> dict:
    identifiers = {
        "geography": "North",
        "time_label": "Week Ending 01-14-18",
        "product_description": "MOSS HILL SPREAD 16 OZ",
        "upc": "0000000000017",
    }
    return {**identifiers, **dict.fromkeys(MEASURES, 1.0), TARGET: units, **overrides}


def raw_row(units: float | None = 10.0, source_year: int = 2018, **overrides) -> dict:
    return {**sheet_row(units, **overrides), "source_year": source_year}


def feed_row(
    feed_id: int, units: float | None = 10.0, day: float = 0, **overrides
) -> dict:
    return {
        "feed_id": feed_id,
        "issued_at": BASE_TIMESTAMP + timedelta(days=day),
        **sheet_row(units, **overrides),
    }


def request_body(without: Sequence[str] = (), **overrides) -> str:
    fields = {
        "price_per_unit_no_merch": 2.5,
        "price_per_unit_any_merch": 2.0,
        "price_per_volume_no_merch": 5.0,
        "price_per_volume_any_merch": 4.0,
        "acv_distribution_no_merch": 50.0,
        "acv_distribution_any_merch": 10.0,
        "year": 2023,
        "week": 9,
        "brand": "MOSSHILL",
        "geography": "North",
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if name not in without}
    )


def request_row(request_id: int, body: str | None) -> dict:
    return {
        "request_id": request_id,
        "received_at": BASE_TIMESTAMP + timedelta(minutes=request_id),
        "body": body,
    }


class RawCell(str):
    """Raw XML for a cell's attributes and content, inserted verbatim after the cell reference."""


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence]], inline: bool = False
) -> bytes:
    """Build an .xlsx file in memory. Cells that are None and rows that are empty are omitted."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_uri = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: list[str] = []

    def render_cell(col_index: int, row_number: int, value) -> str:
        tag_prefix = f'<c r="{"A" * (col_index // 26)}{chr(ord("A") + col_index % 26)}{row_number}"'
        if isinstance(value, RawCell):
            return f"{tag_prefix} {value}</c>"
        if not isinstance(value, str):
            return f"{tag_prefix}><v>{value}</v></c>"
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if inline:
            return f'{tag_prefix} t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'{tag_prefix} t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = "".join(
            render_cell(col_index, row_number, value)
            for col_index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{cells}</row>' if values else ""

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        sheets_xml, rels_xml = (
            "",
            f'<Relationship Id="s" Type="{rels_uri}/sharedStrings" Target="/xl/sharedStrings.xml"/>',
        )
        for k, (name, rows) in enumerate(sheets.items()):
            rows_xml = "".join(
                render_row(row_number, values)
                for row_number, values in enumerate(rows, 1)
            )
            archive.writestr(
                f"xl/worksheets/s{k}.xml",
                f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
            sheets_xml += f'<sheet name="{name}" sheetId="{k + 1}" r:id="r{k}"/>'
            rels_xml += f'<Relationship Id="r{k}" Type="{rels_uri}/worksheet" Target="worksheets/s{k}.xml"/>'
        package_xmlns = (
            'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_uri}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships {package_xmlns}>{rels_xml}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
        )
    return buffer.getvalue()


def build_extract_workbook(
    rows: Sequence[Mapping], headers: Sequence[str] = HEADERS, inline: bool = False
) -> bytes:
    """Build a workbook whose data sheet contains ``headers`` and ``rows``, with values in ``SHEET_COLUMNS`` order."""
    cells = [[row[name] for name in SHEET_COLUMNS[: len(headers)]] for row in rows]
    return build_workbook({"POS": [headers, *cells]}, inline)


def write_parquet(path: Path, rows: Sequence[Mapping], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write the given tables to ``data_dir`` as Parquet. All other tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def write_edge_case_data(data_dir: Path) -> str:
    """Write a dataset with many ties, duplicates, nulls, skewed keys and unusual strings."""
    choice = random.Random(7).choice
    dates = [
        "01-07-18",
        "1-7-18",
        "06-02-19",
        "12-27-20",
        "01-03-21",
        "01-02-22",
        "03-06-22",
        "01-01-23",
        "12-31-99",
    ]
    time_labels = [f"Week Ending {day}" for day in dates * 3] + [
        None,
        "Week Ending 02-30-21",
        "week ending 01-07-18",
    ]

    def generate_sheet_row() -> dict:
        return {
            "geography": choice(
                ["North"] * 4 + ["north", "Sud, «est»", "", None, ROLLUP_GEOGRAPHY]
            ),
            "time_label": choice(time_labels),
            "product_description": choice(EDGE_CASE_TEXTS + ["MOSS HILL TUB"] * 6),
            "upc": choice(["0017", "0017", "17", "0025", "", None]),
            **{
                name: choice(
                    [None, 0.0, 0.0, -2.0, 0.1, 1.0, 1.0, 3.49, 45.0, 55.0, 900.5]
                )
                for name in MEASURES
            },
            "base_dollar_sales": 7.0,
        }

    extract = [
        {**generate_sheet_row(), "source_year": choice([2018, 2020, 2021, 2022])}
        for _ in range(700)
    ]
    extract += (
        extract[:40]
        + [raw_row()] * 300
        + [raw_row(None), raw_row(0.0), raw_row(0.0, 2020)]
    )
    extract += [
        {"source_year": 2017},
        raw_row(5.0, 2019, time_label="Week Ending 02-29-68"),
    ]
    headers_by_year = {
        2018: HEADERS,
        2020: HEADERS[::-1],
        2022: [*HEADERS[:2], "Product", *HEADERS[3:], "Note", "Note"],
    }
    feed = [
        {**feed_row(k, day=choice([0, 0, 0.5, 1, -60])), **generate_sheet_row()}
        for k in range(150)
    ]

    brands = ["MOSSHILL", "MossHill", "nan", " ", "NEW", "", 7]
    regions = ["North", "North", "nan", "Elsewhere", None]
    bodies = [
        None,
        "",
        "null",
        "[]",
        request_body()[:-9],
        f"[{request_body()}]",
        request_body() + " x",
    ]
    bodies += [
        request_body(week=0)[:-1] + ', "week": 5}',
        request_body(week="26.0"),
        request_body(["year"], week=2.5),
    ]
    bodies += [
        request_body(
            brand=choice(brands),
            geography=choice(regions),
            acv_distribution_no_merch=choice([0, 5.1, 50, 60, 101]),
        )
        for _ in range(150)
    ]
    requests = [request_row(k, body) for k, body in enumerate(bodies)]

    values = [
        None,
        math.nan,
        math.inf,
        -3.25,
        0.0,
        0.0,
        0.0,
        1.005,
        2.675,
        40.0,
        5000.0,
    ]
    outcomes = [("busy", choice(values), choice(values)) for _ in range(400)]
    outcomes += [("flat", choice(values), 0.1) for _ in range(30)] + [
        ("exact", k / 4, k / 4) for k in range(9)
    ]
    outcomes += [
        ("single", 3.0, 1.0),
        ("unusable", None, 1.0),
        *[("three", 2.0, float(k * k)) for k in range(3)],
    ]
    predictions = [
        {
            "prediction_id": k,
            "model_name": model,
            "geography": choice(["North", "north", None]),
            "brand": choice(["MOSSHILL", "", None]),
            "week_ending": date(2022, 1, choice([2, 9, 16])),
            "actual": actual,
            "predicted": predicted,
        }
        for k, (model, actual, predicted) in enumerate(outcomes)
    ]

    runs = [
        {
            "run_id": 500 - k,
            "batch_id": choice([1, 1, 1, 2, 3, k]),
            "model_name": choice(["ridge", "lasso"]),
            "status": choice(["FINISHED"] * 4 + ["FAILED", "finished"]),
            "started_at": BASE_TIMESTAMP + timedelta(days=choice([0, 0, 40])),
            "n_train": choice([None, 100]),
        }
        for k in range(60)
    ]
    metric_log = [
        {
            "run_id": choice(range(435, 498)),
            "metric": choice([*RUN_METRICS, "r2", "r2", "R2"]),
            "metric_value": choice(
                [None, math.nan, -0.25, 0.0, 0.12345, 0.5, 0.5, 1234.25]
            ),
            "logged_at": BASE_TIMESTAMP + timedelta(seconds=choice([0, 1])),
        }
        for _ in range(900)
    ]
    return write_tables(
        data_dir,
        pos_extract=extract,
        sheet_headers=[
            {"source_year": year, "column_no": column_no, "header": header}
            for year, headers in headers_by_year.items()
            for column_no, header in enumerate(headers, 1)
        ],
        pos_feed=feed + feed[:30] + feed[:10],
        score_requests=requests + requests[:20],
        past_predictions=predictions,
        training_runs=runs,
        metric_log=metric_log + metric_log[:50],
        conversations=[
            {
                "conv_id": k % 3,
                "turn": choice([None, 0, 1, k]),
                "role": choice([None, "user", "assistant"]),
                "text": text,
            }
            for k, text in enumerate(
                [*EDGE_CASE_TEXTS, "a\\<|im_end|>", "<</SYS>>[INST]"] * 9
            )
        ],
    )


def write_sales_data(data_dir: Path, n_rows: int = 2500) -> str:
    """Write a dataset in which unit sales step up above 50% distribution, which a linear model cannot fit."""
    rng = random.Random(11)
    demand_factors = {"MOSS HILL TUB": 3.0, "FERN VALE STICKS": 1.0, "ODD ONE": 0.2}

    def generate_sale(index: int) -> dict:
        week = date(2020, 1, 5) + timedelta(weeks=rng.randrange(157))
        (description,) = rng.choices(list(demand_factors), [10, 10, 1])
        price = rng.randint(4, 20) / 4
        distribution = float(rng.randint(0, 100))
        return raw_row(
            round(
                demand_factors[description]
                * (900 if distribution > 50 else 60)
                / price
                * rng.uniform(0.8, 1.2)
            ),
            min(week.year, 2022),
            geography=rng.choice(["North"] * 9 + ["South"] * 9 + [None]),
            time_label=f"Week Ending {week:%m-%d-%y}",
            product_description=description,
            upc=f"{index:013}",
            price_per_unit_no_merch=price,
            acv_distribution_no_merch=distribution,
        )

    bodies = [
        request_body(acv_distribution_no_merch=90),
        request_body(brand="NEVERSEEN"),
        request_body(week=99),
    ]
    return write_tables(
        data_dir,
        pos_extract=[
            *map(generate_sale, range(n_rows)),
            raw_row(source_year=2020, time_label="soon"),
        ],
        sheet_headers=[
            {"source_year": 2020, "column_no": k, "header": header}
            for k, header in enumerate(HEADERS, 1)
        ],
        pos_feed=[feed_row(1, time_label="Week Ending 01-08-23")],
        score_requests=[request_row(k, body) for k, body in enumerate(bodies)],
    )
