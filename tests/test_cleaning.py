"""Tests for the cleaning rules, using rows with known expected results."""

from datetime import date, datetime
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import count_distinct, lit

from tests.data_sets import EDGE_CASE_TEXTS, HEADERS, raw_row
from tests.support import to_records, to_sorted_tuples
from tillsight.functions.fingerprints import fingerprint
from tillsight.operators import cleaning
from tillsight.runtime import create_local_df
from tillsight.schema import (
    EXTRACT_SCHEMA,
    ROLLUP_GEOGRAPHY,
    SHEET_COLUMNS,
    TARGET,
    MissingColumnsError,
)

DERIVED_COLUMNS = ["year", "week", "week_ending", "brand", TARGET]

parametrize_cleaners = pytest.mark.parametrize(
    "clean",
    [cleaning.clean_rows, partial(cleaning.clean_columns, columns=DERIVED_COLUMNS)],
)


def texts(spark, column: str, values):
    return create_local_df(
        spark, [{column: value} for value in values], f"{column} string"
    )


def test_with_calendar_parses_date_year_and_week_for_all_two_digit_years(spark):
    def expected_row(label: str) -> tuple:
        try:
            week_ending = datetime.strptime(label, "Week Ending %m-%d-%y").date()
        except ValueError:
            return label, None, None, None
        return label, week_ending, week_ending.year, week_ending.isocalendar().week

    date_parts = product(range(14), range(33), range(100))
    labels = [
        f"Week Ending {month:0{year % 3}}-{day:0{year % 3}}-{year:02}"
        for month, day, year in date_parts
    ]
    assert to_sorted_tuples(
        cleaning.with_calendar(texts(spark, "time_label", labels))
    ) == to_sorted_tuples([*map(expected_row, labels)])


def test_malformed_time_labels_are_rejected(spark):
    labels = [
        None,
        "",
        "01-07-18",
        "week ending 01-07-18",
        "Week Ending  01-07-18",
        " Week Ending 01-07-18",
    ]
    labels += [
        f"Week Ending {day}"
        for day in ("01-07-18\n", "01-07-2018", "01/07/18", "001-07-18", "٠١-07-18")
    ]
    assert cleaning.unreadable_labels(
        texts(spark, "time_label", labels)
    ).count() == len(labels)


def test_with_brand_concatenates_first_two_words_of_description(spark):
    descriptions = [
        *EDGE_CASE_TEXTS,
        "ONE TWO THREE",
        "ONE\u0085TWO",
        "ZERO​WIDTH $1 X",
    ]
    expected = [
        (text, "nan" if text is None else "".join(text.split()[:2]))
        for text in descriptions
    ]
    assert to_sorted_tuples(
        cleaning.with_brand(texts(spark, "product_description", descriptions))
    ) == to_sorted_tuples(expected)


@parametrize_cleaners
def test_cleaning_fills_nulls_parses_dates_and_drops_national_rollup(spark, clean):
    regional_rows = [
        raw_row(None),
        raw_row(0.1, time_label="Week Ending 01-01-23", geography=None),
    ]
    rows = [
        *regional_rows,
        *[{**row, "geography": ROLLUP_GEOGRAPHY} for row in regional_rows],
        raw_row(time_label="soon"),
    ]
    cleaned_df = clean(create_local_df(spark, rows, EXTRACT_SCHEMA)).select(
        *DERIVED_COLUMNS
    )
    assert to_sorted_tuples(cleaned_df) == [
        (2018, 2, date(2018, 1, 14), "MOSSHILL", 0.0),
        (2023, 52, date(2023, 1, 1), "MOSSHILL", 0.10000000149011612),
    ]


@parametrize_cleaners
def test_cleaning_removes_only_exact_duplicates_within_a_source_file(spark, clean):
    distinct_rows = [
        raw_row(None),
        raw_row(0.0),
        raw_row(0.0, source_year=2019),
        raw_row(1.0, unit_sales_any_merch=None),
        raw_row(1.0),
        raw_row(1.0 + 1e-12),
        raw_row(upc=""),
        raw_row(upc=None),
        raw_row(time_label="Week Ending 1-14-18"),
        raw_row(),
    ]
    raw_df = create_local_df(
        spark, [*distinct_rows * 3, raw_row(-0.0)], EXTRACT_SCHEMA
    ).repartition(4)
    assert clean(raw_df).count() == len(distinct_rows)


def test_fingerprint_is_sensitive_to_column_position(spark):
    rows = [
        dict(zip("abc", values, strict=True))
        for values in product([None, "", "x", "xx"], repeat=3)
    ]
    df = create_local_df(spark, rows, "a string, b string, c string")
    distinct_counts = [
        count_distinct(hash_col) for hash_col in fingerprint(df.columns).values()
    ]
    assert tuple(df.agg(*distinct_counts).first()) == (len(rows), len(rows))


@pytest.mark.parametrize("description", ["Product Description", "Product"])
def test_standardize_columns_matches_headers_by_name(spark, description):
    headers = [
        description if header == "Product Description" else header for header in HEADERS
    ]
    columns = [lit(index).alias(header) for index, header in enumerate(headers)]
    sheet_df = spark.range(1).select(
        "id", *reversed(columns), lit(-1).alias("Geography")
    )
    assert to_records(cleaning.standardize_columns(sheet_df)) == [
        {name: index for index, name in enumerate(SHEET_COLUMNS)}
    ]
    with pytest.raises(MissingColumnsError, match="time_label"):
        cleaning.standardize_columns(sheet_df.drop("Time"))
