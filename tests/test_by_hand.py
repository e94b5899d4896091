"""Test jobs on small synthetic inputs against hand-computed results."""

from datetime import date, datetime
from math import nan

from tablewright.plans import cleaning, features, mortgages
from tablewright.recipes import scalars, series, summaries, transforms
from tablewright.sources.outputs import OutputFolder
from tests import made_up
from tests.helpers import to_sorted_rows


def write_input_tables(tmp_path, **tables: tuple[str, list[tuple]]) -> str:
    """Write tables from (space-separated column names, rows) pairs. Omitted columns are null."""
    records = {
        name: [dict(zip(columns.split(), row, strict=True)) for row in rows]
        for name, (columns, rows) in tables.items()
    }
    return made_up.write_tables(tmp_path, records)


def test_redelivered_update_is_deduplicated(spark, tmp_path):
    duplicate = (
        1,
        7,
        datetime(2025, 3, 1, 23, 59),
        "2025-02-27",
        "Carport, Attached Garage",
    )
    updates = [duplicate, duplicate, (2, 7, datetime(2025, 3, 2), "soon", None)]
    columns = "update_id listing_no changed_at listdate garagedescription"
    input_dir = write_input_tables(tmp_path, listing_updates=(columns, updates))
    assert to_sorted_rows(scalars.days_between(spark, input_dir)) == [
        (1, 7, 2),
        (2, 7, None),
    ]
    flags_df = transforms.multi_hot(spark, input_dir).drop("garagedescription")
    assert to_sorted_rows(flags_df) == [(1, 1, 0, 1), (2, 0, 0, 0)]


def test_pivot_first_skips_null_and_nan_prices(spark, tmp_path):
    prices = [(None, "01"), (nan, "02"), (300.0, "04"), (500.0, "03")]
    listings = [
        (i, "Ely", f"2020-01-{day}", 2, price) for i, (price, day) in enumerate(prices)
    ]
    input_dir = write_input_tables(
        tmp_path, listings=("listing_no city listdate bedrooms listprice", listings)
    )
    expected = [("Ely", 2020, None, None, 500.0, None, None, None)]
    assert to_sorted_rows(summaries.pivot_first(spark, input_dir)) == expected


def test_market_rates_and_report_gaps(spark, tmp_path):
    reports = [
        (1, 1, "2020-01-01", 9.0),
        (2, 1, "2020-01-01", 3.0),
        (3, 2, "2020-01-20", 4.0),
        (4, 2, "2020-01-29", 6.0),
        (5, 2, "2020-01-25", nan),
        (6, None, "2020-01-25", 1.0),
    ]
    list_dates = ["2020-01-01", "2020-01-29", "2020-01-30", ""]
    input_dir = write_input_tables(
        tmp_path,
        mortgage_reports=("report_id lender_id report_date rate", reports),
        listings=("listing_no listdate", [*enumerate(list_dates)]),
    )
    assert to_sorted_rows(mortgages.listing_market_rates(spark, input_dir)) == [
        (0, date(2020, 1, 1), 0, None, None, None),
        (1, date(2020, 1, 29), 2, 3.5, 3.0, 3.5),
        (2, date(2020, 1, 30), 1, 6.0, 6.0, 3.5),
        (3, None, 0, None, None, None),
    ]
    assert to_sorted_rows(series.report_gaps(spark, input_dir)) == [
        (0, 1),
        (4, 1),
        (5, 1),
    ]


def test_phrases_are_indexed_by_document_frequency(spark, tmp_path):
    remarks = ["Sunny!! Quiet.\n Sunny; ", "Quiet . Quiet", " ", None]
    input_dir = write_input_tables(
        tmp_path, listings=("listing_no remarks", [*enumerate(remarks)])
    )
    assert to_sorted_rows(features.encode_remark_phrases(spark, input_dir)) == [
        (0, ["Sunny", "Quiet", "Sunny"], [0, 2], 3),
        (1, ["Quiet ", "Quiet"], [0, 1], 3),
        (2, [], [], 3),
        (3, [], [], 3),
    ]


def test_sparse_derived_column_is_returned_but_not_written(spark, tmp_path, output_dir):
    listings = [(i, 100.0 + i, 1990 + i) for i in range(5)]
    input_dir = write_input_tables(
        tmp_path, listings=("listing_no salescloseprice yearbuilt", listings)
    )
    result_df = cleaning.clean_listings(spark, input_dir, output_dir)
    assert to_sorted_rows(result_df.select("percent_days").distinct()) == [(None,)]
    written_df = OutputFolder(spark, output_dir).read("clean_listings")
    assert (
        "percent_days" not in written_df.columns
        and "adj_yearbuilt" in written_df.columns
    )
