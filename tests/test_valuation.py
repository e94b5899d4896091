"""Tests for the price model: out-of-time accuracy and data leakage."""

import numpy as np
import pytest

from tablewright.plans.pricing import predict_sale_prices
from tablewright.plans.sql_terms import FEATURES
from tablewright.sources.outputs import OutputFolder
from tests import made_up
from tests.helpers import assert_same_rows, run_sql


def test_predictions_beat_mean_baseline_on_later_sales(spark, sample_dir, output_dir):
    query = f"WITH {FEATURES} SELECT listing_no, list_year, log_price FROM features"
    listings = (
        run_sql(sample_dir, query).to_pandas().set_index("listing_no").sort_index()
    )
    scored = predict_sale_prices(spark, sample_dir, output_dir).toPandas()
    scored = scored.set_index("listing_no").sort_index()
    past_log_prices = listings.log_price.where(listings.list_year < 2024)
    is_train = (
        past_log_prices - past_log_prices.mean()
    ).abs() < 3 * past_log_prices.std()
    is_test = (listings.list_year >= 2024) & listings.log_price.notna()
    assert list(scored.role) == list(
        np.select([is_train, is_test], ["train", "test"], "other")
    )
    assert np.isfinite(np.log(scored.predicted_price)).all()
    errors = (np.log(scored.predicted_price) - listings.log_price).where(is_test)
    np.testing.assert_allclose(scored.log_error, errors, atol=1e-9)
    baseline_error = (
        (listings.log_price[is_test] - past_log_prices[is_train].mean()).abs().median()
    )
    assert errors.abs().median() < 0.5 * baseline_error
    metadata = OutputFolder(spark, output_dir).notes
    assert metadata["median_test_error_of_mean"] == pytest.approx(
        baseline_error, rel=0.02
    )


def test_list_prices_and_test_labels_do_not_leak_into_predictions(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    before = predict_sale_prices(
        spark, made_up.write_tables(tmp_path, tables), test_from=2022
    )
    test_ids = {row.listing_no for row in before.where("role = 'test'").collect()}
    for listing in tables["listings"]:
        listing.update(listprice=1.0, assessedvaluation=2.0, taxes=3.0, daysonmarket=4)
        if listing["listing_no"] in test_ids:
            listing["salescloseprice"] = 5.0
    after = predict_sale_prices(
        spark, made_up.write_tables(tmp_path / "b", tables), test_from=2022
    )
    assert test_ids and before.where("predicted_price > 0").count() == len(
        tables["listings"]
    )
    assert_same_rows(after.drop("log_error"), before.drop("log_error"), tolerance=1e-6)


@pytest.mark.parametrize("tables", ["constant_dir", "empty_dir"])
def test_no_predictions_without_training_data(spark, request, tables):
    scored = predict_sale_prices(spark, request.getfixturevalue(tables))
    assert scored.where("role = 'train' OR predicted_price IS NOT NULL").isEmpty()
