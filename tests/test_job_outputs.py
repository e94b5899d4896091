"""Test the tables and metadata that batch jobs write in addition to their return values."""

from pathlib import Path

from tablewright.plans import (
    cleaning,
    cleaning_sql,
    enrichment,
    enrichment_sql,
    features,
    loading,
    mortgages,
    rating_data,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import load_table
from tests import made_up
from tests.helpers import assert_same_rows, to_sorted_rows, run_sql


def test_cleaning_is_idempotent_and_drops_sparse_columns(
    spark, awkward_dir, output_dir
):
    cleaning.clean_listings(spark, awkward_dir, output_dir)
    result_df = cleaning.clean_listings(spark, awkward_dir, output_dir)
    output = OutputFolder(spark, output_dir)
    written_df = output.read("clean_listings")
    assert_same_rows(written_df.select(result_df.columns), result_df)
    assert "city" in written_df.columns and "pooldescription" not in written_df.columns
    assert "pooldescription" in output.notes["dropped_columns"]
    assert output.read("mortgage_values").count() == 6
    counts = to_sorted_rows(run_sql(awkward_dir, cleaning_sql.CLEANING_ROW_COUNTS))
    assert output.notes["rows_before_mortgage_filter"] == counts[0][2]
    assert output.notes["rows_after_mortgage_filter"] == counts[0][3]
    assert output.notes["yearbuilt_skewness"] < 0


def test_enrichment_metrics_match_join_audits(spark, awkward_dir, output_dir):
    enrichment.enrich_walk_scores(spark, awkward_dir, output_dir)
    output = OutputFolder(spark, output_dir)
    _, rounded, unrounded = to_sorted_rows(
        run_sql(awkward_dir, enrichment_sql.JOIN_COVERAGE_AUDIT)
    )
    *_, longitude_fanout = to_sorted_rows(
        run_sql(awkward_dir, enrichment_sql.JOIN_FANOUT_AUDIT)
    )
    assert output.notes == {
        "rows_with_score": rounded[4],
        "rows_without_score": rounded[3],
        "rows_without_score_if_unrounded": unrounded[3],
        "rows_if_joined_on_longitude": longitude_fanout[2],
    }
    input_columns = load_table(spark, awkward_dir, "listings").columns
    assert output.read("enriched_listings").columns == [
        *input_columns,
        "walkscore",
        "is_matched",
    ]


def test_feature_table_has_input_columns_flags_and_vectors(
    spark, awkward_dir, output_dir
):
    features.build_listing_features(spark, awkward_dir, output_dir)
    output = OutputFolder(spark, output_dir)
    written_df = output.read("listing_features")
    listings_df = load_table(spark, awkward_dir, "listings")
    assert_same_rows(written_df.select(listings_df.columns), listings_df)
    garage_columns = output.read("garage_columns").collect()
    vector_size = output.read("school_districts").count() - 1
    for row in written_df.collect():
        tokens = (
            [] if row.garagedescription is None else row.garagedescription.split(", ")
        )
        assert {
            entry.token for entry in garage_columns if row[entry.column_name]
        } == set(tokens)
        if row.school_index is not None:
            assert list(row.school_vector) == [
                i == row.school_index for i in range(vector_size)
            ]
    correlated_features = [
        record["feature"] for record in output.notes["price_correlations"]
    ]
    assert correlated_features == ["acres", "foundationsize", "yard_size"]
    assert output.notes["bath_rate"]["n_values"] > 0


def test_drop_sparse_columns_is_idempotent(spark, awkward_dir, tmp_path):
    expected_df = cleaning.drop_sparse_columns(
        spark, awkward_dir, str(tmp_path / "out"), ["listings"]
    )
    pruned_df = OutputFolder(spark, str(tmp_path / "out")).read("listings")
    pruned_df.write.parquet(str(tmp_path / "listings.parquet"))
    assert_same_rows(
        cleaning.drop_sparse_columns(spark, str(tmp_path), tables=["listings"]),
        expected_df,
    )


def test_scaling_can_keep_input_columns(spark, awkward_dir):
    scaled_df = features.scale_min_max(spark, awkward_dir, ["acres"], originals=True)
    assert scaled_df.columns == [
        *load_table(spark, awkward_dir, "listings").columns,
        "scaled_acres",
    ]


def test_saved_transforms_apply_without_listings_table(
    spark, awkward_dir, tmp_path, output_dir
):
    expected_df = features.apply_saved_transforms(spark, awkward_dir, output_dir)
    tables = {"listing_updates": made_up.make_edge_case_tables()["listing_updates"]}
    updates_dir = made_up.write_tables(tmp_path / "feed", tables)
    assert_same_rows(
        features.apply_saved_transforms(spark, updates_dir, output_dir), expected_df
    )


def test_listings_are_written_unchanged_and_partitioned_by_year(
    spark, awkward_dir, output_dir
):
    loading.load_listings_by_year(spark, awkward_dir, output_dir)
    output = OutputFolder(spark, output_dir)
    listings_df = load_table(spark, awkward_dir, "listings")
    written_dfs = [
        output.read(name).select(listings_df.columns)
        for name in ("listings", "quarantine")
    ]
    assert_same_rows(written_dfs[0].union(written_dfs[1]), listings_df)
    assert list(Path(output_dir).glob("listings/*/list_year=2021/*.parquet"))


def test_quarantine_preserves_raw_lines(spark, awkward_dir, output_dir):
    for _ in range(2):
        loading.load_rating_lines(spark, awkward_dir, output_dir)
    output = OutputFolder(spark, output_dir)
    lines_df = load_table(spark, awkward_dir, "rating_lines")
    assert_same_rows(
        output.read("quarantine").select("line_id", "raw_line"),
        lines_df.join(output.read("ratings"), "line_id", "left_anti"),
    )


def test_distinct_gaps_are_reported(spark, awkward_dir, output_dir):
    gaps_df = mortgages.mortgage_report_gaps(spark, awkward_dir, output_dir)
    gaps = {gap for (gap,) in to_sorted_rows(gaps_df.select("days_between_report"))}
    assert OutputFolder(spark, output_dir).notes["distinct_gaps"] == sorted(
        gaps - {None}
    )


def test_dictionary_encoding_round_trips_ids(spark, awkward_dir, output_dir):
    encoded_df = rating_data.encode_ratings(spark, awkward_dir, output_dir)
    output = OutputFolder(spark, output_dir)
    decoded_df = (
        encoded_df.drop("userid", "movieid")
        .join(output.read("user_dictionary"), "user_index", "left")
        .join(output.read("movie_dictionary"), "movie_index", "left")
    )
    ratings_df = load_table(spark, awkward_dir, "ratings")
    assert_same_rows(decoded_df.select(ratings_df.columns), ratings_df)


def test_keyless_splits_match_flags_and_preserve_all_rows(
    spark, awkward_dir, output_dir
):
    flagged_df = rating_data.sample_and_split_rating_log(spark, awkward_dir, output_dir)
    assert_same_rows(
        flagged_df.drop("in_sample", "is_train"), run_sql(awkward_dir, "FROM ratings")
    )
    output = OutputFolder(spark, output_dir)
    for name, predicate in {
        "sample": "in_sample",
        "train": "is_train",
        "test": "NOT is_train",
    }.items():
        assert 0 < output.read(name).count() < flagged_df.count()
        assert_same_rows(output.read(name), flagged_df.filter(predicate))
