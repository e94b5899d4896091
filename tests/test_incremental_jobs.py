"""Test that merge and streaming results are unaffected by batching, replays and interruptions."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from math import nan
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tablewright.catalog import get_job_sql
from tablewright.plans import loading
from tablewright.sources.outputs import OutputFolder
from tablewright.streaming import housing, ratings, runner
from tablewright.streaming.runner import Pace, deduplicate_stream
from tests import made_up
from tests.helpers import (
    Stop,
    assert_same_rows,
    executed_plan,
    finished_stages,
    to_sorted_rows,
    run_sql,
    settings,
    stopping,
    table,
)

MERGES = [
    (loading.merge_listing_updates, "listing_updates"),
    (loading.refresh_scaled_listings, "listing_updates"),
    (loading.merge_new_ratings, "rating_lines"),
]
STREAMS = [
    (housing.stream_listing_features, "listing_updates"),
    (housing.stream_feed_profile, "listing_updates"),
    (housing.stream_lender_gaps, "mortgage_reports"),
    (ratings.stream_current_ratings, "ratings"),
    (ratings.stream_monthly_movie_ratings, "ratings"),
]


@pytest.mark.parametrize(("job", "feed"), MERGES)
def test_merge_recovers_and_is_idempotent(
    spark, awkward_dir, tmp_path, output_dir, job, feed
):
    tables = made_up.make_edge_case_tables()
    odd_rows_dir, even_rows_dir = (
        made_up.write_tables(
            tmp_path / f"part{i}", {**tables, feed: tables[feed][i::2]}
        )
        for i in (1, 0)
    )
    job(spark, odd_rows_dir, output_dir)
    snapshot = OutputFolder(spark, output_dir)
    with stopping("before"), pytest.raises(Stop):
        job(spark, even_rows_dir, output_dir)
    assert OutputFolder(spark, output_dir).tables == snapshot.tables
    assert all(snapshot.read(name).count() for name in snapshot.tables)

    expected = run_sql(awkward_dir, get_job_sql(job))
    assert_same_rows(job(spark, even_rows_dir, output_dir), expected)
    assert_same_rows(job(spark, odd_rows_dir, output_dir), expected)


def test_updates_within_scaling_range_rewrite_only_changed_rows(
    spark, tmp_path, output_dir
):
    base_update = {
        "update_id": 1,
        "changed_at": datetime(2025, 1, 1),
        "withdrawn": False,
    }
    tables = {
        "listings": [{"listing_no": n, "daysonmarket": n} for n in range(5001)],
        "listing_updates": [{**base_update, "listing_no": 7, "daysonmarket": 2500}],
    }
    input_dir = made_up.write_tables(tmp_path / "input", tables)
    refreshed_df = loading.refresh_scaled_listings(spark, input_dir, output_dir)
    assert to_sorted_rows(refreshed_df.filter("listing_no = 7")) == [
        (7, 0.5, None, None)
    ]
    assert len(OutputFolder(spark, output_dir).tables["scaled_listings"]["parts"]) == 2


def test_user_indices_are_stable_across_loads(spark, tmp_path, output_dir):
    def load_batch(*user_years: tuple[int, int]) -> list[tuple]:
        rows = [
            {"userid": user_id, "rated_at": datetime(year, 1, 1)}
            for user_id, year in user_years
        ]
        input_dir = made_up.write_tables(tmp_path / "input", {"ratings": rows})
        return to_sorted_rows(
            loading.extend_user_dictionary(spark, input_dir, output_dir)
        )

    assert load_batch((9, 2022), (5, 2022), (3, 2023)) == [
        (3, 2, 2023),
        (5, 0, 2022),
        (9, 1, 2022),
    ]
    expected = [(1, 3, 2024), (3, 2, 2023), (5, 0, 2022), (9, 1, 2022)]
    assert load_batch((1, 2024), (9, 2020)) == expected
    assert load_batch() == expected
    assert OutputFolder(spark, output_dir).number == 3


@pytest.mark.parametrize(("job", "feed"), STREAMS)
def test_stream_recovers_from_batch_failures(
    spark, awkward_dir, tmp_path, output_dir, job, feed
):
    tables = made_up.make_edge_case_tables()
    rows = tables.pop(feed)
    input_dir = made_up.write_tables(tmp_path / "input", {**tables, feed: rows[::3]})
    trigger = Pace(files_per_batch=1)
    with stopping("after", "batch_id"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job(spark, input_dir, output_dir, pace=trigger)

    made_up.write_tables(tmp_path / "input", {feed: rows[1::3] + rows[2::3]}, n_files=2)
    with stopping("before", "batch_id"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job(spark, input_dir, output_dir, pace=trigger)

    result_df = job(spark, input_dir, output_dir, pace=trigger)
    assert OutputFolder(spark, output_dir).notes["batch_id"] == 2
    assert_same_rows(result_df, run_sql(awkward_dir, get_job_sql(job)))


def test_stream_can_start_before_any_file_has_arrived(spark, tmp_path, output_dir):
    (tmp_path / "ratings.parquet").mkdir()
    assert ratings.stream_monthly_movie_ratings(
        spark, str(tmp_path), output_dir
    ).isEmpty()
    made_up.write_tables(
        tmp_path, {"ratings": made_up.make_constant_tables()["ratings"]}
    )
    assert (
        ratings.stream_monthly_movie_ratings(spark, str(tmp_path), output_dir).count()
        == 1
    )


def test_running_stream_ingests_files_until_stopped(spark, tmp_path, output_dir):
    def add_rating_and_wait(user_id: int) -> None:
        row = {
            "userid": user_id,
            "movieid": 1,
            "rating": 3,
            "rated_at": datetime(2024, 1, 1),
        }
        staging_dir = made_up.write_tables(
            tmp_path / f"staged{user_id}", {"ratings": [row]}
        )
        (source_dir / f"{user_id}.parquet").hardlink_to(
            f"{staging_dir}/ratings.parquet/part-0.parquet"
        )
        deadline = time.monotonic() + 120
        while OutputFolder(spark, output_dir).number < user_id:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    source_dir = tmp_path / "ratings.parquet"
    source_dir.mkdir()
    job_args = spark, str(tmp_path), output_dir, Pace(interval="200 milliseconds")
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(ratings.stream_current_ratings, *job_args)
        try:
            add_rating_and_wait(1)
            add_rating_and_wait(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert stream_future.result().count() == 2


def test_partial_deduplication_runs_before_shuffle(spark):
    df = spark.range(3000).selectExpr(
        "id % 2 AS key", "if(id % 2 = 0, double('nan'), null) AS x"
    )
    deduplicated_df = deduplicate_stream(df, ["key"])
    assert_same_rows(deduplicated_df, [(0, nan), (1, None)])
    plan = executed_plan(deduplicated_df)
    assert "MapInArrow" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    ("earlier", "expected"),
    [
        ([], [(0, nan), (1, None)]),
        ([(0, nan), (2, 1.0)], [(1, None)]),
        ([(1, None)], [(0, nan)]),
    ],
)
def test_deduplication_with_known_row_count_uses_one_shuffle_and_bounded_partitions(
    spark, monkeypatch, earlier, expected
):
    monkeypatch.setattr(runner, "ROWS_PER_SORT", 700, raising=False)
    df = spark.range(3000).selectExpr(
        "id % 2 AS key", "if(id % 2 = 0, double('nan'), null) AS x"
    )
    seen_df = table(spark, "key bigint, x double", *earlier) if earlier else None
    deduplicated_df = deduplicate_stream(df, n_rows=3000 + len(earlier), seen=seen_df)
    plan = executed_plan(deduplicated_df)
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan
    assert "MapInArrow" in plan[plan.index("Exchange") :]
    assert deduplicated_df.rdd.getNumPartitions() == 5
    assert_same_rows(deduplicated_df, expected)


def append_ratings_file(base_dir: Path, *rows: tuple) -> str:
    """Append rows to the ratings table as a new file and return the base directory."""
    columns = ["userid", "movieid", "rating", "rated_at"]
    return made_up.write_tables(
        base_dir, {"ratings": [dict(zip(columns, row)) for row in rows]}
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_monthly_ratings_deduplicate_edge_cases_and_late_rows_without_state_store(
    spark, tmp_path, output_dir, monkeypatch, broadcast_bytes
):
    def ingest(*rows: tuple) -> list[tuple]:
        input_dir = append_ratings_file(tmp_path, *rows)
        monthly_df = ratings.stream_monthly_movie_ratings(spark, input_dir, output_dir)
        return to_sorted_rows(
            monthly_df.withColumn("month_start", monthly_df.month_start.cast("string"))
        )

    monkeypatch.setattr(ratings, "MAX_BROADCAST_BYTES", broadcast_bytes, raising=False)
    may = datetime(2024, 5, 31, 23, 59, 59)
    june = datetime(2024, 6, 1)
    far_future = 10**18
    valid_rows = [
        (1, 7, 3, may),
        (1, 7, 3, may),
        (1, 7, 2, None),
        (2, 7, 2, None),
        (1, 7, 1, far_future),
    ]
    invalid_rows = [
        (None, 7, 3, may),
        (1, None, 3, may),
        (1, 7, nan, may),
        (1, 7, None, may),
    ]
    assert ingest(*invalid_rows) == []
    baseline = ingest(*valid_rows, (1, 7, 4, june), (1, 8, 3.3, may))
    assert ingest() == ingest(*valid_rows) == baseline
    assert_same_rows(
        ingest(
            *valid_rows,
            *invalid_rows,
            (1, 7, 5, may),
            (2, 7, 2, None),
            (2, 8, 3.3, may),
        ),
        [
            (7, "2024-05-01", 2, 4.0, 2**0.5),
            (7, "2024-06-01", 1, 4.0, None),
            (7, "+33658-09-01", 1, 1.0, None),
            (7, None, 2, 2.0, 0.0),
            (8, "2024-05-01", 2, 3.3, 0.0),
        ],
    )
    assert not Path(output_dir, "_stream/state").exists()


def test_small_batch_does_not_shuffle_stored_ratings(spark, tmp_path, output_dir):
    rows = [
        (user_id, 7, 3, datetime(2024, 1 + user_id % 2, 1)) for user_id in range(4000)
    ]
    ratings.stream_monthly_movie_ratings(
        spark, append_ratings_file(tmp_path, *rows[1:]), output_dir
    )
    auto_broadcast_disabled = settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with auto_broadcast_disabled, finished_stages(spark) as stages:
        input_dir = append_ratings_file(tmp_path, rows[0], rows[2])
        monthly_df = ratings.stream_monthly_movie_ratings(spark, input_dir, output_dir)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert to_sorted_rows(monthly_df.select("n_ratings")) == [(2000,), (2000,)]


@pytest.mark.parametrize("intervals", [("1 second", None), (None, "1 second")])
def test_monthly_ratings_resume_with_different_trigger(
    spark, tmp_path, output_dir, monkeypatch, intervals
):
    monkeypatch.setattr(
        StreamingQuery, "awaitTermination", StreamingQuery.processAllAvailable
    )
    rated_at = datetime(2024, 1, 1)
    for user_id, interval in enumerate(intervals):
        input_dir = append_ratings_file(
            tmp_path, (9, 7, 3, rated_at), (user_id, 7, 3, rated_at)
        )
        trigger = Pace(interval=interval)
        monthly_df = ratings.stream_monthly_movie_ratings(
            spark, input_dir, output_dir, trigger
        )
    assert to_sorted_rows(monthly_df) == [(7, rated_at.date(), 3, 3.0, 0.0)]
    assert Path(output_dir, "_stream/state").exists() == bool(intervals[0])
