"""Test the command-line interface."""

import inspect

import pytest

from tablewright import cli
from tablewright.catalog import JOB_MODULES, get_all_jobs, get_module_jobs
from tablewright.plans.suggestions import review_user_recommendations
from tablewright.recommender.model import Settings
from tablewright.sources.outputs import OutputFolder


def test_jobs_have_unique_names_and_consistent_signatures():
    assert len(get_all_jobs()) == sum(
        len(get_module_jobs(module)) for module in JOB_MODULES
    )
    for job in get_all_jobs().values():
        assert list(inspect.signature(job).bind("session", "folder").arguments) == [
            "spark",
            "input_dir",
        ]


def test_list_and_describe_cover_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    list_output = capsys.readouterr().out
    for name in get_all_jobs():
        assert f"  {name} " in list_output
        assert cli.main(["describe", name]) == 0
    assert "--set settings.rank=10" in capsys.readouterr().out


def test_parse_options_converts_types():
    raw_options = ["users=7", "settings.rank=3", "settings.reg_param=0.5"]
    options = cli.parse_options(review_user_recommendations, raw_options)
    assert options == {"users": [7], "settings": Settings(rank=3, reg_param=0.5)}


@pytest.mark.parametrize(
    "option", ["colour=red", "users", "settings=3", "settings.rank=0"]
)
def test_invalid_option_exits_with_usage_error(option):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            ["run", "review_user_recommendations", "--input", "unused", "--set", option]
        )


def test_report_result_can_be_written_shown_and_exported(spark, small_dir, output_dir):
    command = ["run", "preview_listings", "--input", small_dir, "--output", output_dir]
    assert cli.main([*command, "--set", "n=3"]) == 0
    assert OutputFolder(spark, output_dir).read("preview_listings").count() == 3
    assert cli.main(["show", output_dir, "preview_listings"]) == 0
    assert cli.main(["show", output_dir, "another_table"]) == 1
    assert (
        cli.main(["export", output_dir, "preview_listings", f"{output_dir}-plain"]) == 0
    )
    assert spark.read.parquet(f"{output_dir}-plain").count() == 3


def test_missing_input_fails_with_a_message(spark, tmp_path, caplog):
    assert cli.main(["run", "clean_listings", "--input", str(tmp_path)]) == 1
    assert "listings.parquet" in caplog.text
