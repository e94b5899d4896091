"""Test the command-line interface for the text jobs."""

from tablewright.catalog import get_module_jobs
from tablewright.llm import queries
from tablewright.llm.__main__ import main
from tablewright.sources.outputs import OutputFolder
from tests.llm.corpus import read_sample_table


def test_every_text_job_is_listed_and_described(capsys):
    assert main(["list"]) == 0
    list_output = capsys.readouterr().out
    for name in get_module_jobs(queries):
        assert f"  {name} " in list_output
        assert main(["describe", name]) == 0
    assert "--set settings.threshold=0.8" in capsys.readouterr().out


def test_run_applies_options_and_writes_result(spark, small_dir, output_dir):
    command = [
        "run",
        "count_document_tokens",
        "--input",
        small_dir,
        "--output",
        output_dir,
    ]
    assert main([*command, "--set", "limit=100"]) == 0
    token_counts = (
        OutputFolder(spark, output_dir).read("count_document_tokens").collect()
    )
    assert len(token_counts) == len(read_sample_table(small_dir, "documents"))
    assert all(row.over_limit == (row.n_tokens > 100) for row in token_counts)
