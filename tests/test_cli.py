"""Tests for the command-line interface."""

import inspect

import pytest

from shelfstat import cli
from shelfstat.sources.tables import table_path


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        cli.run_command(spark, cli.build_parser().parse_args(list(map(str, args))))
        return capsys.readouterr().out

    return run_cli


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_has_help_and_matches_job_signature(name, capsys):
    command = cli.COMMANDS[name]
    parser = cli.build_parser()
    with pytest.raises(SystemExit):
        parser.parse_args([name, "--help"])
    assert command.arguments[0].upper() in capsys.readouterr().out

    values = command.values(
        parser.parse_args([name, *["row_count"] * len(command.arguments)])
    )
    job_kwargs = {
        key: value
        for key, value in values.items()
        if key not in cli.STREAM_SOURCE_PARAMS
    }
    inspect.signature(command.job).bind("session", **job_kwargs)


def test_options_are_passed_to_job_and_results_can_be_saved(
    spark, run, odd_dir, tmp_path
):
    catalog_dir = tmp_path / "catalog"
    output_dir = tmp_path / "saved"
    raw_path = table_path(odd_dir, "raw_books")
    assert not run("clean", raw_path, tmp_path, "--min-votes=2000", "--show=0")
    assert "true" in run(
        "sql", catalog_dir, "SELECT min(rating_people) >= 2000 FROM books"
    )
    assert "小说" in run("stream-categories", catalog_dir, tmp_path / "live")
    run("query", "row_count", odd_dir, "--save", output_dir)
    assert spark.read.parquet(str(output_dir)).first().total == 400
