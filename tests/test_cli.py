"""Tests for the command-line interface."""

import shutil

import pytest

from erario.cli import get_commands, main
from erario.sources.store import TableStore
from tests.support import assert_tables_equal, run_sql_definition, to_tuples


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_commands())


def test_job_writes_output_table(spark, messy, tmp_path):
    main(["government_level_distribution", messy, "--output-dir", str(tmp_path)])
    stored_df = TableStore(spark, str(tmp_path)).read("government_level_distribution")
    assert_tables_equal(
        stored_df, run_sql_definition("government_level_distribution", messy)
    )


def test_parameters_are_exposed_as_cli_options(spark, built, tmp_path):
    main(
        ["threshold_sweep", built, "--thresholds", "2", "3", "--save-to", str(tmp_path)]
    )
    stored_df = TableStore(spark, str(tmp_path)).read("threshold_sweep")
    assert sorted(to_tuples(stored_df, "threshold")) == [(2,), (3,)]


def test_stream_ingests_files_from_landing_dir(spark, messy, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    shutil.copy(f"{messy}/tax_filings.parquet", landing_dir)
    main(
        ["stream_tax_restatements", str(landing_dir), messy, "--output-dir", output_dir]
    )
    stored_df = TableStore(spark, output_dir).read("resolved_tax")
    assert_tables_equal(stored_df, run_sql_definition("stream_tax_restatements", messy))
