"""Tests for the command-line interface."""

import pytest

from starwright import cli
from starwright.jobs import all_jobs
from tests.support import assert_same_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job(spark, extracts_of, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    source = extracts_of(
        dim_products=[(10, 1, "cup", "home", "2020-01-01", "2020-12-31", "0")]
    )
    cli.main(["dim_products_as_of", source, "--day", "2020-06-01"])
    assert "cup" in capsys.readouterr().out
    cli.main(
        [
            "dim_products_as_of",
            source,
            "--day",
            "2020-06-01",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")).select("product_key"), [(10,)]
    )
