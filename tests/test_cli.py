"""Tests for the command-line interface."""

from fractions import Fraction

import pytest

from halfstar import cli


def run_cli(spark, *argv):
    cli.run_job(spark, **vars(cli.build_parser().parse_args(argv)))


def test_passes_options_to_job_and_saves_result(spark, small_dir, tmp_path):
    run_cli(
        spark,
        "top_movies",
        small_dir,
        "--n=3",
        "--min-raters=100",
        f"--save={tmp_path}/top",
    )
    saved = spark.read.parquet(f"{tmp_path}/top").collect()
    assert len(saved) == 3 and all(row.n_raters >= 100 for row in saved)


def test_parses_fraction_and_list_options():
    argv = ["full_analysis_run", "in", "--train-share=0.9", "--penalties", "1", "2.5"]
    options = cli.build_parser().parse_args(argv)
    assert (options.train_share, options.penalties) == (Fraction(9, 10), [1.0, 2.5])


def test_prints_result_by_default(spark, small_dir, capsys):
    run_cli(spark, "genre_reach", small_dir)
    assert "Film-Noir" in capsys.readouterr().out


def test_help_lists_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "full_analysis_run" in help_text and "stream_movie_stats" in help_text
    assert "write_ratings" not in help_text
