"""Tests for the CLI and the Spark session helpers."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from stationcast import cli
from stationcast.functions.clock import current_local_time
from stationcast.jobs import discover_jobs
from stationcast.session import shared_folder
from tests.support import make_timestamp, to_multiset, make_snapshot


def options(line):
    return cli.get_job_options(cli.build_parser().parse_args(line.split()))


def test_as_of_defaults_to_current_time():
    assert abs(options("now_all data")["as_of"] - current_local_time()) < timedelta(
        minutes=1
    )


@pytest.mark.parametrize(
    "line",
    [
        "",
        "no_such_job data",
        "top_features data --horizon six",
        "now_all data --seed 1",
    ],
)
def test_invalid_arguments_exit_with_usage_message(line, capsys):
    with pytest.raises(SystemExit):
        options(line)
    assert "usage: stationcast" in capsys.readouterr().err


def test_result_is_printed_or_written_to_output_path(
    spark, site, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    site.land(bike_snapshots=[make_snapshot(1, "stranger", make_timestamp("10:00"), 1)])
    cli.main(["orphan_snapshots", site.data_dir])
    assert "stranger" in capsys.readouterr().out
    cli.main(
        [
            "orphan_snapshots",
            site.data_dir,
            site.location,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [(1, "stranger", make_timestamp("10:00"))]
    )


@pytest.mark.parametrize(
    ("call", "message"),
    [
        (["stream_dedup"], "bike_snapshots.parquet does not exist"),
    ],
)
def test_expected_errors_exit_with_one_line_message(
    spark, site, monkeypatch, capsys, call, message
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*call, site.data_dir])
    assert exc_info.value.code != 0
    assert message in capsys.readouterr().err.splitlines()[-1]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert shared_folder(make_session("yarn", "hdfs:///scratch/")) == "hdfs:///scratch"
    assert Path(shared_folder(make_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session("yarn"))
