"""End-to-end tests for the CLI."""

import pytest

from eventlens.cli import build_parser, execute
from eventlens.plans import catalog
from eventlens.plans.traffic.hourly_table import HourlyTraffic
from tests.support import assert_matches_reference_sql, at, to_epoch_seconds, rows


@pytest.fixture
def run(spark):
    return lambda command: execute(spark, build_parser().parse_args(command.split()))


@pytest.fixture
def landing(tmp_path) -> str:
    (tmp_path / "in").mkdir()
    (tmp_path / "in/views.csv").write_text(
        "".join(f"1,{item},1,pv,{to_epoch_seconds(0)}\n" for item in (5, 6, 6))
    )
    return f"text:{tmp_path}/in"


def test_stream_applies_options_and_show_exports_output(spark, run, landing, tmp_path):
    path_args = (
        f"--source {landing} --output {tmp_path}/out --checkpoint {tmp_path}/state"
    )
    run(f"stream hot_items {path_args} --windows 2m/1m --n 1 --drain")
    run(f"show {tmp_path}/out/ranking --key window_end,rank --save {tmp_path}/export")
    assert rows(spark.read.parquet(f"{tmp_path}/export")) == [
        (at(60), 1, 6, 2),
        (at(120), 1, 6, 2),
    ]


def test_query_saves_result_and_writes_partitioned_table(
    spark, run, awkward_dir, tmp_path
):
    run(
        f"query order_timeout_backfill --data {awkward_dir} --output {tmp_path}/table --save {tmp_path}/result"
    )
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/result"), "order_timeout_backfill", awkward_dir
    )
    assert list(tmp_path.glob("table/event_date=*"))


def test_load_publish_and_merge(spark, run, landing, tmp_path, capsys):
    run(
        f"load --feed behavior_lines {landing} --output {tmp_path}/typed --delivery first --strict"
    )
    run(f"repair --output {tmp_path}/typed")
    run(f"compact {tmp_path}/typed/behavior_lines")
    run(
        f"publish --source {tmp_path}/typed/behavior_lines --topic {tmp_path}/topic --held-back {tmp_path}/held"
    )
    run(f"merge-traffic --source text:{tmp_path}/topic --table {tmp_path}/traffic")
    assert "published 3 records, held back 0 rows" in capsys.readouterr().out
    assert rows(HourlyTraffic(spark, f"{tmp_path}/traffic").read()) == [(at(0), 3, 1)]


@pytest.mark.parametrize(
    ("command", "names"),
    [("stream", catalog.get_streaming_jobs()), ("query", catalog.queries())],
)
def test_every_streaming_job_and_query_has_help(command, names, capsys):
    parser = build_parser()
    for args in ([command], *([command, name] for name in names)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert " ".join(args) in capsys.readouterr().out


def test_help_shows_defaults_in_cli_syntax(run, capsys):
    with pytest.raises(SystemExit):
        run("stream province_ranking --help")
    help_text = capsys.readouterr().out
    assert all(
        text in help_text
        for text in ("default: 1h/5s", "default: 0s", "{rolling,calendar_day,never}")
    )


def test_rejects_duration_without_unit(run, capsys):
    with pytest.raises(SystemExit):
        run("stream page_views --source in --output out --checkpoint state --wait 5")
    assert "invalid duration value" in capsys.readouterr().err
