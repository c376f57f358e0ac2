"""Tests for the command-line interface."""

import pytest

from clickweir.cli import build_parser, main
from clickweir.functions.times import MINUTE, SECOND
from clickweir.jobs import BATCH_JOBS, STREAMING_JOBS
from clickweir.queries import visitors
from clickweir.sources.tables import Output
from tests.support import assert_same_rows


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for job in BATCH_JOBS + STREAMING_JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert "--output" in capsys.readouterr().out


def test_parses_duration_options_and_applies_defaults():
    options = build_parser().parse_args(
        ["order_status_stream", "--orders", "in", "--output", "out", "--within", "5m"]
    )
    assert (options.within, options.grace, options.disorder) == (
        5 * MINUTE,
        3 * SECOND,
        3 * SECOND,
    )
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(
            ["hot_items", "--behavior", "in", "--output", "out", "--size", "soon"]
        )


@pytest.mark.parametrize(
    "command", [["order_timeout"], ["order_timeout_stream", "--mode", "finish"]]
)
def test_csv_input_writes_separate_tables_and_rerun_is_idempotent(
    spark, tmp_path, capsys, command
):
    (tmp_path / "orders.csv").write_text(
        "1,create,,100\n1,pay,t,159\n2,create,,100\n2,pay,u,160\n"
    )
    output = Output(spark, str(tmp_path / "out"))
    path_args = [
        "--orders",
        str(tmp_path / "orders.csv"),
        "--output",
        output.folder.path,
    ]
    for _ in range(2):
        main([*command, *path_args, "--input-format", "text", "--within", "1m"])
    assert_same_rows(output.read("paid").select("order_id", "pay_ts"), [(1, 159)])
    assert_same_rows(
        output.read("timeouts").select("order_id", "timeout_ts"), [(2, 160)]
    )
    main(["show", "--table", f"{output.folder.path}/timeouts"])
    assert "|timeout|" in capsys.readouterr().out


def test_backfill_filters_by_date_range(spark, tmp_path):
    (tmp_path / "views.csv").write_text(
        "1,5,1,pv,86399\n2,5,1,pv,86400\n3,5,1,pv,172800\n"
    )
    path_args = [
        "--behavior",
        str(tmp_path / "views.csv"),
        "--output",
        str(tmp_path / "out"),
    ]
    main(
        [
            "unique_visitors",
            *path_args,
            "--input-format",
            "text",
            "--since",
            "1970-01-02",
            "--until",
            "1970-01-03",
        ]
    )
    assert_same_rows(
        Output(spark, str(tmp_path / "out")).read("unique_visitors"), [(90_000, 1)]
    )


def test_multi_output_job_writes_all_tables(spark, odd_dir, tmp_path):
    main(
        [
            "visitor_sketch_rollup",
            "--behavior",
            f"{odd_dir}/behavior_log.parquet",
            "--output",
            str(tmp_path),
        ]
    )
    output = Output(spark, str(tmp_path))
    assert output.read("sketches").columns == ["hour_start", "sketch"]
    assert_same_rows(
        output.read("visitors"), visitors.visitor_sketch_rollup(spark, odd_dir)
    )
