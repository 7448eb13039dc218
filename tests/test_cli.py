from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.builders import append_file, timestamp_at, body, stored, write_tables
from tillwatch.catalog import all_jobs
from tillwatch.cli import main
from tillwatch.runtime.workspace import shared_folder


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines] == sorted(all_jobs())


def test_run_command_writes_job_output(spark, data_dirs, tmp_path):
    output = str(tmp_path / "top")
    main(
        [
            "run",
            "top_five_products",
            "--data",
            data_dirs["tiny"],
            "--output",
            output,
            "--format",
            "json",
        ]
    )
    assert spark.read.json(output).count() == 5


@pytest.mark.parametrize("options, folders_left", [([], 0), (["--keep-work"], 1)])
def test_run_command_removes_work_dirs_unless_keep_work_is_set(
    spark, data_dirs, options, folders_left
):
    before = set(Path(shared_folder(spark)).glob("*/orders-*"))
    main(["run", "order_store_setup", "--data", data_dirs["tiny"], *options])
    after = set(Path(shared_folder(spark)).glob("*/orders-*"))
    assert (len(after - before), len(before - after)) == (folders_left, 0)


def test_shop_commands_end_to_end(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data",
        order_requests=[
            (1, timestamp_at(0), body(order_id="before")),
            (2, timestamp_at(0), body(order_id="fourth", user_id="busy")),
        ],
        stored_orders=[stored("taken over", product="Old stock")],
        velocity_states=[("busy", f"[3, {timestamp_at(-5).timestamp()}]")],
    )
    shop_args = ["--shop", str(tmp_path / "shop")]

    def run_cli(*args):
        capsys.readouterr()
        main([*args, *shop_args])
        return capsys.readouterr().out

    main(
        [
            "flow",
            "--once",
            "--start-from",
            "stored_orders",
            "velocity_states",
            "--data",
            data_dir,
            *shop_args,
        ]
    )
    assert "'status': 'updated'" in run_cli("risk", "block", "CR")
    with pytest.raises(SystemExit, match="Rejected"):
        main(["risk", "block", "CRI", *shop_args])
    append_file(
        data_dir, "order_requests", [(3, datetime.now(UTC), body(order_id="after"))]
    )
    main(
        [
            "flow",
            "--once",
            "--batch-rows",
            "1",
            "--live-totals",
            "--data",
            data_dir,
            *shop_args,
        ]
    )

    assert "commit=000000000000-base" in run_cli("compact")
    dashboard_output = run_cli("dashboard")
    assert "Costa Rica" in dashboard_output and "FRAUDE BLOQUEADO" in dashboard_output
    sql_output = run_cli(
        "sql", "select order_id || ' is ' || status as verdict from orders"
    )
    assert all(
        text in sql_output
        for text in ("before is APPROVED", "fourth is BLOCKED", "after is BLOCKED")
    )
    assert "Old stock" in run_cli("snapshot", "analytics_by_product")
    assert "Old stock" in run_cli("order", "taken over")


def test_every_job_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in all_jobs() if f"`{name}`" not in docs_text] == []
