import json
from datetime import timedelta

import pytest

from tests.builders import NAN, timestamp_at, frame, stored
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.routes import sliced
from tillwatch.operators.audits import (
    reconcile_snapshots,
    find_stale_snapshots,
    count_integrity_violations,
)
from tillwatch.operators.dashboard import (
    ALL,
    compute_kpis,
    live_table,
    format_panel,
    filter_orders,
)
from tillwatch.operators.snapshots import recent_entries, snapshot_entries
from tillwatch.plans.dashboard import (
    dashboard_filtered_orders,
    dashboard_panel_documents,
    snapshot_refresh,
)
from tillwatch.plans.reports import top_products_per_country
from tillwatch.schemas import (
    BY_COUNTRY,
    BY_PRODUCT,
    BY_STATUS,
    RECENT_ORDERS,
    SNAPSHOT_COLUMNS,
    STORED_ORDER,
)
from tillwatch.sources.replaced_table import RETAINED_VERSIONS, SnapshotStore
from tillwatch.sources.reports import ReportArchive
from tillwatch.sources.tables import read_table
from tillwatch.streaming.refresh import SnapshotRefresher

ORDERS = [
    stored("a", country="MX", amount=100.0, time=timestamp_at(0).isoformat()),
    stored("b", country="US", amount=49_900.0, time=timestamp_at(-3600).isoformat()),
    stored(
        "c", country=None, amount=None, product=None, time=timestamp_at(-1).isoformat()
    ),
    stored(
        "d",
        country="MX",
        amount=NAN,
        status="BLOCKED",
        time="2026-03-25T10:29:00+14:00",
    ),
]


@pytest.fixture
def orders(spark):
    return frame(spark, ORDERS, STORED_ORDER)


@pytest.fixture
def snapshots(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path))


def test_snapshots_are_empty_before_first_refresh(snapshots):
    for name, columns in SNAPSHOT_COLUMNS.items():
        assert (
            tuple(snapshots.serve(name).columns),
            snapshots.serve(name).count(),
        ) == (columns, 0)


def test_refresh_publishes_json_without_nulls_and_reports_counts(
    orders, snapshots, tmp_path
):
    report = SnapshotRefresher(lambda: orders, snapshots).refresh()
    assert (report.countries, report.products, report.orders) == (3, 2, 4)
    assert report.elapsed_ms > 0
    assert [row.country_code for row in snapshots.serve(BY_COUNTRY).collect()] == [
        "US",
        "MX",
        None,
    ]
    assert_same_rows(snapshots.serve(RECENT_ORDERS).drop("row_no"), ORDERS)
    lines = [
        line
        for file in tmp_path.glob(f"*/*={BY_PRODUCT}/*.json")
        for line in file.read_text().splitlines()
    ]
    assert {"total_orders": 1, "row_no": 2} in map(json.loads, lines)


def test_refresh_loop_replaces_snapshots_and_skips_failed_cycles(
    orders, snapshots, tmp_path
):
    input_dfs = [
        orders,
        orders.selectExpr("raise_error('unreadable') as order_id"),
        *[orders.limit(1)] * 4,
    ]
    served_counts = []

    def read_orders():
        served_counts.append(snapshots.serve(RECENT_ORDERS).count())
        return input_dfs.pop(0)

    SnapshotRefresher(read_orders, snapshots).run(interval_seconds=0, cycles=6)
    assert served_counts == [0, 4, 4, 1, 1, 1]
    assert len(list(tmp_path.glob("commit=*"))) == RETAINED_VERSIONS


def test_corrupt_snapshot_raises_on_read(orders, snapshots, tmp_path):
    SnapshotRefresher(lambda: orders, snapshots).refresh()
    # Simulate corruption with a deliberately truncated JSON file.
    (next(tmp_path.glob(f"*/*={BY_STATUS}")) / "damaged.json").write_text(
        '{"status": "APP'
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        snapshots.serve(BY_STATUS).collect()


def test_stale_snapshots_and_duplicate_keys_fail_audits(orders):
    checks_df = reconcile_snapshots(
        snapshot_entries(orders.where("order_id <> 'a'")), orders
    )
    assert [row.passed for row in checks_df.collect()] == [False] * 3
    violations_df = count_integrity_violations(
        orders.union(orders.where("order_id > 'b'"))
    ).where("check_name = 'duplicate_key'")
    assert collect_rows(violations_df) == [("duplicate_key", 4, False, "c")]


@pytest.mark.parametrize(
    "published, actual, is_stale",
    [
        (1e15, 1e15 + 0.5, False),
        (NAN, NAN, False),
        (1e15, 1.0001e15, True),
        (5.0, 5.02, True),
        (5.0, NAN, True),
    ],
)
def test_staleness_check_tolerates_only_rounding_error(
    spark, published, actual, is_stale
):
    published_df, current_df = (
        frame(spark, [stored("a", amount=amount)], STORED_ORDER)
        for amount in (published, actual)
    )
    assert (
        find_stale_snapshots(snapshot_entries(published_df), current_df).isEmpty()
        != is_stale
    )


@pytest.mark.parametrize("drift, passed", [(19_000.0, True), (21_000.0, False)])
def test_reconciliation_tolerance_scales_with_offsetting_amounts(spark, drift, passed):
    tables = (
        [stored("a", amount=1e15 + delta), stored("b", amount=-1e15)]
        for delta in (0.0, drift)
    )
    published_df, current_df = (frame(spark, rows, STORED_ORDER) for rows in tables)
    checks_df = reconcile_snapshots(snapshot_entries(published_df), current_df).select(
        "snapshot_name", "passed"
    )
    assert_same_rows(
        checks_df, [(BY_COUNTRY, passed), (BY_PRODUCT, passed), (BY_STATUS, True)]
    )


@sliced
def test_recent_entries_pushes_down_timestamp_bound_on_large_tables(
    spark, data_dirs, orders
):
    assert "GreaterThanOrEqual(timestamp_text" in get_physical_plan(
        recent_entries(read_table(spark, data_dirs["tiny"], "stored_orders"))
    )
    undated_df = frame(spark, [("e", *[None] * 6)], STORED_ORDER)
    assert [
        row.order_id
        for row in recent_entries(orders.union(undated_df)).orderBy("row_no").collect()
    ] == list("dacbe")


def test_kpi_colours_change_at_thresholds(orders):
    kpis_df = compute_kpis(snapshot_entries(orders))
    assert_same_rows(kpis_df, [(50_000.0, 4, 3, 2, 4, NAN, "yellow", "green", "green")])


def test_panels_use_display_labels_and_headers(orders):
    entries_df = snapshot_entries(orders)
    headers = [
        "Fecha/Hora",
        "ID Pedido",
        "ID Usuario",
        "País",
        "Producto",
        "Monto",
        "Estado",
    ]
    assert format_panel(entries_df, RECENT_ORDERS).columns == headers
    assert collect_rows(format_panel(entries_df, BY_COUNTRY)) == [
        ("USA", 49_900.0),
        ("México", 100.0),
        (None, None),
    ]
    assert collect_rows(format_panel(entries_df, BY_STATUS)) == [
        ("Aprobada", 3),
        ("Fraude Bloqueado", 1),
    ]


def test_panel_documents_match_published_metrics(spark, data_dirs):
    def extract_metric(row):
        document = json.loads(row.document)
        assert None not in document.values()
        return next(
            (
                float(document[name])
                for name in ("Revenue", "Monto", "Total Órdenes")
                if name in document
            ),
            None,
        )

    documents = [
        (*row[:3], extract_metric(row))
        for row in dashboard_panel_documents(spark, data_dirs["sample"]).collect()
    ]
    published_df = snapshot_refresh(spark, data_dirs["sample"])
    metrics_df = published_df.selectExpr(
        "snapshot_name", "item", "row_no", "coalesce(amount, total_orders)"
    )
    assert_same_rows(metrics_df, documents)


def test_live_table_filters_by_any_column(orders):
    filtered_df = live_table(
        recent_entries(orders),
        {"amount_band": ["yellow", None], "status_label": ["APROBADO"]},
    )
    assert_same_rows(filtered_df.select("order_id", "rows_shown"), [("a", 2), ("c", 2)])


@pytest.mark.parametrize(
    "selection, expected",
    [
        ({}, "abcd"),
        ({"countries": ["MX"]}, "ad"),
        ({"countries": "US"}, "b"),
        ({"countries": ALL, "status": "BLOCKED"}, "d"),
        ({"time_range": "5m"}, "acd"),
        ({"time_range": timedelta(seconds=1)}, "ac"),
        ({"countries": []}, ""),
    ],
)
def test_filters_orders_by_country_status_and_time_range(orders, selection, expected):
    filtered_df = filter_orders(orders, as_of=timestamp_at(0), **selection)
    assert "".join(sorted(row.order_id for row in filtered_df.collect())) == expected


def test_filters_are_pushed_down_to_scan(spark, data_dirs):
    plan = get_physical_plan(dashboard_filtered_orders(spark, data_dirs["tiny"]))
    pushed_filters = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert all(
        predicate in pushed_filters
        for predicate in (
            "In(country_code",
            "EqualTo(status",
            "GreaterThanOrEqual(timestamp_text",
        )
    )


def test_top_products_prunes_columns_and_limits_before_final_shuffle(spark, data_dirs):
    plan = get_physical_plan(top_products_per_country(spark, data_dirs["tiny"]))
    assert (
        "struct<country_code:string,product:string,amount:double,status:string>" in plan
    )
    assert "row_number(), 5, Partial" in plan


def test_report_archive_records_name_duration_and_row_count(spark, tmp_path):
    archive = ReportArchive(spark, str(tmp_path))
    for row_count in (3, 0):
        assert (
            archive.run({"numbers": f"select id from range({row_count})"})[
                "numbers"
            ].count()
            == row_count
        )
    runs = archive.runs.read().orderBy("row_count").collect()
    assert [(run.name, run.row_count) for run in runs] == [
        ("numbers", 0),
        ("numbers", 3),
    ]
    assert all(
        run.elapsed_ms > 0
        and spark.read.parquet(run.result_path).count() == run.row_count
        for run in runs
    )
