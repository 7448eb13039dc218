from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.builders import timestamp_at, event, frame, message, raw_message, stored
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.routes import (
    parametrize_join_strategy,
    parametrize_slicing,
    no_partition_coalescing,
)
from tillwatch.operators.messages import decode_orders
from tillwatch.plans.storage import order_store_bucket_balance, order_store_setup
from tillwatch.runtime.folders import Folder
from tillwatch.runtime.overlap import meanwhile
from tillwatch.runtime.workspace import materialize, shared_folder, temporary_steps
from tillwatch.schemas import (
    LONG,
    MESSAGE,
    ORDER_EVENT,
    RISK_FLAG,
    RISK_UPDATE,
    STORED_ORDER,
    TEXT,
    build_schema,
)
from tillwatch.sources.commits import Commits
from tillwatch.sources.keyed_table import BUCKET, KeyedTable
from tillwatch.sources.logs import AppendLog, Quarantine, FileQueue
from tillwatch.sources.order_store import OrderStore, migrate_to_strict_schema
from tillwatch.sources.risk_list import RiskList
from tillwatch.sources.tables import read_table

ITEM_SCHEMA = build_schema(key=TEXT, version=LONG, value=TEXT)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **options: KeyedTable(
        spark,
        str(tmp_path),
        ITEM_SCHEMA,
        ["key"],
        version=["version"],
        buckets=3,
        **options,
    )


def items(spark, *rows):
    return frame(spark, rows, ITEM_SCHEMA)


def current(table):
    return sorted(collect_rows(table.read().drop(BUCKET)))


@parametrize_join_strategy
def test_upsert_keeps_highest_version_regardless_of_arrival_order(
    spark, open_table, join
):
    table = open_table()
    table.create(items(spark, ("a", None, "loaded"), ("b", None, "loaded")))
    table.upsert(items(spark, ("a", 5, "new"), ("a", 4, "older"), ("c", 1, "first")))
    assert table.compact()
    table.upsert(items(spark, ("a", 3, "redelivered"), ("c", 1, "corrected")))
    assert current(table) == [
        ("a", 5, "new"),
        ("b", None, "loaded"),
        ("c", 1, "corrected"),
    ]


def test_create_skips_existing_table(spark, open_table):
    assert open_table().create(items(spark, ("a", 1, "kept")))
    assert not open_table().create(items(spark, ("b", 1, "ignored")))
    assert current(open_table()) == [("a", 1, "kept")]


def test_failed_upsert_leaves_no_partial_output(spark, open_table, tmp_path):
    table = open_table()
    table.create()
    with pytest.raises(Exception, match="key must not be null"):
        table.upsert(items(spark, ("a", 1, "fine"), (None, 1, "no key")))
    assert current(table) == []
    assert len(list(tmp_path.iterdir())) == 1


def test_retried_batch_is_applied_once(spark, open_table):
    open_table(compact_after=1).upsert(items(spark, ("a", 1, "first try")), "batch-7")
    open_table().upsert(items(spark, ("a", 1, "second try")), "batch-7")
    assert current(open_table()) == [("a", 1, "first try")]


def test_lookup_prunes_bucket_partitions(spark, open_table):
    table = open_table()
    table.create(items(spark, *((f"k{i}", 1, "old") for i in range(30))))
    table.upsert(items(spark, ("k7", 2, "new")))
    result_df = table.look_up("k7")
    assert [row.value for row in result_df.collect()] == ["new"]
    assert "PartitionFilters: [isnotnull(bucket_no" in get_physical_plan(result_df)


def test_interrupted_compaction_leaves_table_unchanged(
    spark, open_table, tmp_path, monkeypatch
):
    table = open_table()
    table.create(items(spark, ("a", 1, "old"), ("b", 1, "old")))
    table.upsert(items(spark, ("a", 2, "new")))
    rows_before = current(table)

    def write_then_crash(self, name, writer):
        writer.save(f"{self.path}/_staging-abandoned")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Commits, "add", write_then_crash)
        table.compact()
    assert current(table) == rows_before
    assert table.versions().count() == 3

    assert table.compact()
    assert (current(table), table.versions().count()) == (rows_before, 2)
    assert_same_rows(
        table.as_last_compacted().select("key", "versions_removed"),
        [("a", 1), ("b", 0)],
    )
    assert not table.compact()


def test_compaction_preserves_concurrent_upsert(spark, open_table, monkeypatch):
    table, original_add = open_table(), Commits.add
    table.upsert(items(spark, ("a", 1, "old"), ("b", 1, "old")))

    def upsert_then_add(commits, name, writer):
        if name.endswith("base"):
            table.upsert(items(spark, ("a", 1, "meanwhile")), "another")
        original_add(commits, name, writer)

    monkeypatch.setattr(Commits, "add", upsert_then_add)
    assert open_table().compact()
    assert current(table) == [("a", 1, "meanwhile"), ("b", 1, "old")]
    (unused_folder,) = table.unused_folders()
    assert not any(unused_folder in file for file in table.versions().inputFiles())


def test_table_is_compacted_after_doubling_in_size(spark, open_table):
    table = open_table()
    table.create()
    table.upsert(items(spark, *((f"k{i}", 1, "first") for i in range(30))))
    assert table.compact_if_doubled()
    table.upsert(items(spark, ("k1", 2, "second")))
    assert not table.compact_if_doubled()


def test_writer_deletes_only_its_own_obsolete_commits(spark, open_table, tmp_path):
    open_table().create(items(spark, ("a", 0, "from an earlier run")))
    existing_commits = set(tmp_path.glob("commit=*"))
    table = open_table(compact_after=2, reader_seconds=0)
    for version in range(1, 9):
        table.upsert(items(spark, ("b", version, "newest")))
    assert current(table) == [("a", 0, "from an earlier run"), ("b", 8, "newest")]
    assert existing_commits < set(tmp_path.glob("commit=*"))
    assert len(list(tmp_path.glob("commit=*"))) <= 6


def test_reader_snapshot_remains_valid_across_compactions(spark, open_table):
    table = open_table(compact_after=2)
    table.upsert(items(spark, ("a", 0, "as first seen")))
    snapshot_df = table.read().drop(BUCKET)
    for version in range(1, 7):
        table.upsert(items(spark, ("a", version, "newer")))
    assert collect_rows(snapshot_df) == [("a", 0, "as first seen")]


def test_small_batches_are_merged_without_rewriting_large_base(spark, open_table):
    table = open_table(compact_after=3)
    table.create(
        spark.range(5000)
        .select(F.col("id").alias("key"), F.lit(0), F.uuid())
        .toDF(*ITEM_SCHEMA.names)
    )
    for version in range(1, 11):
        table.upsert(
            items(spark, (str(version % 4), version, "new")), f"batch-{version}"
        )
        assert table.has(f"batch-{version}")
    commits = {
        row.commit for row in table.versions().select("commit").distinct().collect()
    }
    assert "000000000000-base" in commits and len(commits) <= 3
    assert len(current(table)) == 5000
    assert [row[:2] for row in current(table) if row[2] == "new"] == [
        ("0", 8),
        ("1", 9),
        ("2", 10),
        ("3", 7),
    ]


def test_read_for_pushes_down_version_filter(spark, open_table):
    table = open_table()
    table.create(
        items(spark, ("a", 1, "stale"), ("b", 1, "stale"), ("c", 9, "not asked for"))
    )
    table.upsert(items(spark, ("a", 7, "recent")))
    keys_df = items(spark, ("a", 5, ""), ("a", 6, ""), ("b", 6, ""))
    result_df = table.read_for(
        keys_df, F.col("version") > keys_df.select(F.min("version")).scalar()
    )
    assert "GreaterThan(version,ScalarSubquery" in get_physical_plan(result_df)
    assert collect_rows(result_df) == [("a", 7, "recent")]


def test_folder_listing_handles_special_characters_in_path(spark, tmp_path):
    path = tmp_path / "shop, {north} é"
    folder = Folder(spark, str(path))
    assert folder.entries() == []
    folder.make()
    assert folder.entries() == []
    for name in ("commit=1", "_other"):
        (path / name).mkdir()
    assert sorted(folder.entries()) == ["_other", "commit=1"]


def test_temporary_steps_deletes_only_data_materialized_in_scope(spark):
    before_df = materialize(spark.range(1))
    with temporary_steps():
        scoped_df = materialize(spark.range(1))
    after_df = materialize(spark.range(1))
    on_disk = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (before_df, scoped_df, after_df)
    ]
    assert on_disk == [True, False, True]


def test_background_job_shares_workspace_and_propagates_errors(spark):
    with temporary_steps():
        with meanwhile(spark, lambda: materialize(spark.range(1))) as future:
            pass
    assert not Path(urlparse(future.result().inputFiles()[0]).path).exists()
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass


def test_order_store_setup_preserves_values_and_balances_buckets(spark, data_dirs):
    orders_df = order_store_setup(spark, data_dirs["sample"])
    assert_same_rows(
        orders_df.drop(BUCKET),
        collect_rows(read_table(spark, data_dirs["sample"], "stored_orders")),
    )
    balance_df = order_store_bucket_balance(spark, data_dirs["sample"])
    assert_same_rows(
        balance_df.drop("share"),
        collect_rows(spark.sql("select bucket_no, count(*) from orders group by 1")),
    )
    assert {row.bucket_no: 0.3 < row.share < 0.37 for row in balance_df.collect()} == {
        0: True,
        1: True,
        2: True,
    }


def test_merge_replay_is_idempotent(spark, tmp_path):
    store = OrderStore(spark, str(tmp_path))
    initial_rows = [
        stored("o1", amount=None, status=None, time="then"),
        stored("o9", time="then"),
    ]
    store.set_up(frame(spark, initial_rows, STORED_ORDER))
    replayed_df = frame(spark, [event(1), event(2)], ORDER_EVENT).withColumn(
        "status", F.lit("BLOCKED")
    )
    expected = [
        stored("o1", amount=None, status="BLOCKED", time="then"),
        stored("o2", status="BLOCKED", time="2026-03-24T20:30:00.000000+00:00"),
        stored("o9", time="then"),
    ]
    for expected_changes in (expected[:2], []):
        assert_same_rows(store.merge_replay(replayed_df), expected_changes)
        assert_same_rows(store.orders(), expected)
        assert store.versions().count() == 4


def test_migration_quarantines_invalid_rows_and_reconciles_counts(spark, tmp_path):
    rows = [
        stored("fits", status=""),
        stored("no amount", amount=None),
        stored("no zone", time="2026-03-09T10:11:12"),
    ]
    paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
    for _ in range(2):
        table = migrate_to_strict_schema(frame(spark, rows, STORED_ORDER), *paths)
        assert collect_rows(table.read().select("order_id", "decided_at")) == [
            ("fits", timestamp_at(0))
        ]
    quarantined_df = spark.read.parquet(paths[1]).select("order_id", "cause")
    assert_same_rows(
        quarantined_df, [("no amount", "null_amount"), ("no zone", "unreadable_time")]
    )
    with pytest.raises(RuntimeError, match="accounts for 3 rows"):
        migrate_to_strict_schema(frame(spark, rows[:1], STORED_ORDER), *paths)


def test_append_log_skips_duplicate_labels(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), ITEM_SCHEMA)
    for label in ("one", "two", "one"):
        log.append(items(spark, (label, 1, "")), label)
    assert sorted(row.key for row in log.read().collect()) == ["one", "two"]
    assert [row.key for row in log.read("two").collect()] == ["two"]


@no_partition_coalescing
@parametrize_slicing
def test_queue_partition_is_sorted_across_files(spark, tmp_path, route):
    FileQueue(spark, str(tmp_path)).publish(
        frame(spark, [message(i * 37 % 200) for i in range(200)], MESSAGE)
    )
    files = sorted(tmp_path.glob("commit=*/partition_no=0/*.parquet"))
    assert (len(files) > 1) == (route == "sliced")
    assert [
        row.message_id
        for file in files
        for row in spark.read.parquet(str(file)).collect()
    ] == list(range(200))


@parametrize_slicing
def test_publish_returns_message_counts_per_partition(spark, tmp_path, route):
    queue = FileQueue(spark, str(tmp_path))
    messages_df = frame(spark, [message(i) for i in range(7)], MESSAGE)
    messages_df = messages_df.withColumn(
        "partition_no", (F.col("message_id") % 2 * 2).cast("int")
    )
    assert queue.publish(messages_df, "once") == {0: 4, 2: 3}
    assert queue.publish(messages_df, "once") == {}
    assert queue.publish(queue.read().where("message_id < 0")) == {}


def test_quarantine_deduplicates_messages_per_stage(spark, tmp_path):
    # Synthetic message with a deliberately malformed payload.
    malformed_message = raw_message(2, b"\xff{")
    decoded_df = decode_orders(
        frame(spark, [message(1), malformed_message, malformed_message], MESSAGE)
    )
    quarantine = Quarantine(spark, str(tmp_path))
    for stage in ("screen", "screen", "drain"):
        quarantine.keep_new(decoded_df, stage)
    quarantined_df = quarantine.read().select("stage", "msg_value", "error_type")
    assert_same_rows(
        quarantined_df,
        [("screen", b"\xff{", "not_utf8"), ("drain", b"\xff{", "not_utf8")],
    )


def collect_risk_flags(risk_list):
    return {row.country_code: row.is_risk for row in risk_list.current().collect()}


def test_seed_creates_risk_list_and_is_idempotent(spark, tmp_path):
    risk_list = RiskList(spark, str(tmp_path))
    risk_list.seed()
    flags = collect_risk_flags(risk_list)
    assert (len(flags), {code for code in flags if flags[code]}) == (
        13,
        {"CL", "NI", "PA", "SV"},
    )
    risk_list.seed()
    assert collect_risk_flags(risk_list) == flags


def test_seed_optionally_preserves_saved_flags_and_never_overwrites_updates(
    spark, tmp_path
):
    risk_list = RiskList(spark, str(tmp_path))
    risk_list.set_up(frame(spark, [("CL", False)], RISK_FLAG))
    risk_list.seed(force_risky=False)
    assert not collect_risk_flags(risk_list)["CL"]
    updates_df = frame(
        spark,
        [(1, "PA", False, timestamp_at(9)), (2, "PA", True, timestamp_at(1))],
        RISK_UPDATE,
    )
    for _ in range(2):
        risk_list.update(updates_df)
        risk_list.seed()
        assert (
            collect_risk_flags(risk_list).items() >= {"CL": True, "PA": False}.items()
        )
    assert risk_list.history().where("country_code = 'PA'").count() == 3


@pytest.mark.parametrize(
    "master, setting, expected",
    [
        ("yarn", "hdfs:/shared", "hdfs:/shared"),
        ("local[2]", "/shared", "/shared"),
        ("local[2]", None, "tillwatch-"),
    ],
)
def test_shared_folder_uses_checkpoint_dir_or_local_default(master, setting, expected):
    assert expected in shared_folder(stub_session(master, setting))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(stub_session(master, None))


def stub_session(master, checkpoint_dir):
    folders = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )
