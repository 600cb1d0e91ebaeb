from datetime import datetime

import pytest

from starmart.sources import tables
from starmart.sources.files import Folder
from starmart.sources.merging import (
    MergeOnReadTable,
    get_changed_partitions,
    replace_rows_by_key,
    filter_new_rows,
)
from starmart.sources.tables import MAX_WRITES, Table, partition_by_month

SCHEMA = "id bigint NOT NULL, at timestamp_ntz"
JANUARY, FEBRUARY, MARCH = (datetime(2023, month, 5) for month in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "events"), SCHEMA, partition_by_month("at"))


@pytest.fixture
def events(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id int, at timestamp_ntz")


def collect_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_read_without_schema_raises_until_empty_table_is_created(spark, table):
    with pytest.raises(FileNotFoundError):
        Table(spark, table.folder.path).read()
    table.create()
    df = Table(spark, table.folder.path).read()
    assert (df.dtypes, df.count()) == ([("id", "bigint"), ("at", "timestamp_ntz")], 0)


def test_append_replace_and_truncate(table, events):
    table.append(events((1, JANUARY))).append(events((2, None)))
    assert collect_sorted_rows(table) == [(1, JANUARY), (2, None)]
    table.replace(table.read().selectExpr("id * 10 AS id", "at"))
    assert collect_sorted_rows(table) == [(10, JANUARY), (20, None)]
    table.truncate()
    assert collect_sorted_rows(table) == []


def test_reads_have_snapshot_isolation(table, events):
    snapshot_df = table.append(events((1, JANUARY))).read()
    table.replace(events((2, MARCH)))
    assert snapshot_df.collect() == [(1, JANUARY)]


def test_failed_write_preserves_rows_and_commit_metadata(table, events):
    table.append(events((1, JANUARY)), run_no=1)
    with pytest.raises(Exception, match="id must not be null"):
        table.replace(events((2, MARCH), (None, MARCH)), run_no=2)
    assert (collect_sorted_rows(table), table.mark("run_no")) == ([(1, JANUARY)], 1)


def test_uncommitted_write_is_not_visible_and_is_listed_as_unused(table, events):
    staged_write = table.draft(events((1, JANUARY)))
    assert (collect_sorted_rows(table), staged_write.rows.count()) == ([], 1)
    assert table.unused_folders() == [f"{table.folder.path}/{staged_write.name}"]


def test_concurrent_commit_is_rejected(table, events):
    staged_write = table.draft(events((1, JANUARY)))
    table.append(events((2, MARCH)))
    with pytest.raises(FileExistsError):
        staged_write.append()
    assert collect_sorted_rows(table) == [(2, MARCH)]


def test_partition_spec_is_required_for_writes_but_not_reads(spark, table, events):
    table_without_spec = Table(spark, table.append(events((1, JANUARY))).folder.path)
    assert collect_sorted_rows(table_without_spec) == [(1, JANUARY)]
    with pytest.raises(ValueError, match="partitioning"):
        table_without_spec.compact()


def test_filter_new_rows_skips_existing_keys(table, events):
    table.append(filter_new_rows(table, events((1, JANUARY), (2, None)), ["id"]))
    table.append(
        filter_new_rows(table, events((1, JANUARY), (2, None), (3, MARCH)), ["id"])
    )
    assert collect_sorted_rows(table) == [(1, JANUARY), (2, None), (3, MARCH)]


def test_replace_rows_by_key_upserts_and_deletes_without_rewriting_other_partitions(
    spark, table, events
):
    table.append(events((1, JANUARY), (2, FEBRUARY), (3, MARCH), (4, MARCH)))
    february_files = {path for path in table.read().inputFiles() if "month=2" in path}
    partitions = {"year=2023/month=1", "year=2023/month=3", "year=0/month=0"}
    replace_rows_by_key(
        table,
        partitions,
        spark.createDataFrame([(1,), (3,), (5,)], "id long"),
        events((1, MARCH), (5, None)),
    )
    assert get_changed_partitions(table, since=1) == partitions
    assert collect_sorted_rows(table) == [
        (1, MARCH),
        (2, FEBRUARY),
        (4, MARCH),
        (5, None),
    ]
    assert february_files and february_files <= set(table.read().inputFiles())


def test_compaction_preserves_rows_and_commit_metadata(table, events):
    for event_id in range(3):
        table.append(events((event_id, JANUARY)), last_key=event_id)
    table.compact()
    assert (
        len(collect_sorted_rows(table)),
        len(table.read().inputFiles()),
        table.mark("last_key"),
    ) == (3, 1, 2)


def test_small_appends_are_compacted_and_version_lookup_avoids_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path / "log")).append(spark.range(100, 100_000))
    large_files = set(table.read().inputFiles())
    for row_id in range(100):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
        assert len(table.version().folders) <= MAX_WRITES
    assert large_files < set(table.read().inputFiles())
    assert table.read().selectExpr("count(*)", "count(DISTINCT id)").first() == (
        100_000,
        100_000,
    )

    existence_checks, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: existence_checks.append(name)
        or original_has(folder, name),
    )
    monkeypatch.delattr(Folder, "matching")
    assert Table(spark, table.folder.path).version().number > 100
    assert len(existence_checks) < 16


def test_merge_on_read_returns_latest_rows_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_WRITES", 3)
    table = MergeOnReadTable(
        spark, str(tmp_path / "members"), "id bigint, turn int", "id"
    )
    expected = {}
    for revision, ids in enumerate(
        [
            range(9000),
            range(5),
            range(3, 8),
            range(9000, 9002),
            range(4),
            range(2, 30_000),
        ]
    ):
        table.revise(
            spark.range(ids.start, ids.stop).selectExpr("id", f"{revision} AS turn")
        )
        expected |= dict.fromkeys(ids, revision)
        assert collect_sorted_rows(table) == sorted(expected.items())
    assert len(table.version().folders) <= 3
    assert collect_sorted_rows(table.compact()) == sorted(expected.items())
