import pytest

from ratewright.operators.tallies import merge_counts
from ratewright.sizing import collect_bounded, create_local_df
from ratewright.storage.batch_tables import AppendTable, MergeTable
from ratewright.storage.files import ManagedDirectory, HadoopPath
from ratewright.storage.parquet import write_table
from ratewright.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialize_all,
    release,
    new_scratch_path,
    scratch_scope,
)
from ratewright.storage.versions import VersionedDirectory
from tests.support import (
    Stop,
    to_multiset,
    physical_plan,
    list_scratch_tables,
    session_settings,
    subplans_between_scan_and_join,
)

COUNTS_SCHEMA = "key string, n bigint"


def make_counts_table(spark, path, max_deltas=2):
    return MergeTable(
        spark, str(path), COUNTS_SCHEMA, ["key"], merge_counts, max_deltas
    )


def counts(spark, **values):
    return create_local_df(spark, list(values.items()), COUNTS_SCHEMA)


def test_scratch_tables_use_configured_checkpoint_directory(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(str(tmp_path) in path for path in df.inputFiles())


def test_scratch_path_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(spark, "anything")


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = materialize(spark.range(3))
    permanent_df = write_table(spark.range(3), str(tmp_path / "kept"))
    release(scratch_df, permanent_df)
    assert not any(
        HadoopPath(spark, path).is_file() for path in scratch_df.inputFiles()
    )
    assert permanent_df.count() == 3


def test_scratch_scope_releases_unretained_tables_across_threads(spark):
    initial_tables = list_scratch_tables(spark)
    with scratch_scope():
        with scratch_scope() as retain:
            first_df, _ = materialize_all(spark.range(3), spark.range(4))
            retained_df = retain(first_df)
        assert (
            retained_df.count() == 3
            and len(list_scratch_tables(spark) - initial_tables) == 1
        )
    assert list_scratch_tables(spark) == initial_tables


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 2 ids"):
        collect_bounded(spark.range(3), 2, "ids")


def test_only_committed_versions_are_visible(spark, tmp_path):
    directory = VersionedDirectory(spark, str(tmp_path / "out"))
    with pytest.raises(Stop), directory.publish():
        raise Stop
    with pytest.raises(FileNotFoundError):
        directory.current()

    with directory.publish() as first_path:
        pass
    with pytest.raises(Stop), directory.publish():
        raise Stop
    assert directory.current() == first_path

    with directory.publish() as second_path:
        assert directory.current() == first_path
    assert (
        directory.current()
        == second_path
        == str(tmp_path / "out" / (tmp_path / "out" / "_CURRENT").read_text())
    )


def test_append_table_ignores_replayed_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 0):
        table.add(batch_id, counts(spark, a=1))
    assert to_multiset(table.read()) == {("a", 1): 2}


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_merge_table_is_correct_before_and_after_compaction(spark, tmp_path, threshold):
    table = make_counts_table(spark, tmp_path)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for batch_id in range(5):
            table.add(batch_id, counts(spark, shared=1, **{f"own{batch_id}": 7}))
            expected = [
                *[(f"own{index}", 7) for index in range(batch_id + 1)],
                ("shared", batch_id + 1),
            ]
            assert sorted(table.read().collect()) == expected
    assert [
        version.number for version in VersionedDirectory(spark, str(tmp_path)).live()
    ] == [3, 4]


def test_merge_table_deletes_only_its_own_superseded_versions(spark, tmp_path):
    make_counts_table(spark, tmp_path).add(0, counts(spark, a=1))
    reopened_table = make_counts_table(spark, tmp_path, max_deltas=0)
    for batch_id in range(1, 5):
        reopened_table.add(batch_id, counts(spark, a=1))
    assert sorted(int(path.name[1:9]) for path in tmp_path.glob("v*")) == [0, 3, 4]
    assert reopened_table.read().collect() == [("a", 5)]


def make_counts_df(spark, start, stop):
    return spark.range(start, stop).selectExpr("md5(string(id)) AS key", "1L AS n")


def test_deltas_too_large_to_broadcast_do_not_shuffle_base(spark, tmp_path):
    table = make_counts_table(spark, tmp_path / "it's a 100% odd name")
    table.add(0, make_counts_df(spark, 0, 20_000))
    table.add(1, make_counts_df(spark, 15_000, 25_000))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged = table.read()
        base_subplans = subplans_between_scan_and_join(
            physical_plan(merged), "Bucketed: true"
        )
        assert to_multiset(merged.groupBy("n").count()) == {
            (1, 20_000): 1,
            (2, 5_000): 1,
        }
    assert len(base_subplans) == 2 and not any(
        "Exchange" in subplan for subplan in base_subplans
    )


@pytest.mark.parametrize("merging", [False, True])
def test_small_batches_are_compacted_without_rewriting_large_base(
    spark, tmp_path, merging
):
    table = (
        make_counts_table(spark, tmp_path)
        if merging
        else AppendTable(spark, str(tmp_path), COUNTS_SCHEMA, max_deltas=2)
    )
    table.add(0, make_counts_df(spark, 0, 20_000))
    for batch_id in range(1, 8):
        table.add(batch_id, counts(spark, small=batch_id))
    assert [
        (version.since, version.number)
        for version in VersionedDirectory(spark, str(tmp_path)).live()
    ] == [(0, 0), (1, 7)]
    assert len(list(tmp_path.glob("v*"))) == 4
    assert table.read().selectExpr("count(*)", "sum(n)").first() == (
        20_001 if merging else 20_007,
        20_028,
    )
