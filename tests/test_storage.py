"""Test versioned tables, partition overwrites and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from starmart.storage import files
from starmart.storage.scratch import materialize, resolve_output_folder, scratch_space
from starmart.storage.tables import replace_partition, write_table
from starmart.storage.versioned import VersionedTable
from tests.compare import list_parquet_files, sorted_rows


@pytest.fixture
def ids(spark):
    return lambda *values: spark.createDataFrame(zip(values), "id long")


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda key="id": VersionedTable(spark, tmp_path, "id long", key)


@pytest.fixture
def table(open_table):
    return open_table()


def test_table_without_commits_is_empty(table):
    assert table.read().columns == ["id"] and table.read().isEmpty()


def test_merge_rewrites_only_affected_partitions(spark, table, ids):
    table.commit(1, spark.range(0, 20_000, 2).union(ids(None)))
    files_before = set(table.read().inputFiles())
    superseded_before = set(table.superseded_folders())
    table.merge(2, ids(9001), lambda target_df, source_df: target_df.union(source_df))
    assert sorted_rows(table.read()) == [
        (None,),
        *zip(sorted([*range(0, 20_000, 2), 9001])),
    ]
    (replaced_file,) = files_before - set(table.read().inputFiles())
    (superseded_dir,) = set(table.superseded_folders()) - superseded_before
    assert len(files_before) > 4 and superseded_dir in replaced_file


def test_commit_is_idempotent_and_rejects_out_of_order_batches(table, ids):
    for version in (2, 10, 2, 10):
        table.commit(version, ids(version))
    assert sorted_rows(table.read()) == [(2,), (10,)]
    with pytest.raises(ValueError, match="past batch 9"):
        table.commit(9, ids(9))


def test_uncommitted_batch_is_not_visible_to_readers(
    table, open_table, ids, monkeypatch
):
    table.commit(1, ids(1))
    with monkeypatch.context() as patch:
        patch.setattr(files, "publish_json", lambda *_: None)
        table.commit(2, ids(2), replacing=table.partitions_of(ids(1)))
    assert sorted_rows(open_table().read()) == [(1,)]
    assert open_table().superseded_folders() == []
    open_table().commit(2, ids(2), replacing=table.partitions_of(ids(1)))
    assert sorted_rows(open_table().read()) == [(2,)]


def test_reopened_table_keeps_original_partition_key(spark, table, open_table, ids):
    table.commit(1, spark.range(10_000))
    assert sorted_rows(open_table("-id").unseen(ids(9999, 10_000, 10_000))) == [
        (10_000,)
    ]


def test_sparse_ids_do_not_inflate_partition_count(spark, table):
    table.commit(1, spark.range(0, 10**15, 10**11 + 12_345))
    assert 4 < len(table.read().inputFiles()) <= 8


def test_append_does_not_resplit_hot_key_partition(spark, table, ids):
    table.commit(1, spark.range(10_000).selectExpr("7L AS id"))
    files_before = set(table.read().inputFiles())
    table.commit(2, ids(7))
    assert files_before < set(table.read().inputFiles())


def test_compaction_bounds_directory_count_across_appends(table, ids):
    for version in range(30):
        table.commit(version, ids(version))
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 6
    assert sorted_rows(table.read()) == list(zip(range(30)))


def test_failed_overwrite_preserves_existing_table(spark, ids, tmp_path):
    write_table(ids(1), str(tmp_path))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        write_table(ids(0).selectExpr("1 div id AS id"), str(tmp_path))
    assert sorted_rows(spark.read.parquet(str(tmp_path))) == [(1,)]


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    files.publish_json(spark, f"{tmp_path}/note", {"é": 1})
    with pytest.raises(FileExistsError):
        files.publish_json(spark, f"{tmp_path}/note", {})
    assert files.read_json(spark, f"{tmp_path}/note") == {"é": 1}
    assert files.list_names(spark, str(tmp_path)) == ["note"]


def test_write_table_rejects_directory_with_unrelated_files(ids, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(ids(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_replace_partition_with_empty_input_clears_only_that_partition(ids, tmp_path):
    df = ids(1, 2, 3).selectExpr("id", "int(id % 2) AS odd")
    write_table(df, str(tmp_path / "t"), partition_by="odd")
    even_files = list_parquet_files(tmp_path / "t" / "odd=0")
    assert sorted_rows(
        replace_partition(df.limit(0), str(tmp_path / "t"), "odd", 1)
    ) == [(2, 0)]
    assert list_parquet_files(tmp_path / "t" / "odd=0") == even_files


def test_scratch_tables_are_written_to_checkpoint_dir(spark, ids):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(ids(1), "test").inputFiles()
    )
    assert Path(resolve_output_folder(spark, None)).parent == Path(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_output_folder(SimpleNamespace(conf={}, sparkContext=sc), None)


def test_local_mode_does_not_require_or_set_checkpoint_dir(spark, monkeypatch, ids):
    sc = spark.sparkContext
    conf_cls = type(spark.conf)
    original_checkpoint_dir = sc.getCheckpointDir()
    original_get = conf_cls.get
    with monkeypatch.context() as patch:
        patch.setattr(sc, "getCheckpointDir", lambda: None)
        patch.setattr(
            conf_cls,
            "get",
            lambda *a: None if "spark.checkpoint.dir" in a else original_get(*a),
        )
        assert "starmart-" in materialize(ids(1), "test").inputFiles()[0]
    assert sc.getCheckpointDir() == original_checkpoint_dir


def test_scratch_space_cleans_up_and_restores_config_on_error(spark, configure, ids):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    configure({cleanup_key: "false"})
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(InterruptedError), scratch_space(spark) as scratch:
        assert sorted_rows(scratch.store(ids(1), "test")) == [(1,)]
        raise InterruptedError
    assert (
        set(checkpoint_dir.iterdir()) == paths_before
        and spark.conf.get(cleanup_key) == "false"
    )
