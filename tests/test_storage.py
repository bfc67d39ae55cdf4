from types import SimpleNamespace

import pytest

from pagelift import storage
from pagelift.sinks import upserts
from pagelift.sinks.tables import Table, publish, read_published
from tests.support.compare import assert_same_rows


def test_default_output_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.output_folder(spark)


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(cluster_session)


def test_failed_write_preserves_previous_table(spark, tmp_path):
    path = str(tmp_path / "a table")
    publish(spark.range(2), path)
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('stopped'), id) AS id"
            ),
            path,
        )
    assert_same_rows(read_published(spark, path), [(0,), (1,)])
    publish(spark.range(1), path)
    assert_same_rows(read_published(spark, path), [(0,)])


def test_partition_values_round_trip(spark, tmp_path):
    rows = [(entity, i) for i, entity in enumerate(["", "007", "a/b=c", "é ", "NULL"])]
    published_df = publish(
        spark.createDataFrame(rows, "entity string, n int"), str(tmp_path), ["entity"]
    )
    assert_same_rows(published_df, rows)


def test_upserts_keep_highest_version_across_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "COMPACT_EVERY", 2)
    schema = "key string, version int, value string"
    table = upserts.UpsertTable(
        Table(spark, str(tmp_path), schema), ["key"], ["version"]
    )
    batches = [
        [("untouched", 1, "kept"), ("late", 5, "kept"), ("tie", 1, "lost")],
        [("late", None, "lost")],
        [("tie", 1, "kept"), ("rises", 1, "lost")],
        [("rises", 2, "kept"), ("late", 4, "lost")],
    ]
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(spark.createDataFrame(batches[batch_id], schema), batch_id)
    assert_same_rows(
        table.read(), [row for batch in batches for row in batch if row[2] == "kept"]
    )
    assert_same_rows(table.read(before=2), batches[0])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3


def test_compaction_does_not_rewrite_older_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "COMPACT_EVERY", 2)
    table = upserts.UpsertTable(
        Table(spark, str(tmp_path), "id bigint, batch int"), ["id"]
    )
    for batch_id in range(7):
        ids_df = spark.range(batch_id, batch_id + 1) if batch_id else spark.range(100)
        table.upsert(ids_df.selectExpr("id", f"{batch_id} AS batch"), batch_id)
    rows_per_commit = [
        table.table.read([folder]).count() for folder in table.table.commits().values()
    ]
    assert rows_per_commit == [100, 1, 2, 1, 4, 1, 2]
    assert len(upserts.live_commits(table.table)) == 3
    assert_same_rows(table.read(), [(i, i if i < 7 else 0) for i in range(100)])
