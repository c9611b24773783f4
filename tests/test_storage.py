import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from classmill.errors import DataError
from classmill.frames import broadcast_if_small, collect_at_most, create_local_df
from classmill.model import Classifier, Scaler
from classmill.sources.model_store import (
    list_versions,
    load_model,
    publish_model,
    publish_model_idempotent,
)
from classmill.sources.stored_tables import (
    SEGMENTS_PER_MERGE,
    DailyTable,
    KeyedTable,
    get_active_loads,
)
from classmill.storage import shared_folder

SCALER = Scaler(("Größe", "a.b"), (0.1, 1e6), (1 / 3, 5e-324))
MODEL = Classifier(SCALER, ("a ", "ñ"), ((0.0, 0.0), (0.1, -2e23)), (0.0, 1.0))
OTHER_MODEL = Classifier(
    Scaler.identity(["x"]), (False, True), ((0.0,), (1.0,)), (0.0, 0.0)
)
NOW = datetime(2025, 1, 1, 1, 2, 3, 999_999, tzinfo=timezone(timedelta(hours=2)))


def test_published_model_uses_utc_timestamp_and_round_trips(spark, tmp_path):
    uri = publish_model(spark, MODEL, f"{tmp_path.as_uri()}/", "models/a", NOW)
    assert uri == f"{tmp_path.as_uri()}/models/a/model_20241231_230203"
    assert load_model(spark, uri) == MODEL
    assert json.loads(
        (tmp_path / "models/a/model_20241231_230203/metadata.json").read_text()
    ) == {"model_s3_path": uri}


def test_publish_does_not_overwrite_existing_version(spark, tmp_path):
    uri = publish_model(spark, MODEL, str(tmp_path), "m", NOW)
    files = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        publish_model(
            spark, OTHER_MODEL, str(tmp_path), "m", NOW.replace(microsecond=0)
        )
    assert (load_model(spark, uri), sorted(tmp_path.rglob("*"))) == (MODEL, files)


@pytest.mark.parametrize("prefix", ["", "/models", "../models", "a//b"])
def test_publish_rejects_unsafe_path_prefix(spark, tmp_path, prefix):
    with pytest.raises(ValueError, match="plain relative path"):
        publish_model(spark, MODEL, str(tmp_path), prefix)


def test_publish_propagates_write_errors(spark, tmp_path):
    (tmp_path / "store").write_text("a file where the store should be")
    with pytest.raises(Exception, match="not a directory"):
        publish_model(spark, MODEL, f"{tmp_path}/store", "m")


def test_versions_are_listed_newest_first_and_retries_are_idempotent(spark, tmp_path):
    base, prefix = str(tmp_path), "trial [1]"
    uris = [
        publish_model(spark, MODEL, base, prefix, NOW + timedelta(days=offset))
        for offset in (2, 0, 3, 1)
    ]
    assert publish_model_idempotent(spark, MODEL, base, prefix, NOW) == uris[2]
    assert list_versions(spark, base, prefix) == sorted(uris, reverse=True)
    assert publish_model_idempotent(spark, OTHER_MODEL, base, prefix, NOW) not in uris
    assert list_versions(spark, base, "unknown") == []


def test_shared_folder_uses_checkpoint_dir_without_local_fallback_on_cluster(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_broadcast_and_collect_respect_row_limits(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert broadcast_if_small(df, max_rows=10).collect() == df.collect()
    with pytest.raises(DataError, match="more than 9 ids"):
        collect_at_most(df, 9, "ids")


def make_totals_table(spark, folder: Path) -> KeyedTable:
    total = F.sum("n").alias("n")
    return KeyedTable(
        spark, str(folder), "key int, n bigint", lambda df: df.groupBy("key").agg(total)
    )


def test_keyed_table_applies_each_load_once_and_supports_time_travel(spark, tmp_path):
    table = make_totals_table(spark, tmp_path)
    assert table.read().collect() == []
    for load_id in range(1, 8):
        table.upsert(
            create_local_df(
                spark, [(0, 10**load_id), (load_id, 1), (load_id, 1)], table.schema
            )
        )
    assert dict(table.read().collect()) == {
        0: 11_111_110,
        **dict.fromkeys(range(1, 8), 2),
    }
    assert dict(table.read(as_of=2).collect()) == {0: 110, 1: 2, 2: 2}
    assert (get_active_loads(7), get_active_loads(8)) == ({4, 6, 7}, {8})


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = make_totals_table(spark, tmp_path)
    table.upsert(create_local_df(spark, [(1, 5)], table.schema))
    failing_df = spark.range(100).selectExpr(
        "int(id) AS key", "IF(id < 99, 1L, raise_error('executor lost')) AS n"
    )
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(failing_df)
    assert make_totals_table(spark, tmp_path).read().collect() == [(1, 5)]
    table.upsert(create_local_df(spark, [(1, 2)], table.schema))
    assert table.read().collect() == [(1, 7)]


def test_insert_absent_deduplicates_within_and_across_loads(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "id bigint, day date")
    for ids in [[5, 1, 1], [], [1, 5, 9], [5, 1, 1]]:
        table.insert_absent(
            create_local_df(
                spark, [(key, day(key % 4)) for key in ids], "id bigint, day date"
            ),
            ["id"],
        )
    assert sorted(table.read().drop("day").collect()) == [(1, 1), (5, 1), (9, 3)]


def test_load_with_late_data_prunes_partitions_and_reads_few_folders(
    spark, tmp_path, monkeypatch
):
    table = DailyTable(spark, f"{tmp_path}/[x]", "id bigint, day date")
    scanned_folders = []
    original_read = table._read
    monkeypatch.setattr(
        table,
        "_read",
        lambda folders: scanned_folders.extend(folders) or original_read(folders),
    )
    for load_id in range(30):
        scanned_folders.clear()
        rows = [(load_id, day(31 + load_id)), (100 + load_id, day(0)), (100, day(0))]
        table.insert_absent(create_local_df(spark, rows, "id bigint, day date"), ["id"])
        assert len(set(scanned_folders)) <= 2 * SEGMENTS_PER_MERGE and {
            row.day for row in original_read(scanned_folders).collect()
        } <= {day(0)}
    assert sorted(row.id for row in table.read().collect()) == [
        *range(30),
        *range(100, 130),
    ]


def day(offset: int) -> date:
    return date(2025, 1, 1) + timedelta(days=offset)
