import csv
import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from cuffline.operators import joins, merge
from cuffline.operators.merge import KeyedStore
from cuffline.plans import monthly
from cuffline.sources import scratch
from cuffline.sources.exports import export_csv
from cuffline.sources.extracts import read_uniform_csv
from cuffline.sources.filesystem import FileSystem
from cuffline.sources.warehouse import SchemaMismatchError, Warehouse, safe_name
from tests.building import make_df
from tests.comparing import assert_same_rows, get_final_plan

KEY_VALUE_SCHEMA = "key int, value string"


def list_data_files(store) -> set[str]:
    return set(store.read().inputFiles())


@pytest.fixture(params=["table", "folder"])
def target(request, warehouse) -> KeyedStore:
    store = (
        warehouse.table("t")
        if request.param == "table"
        else warehouse.folder("silver", "t")
    )
    return KeyedStore(store, ["key"])


@pytest.mark.parametrize("few_keys", [True, False])
def test_upsert_replaces_all_rows_for_key_without_rewriting_existing_files(
    spark, target, monkeypatch, few_keys
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: few_keys)
    target.upsert(
        make_df(
            spark,
            [(1, "a"), (1, "b"), (2, "c"), (11, "d"), (None, "e")],
            KEY_VALUE_SCHEMA,
        ),
        1,
    )
    original_files = list_data_files(target.store)
    updates_df = make_df(spark, [(1, None), (21, "f"), (None, "g")], KEY_VALUE_SCHEMA)
    for _ in range(2):
        target.upsert(updates_df, 2)
        assert_same_rows(
            target.read(), [(1, None), (2, "c"), (11, "d"), (21, "f"), (None, "g")]
        )
    assert original_files and original_files <= list_data_files(target.store)


def test_sparse_upsert_writes_only_updates_and_does_not_shuffle_existing_rows(
    spark, target
):
    initial_df = spark.range(10_000).selectExpr("int(id) AS key", "'old' AS value")
    target.upsert_tracked(initial_df, 1)
    target.upsert_tracked(
        initial_df.filter("key % 100 = 0").withColumn("value", lit("new")), 2
    )
    assert target.store.read().count() == 10_100
    assert_same_rows(
        target.read().groupBy("value", "first_load", "last_load").count(),
        [("old", 1, 1, 9900), ("new", 1, 2, 100)],
    )
    probe_side_plan = get_final_plan(target.read()).split("BroadcastQueryStage")[0]
    assert "FileScan" in probe_side_plan and "Exchange" not in probe_side_plan


def test_small_layers_are_compacted_without_rewriting_large_layer(
    spark, target, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_LAYERS", 3)
    expected = {key: "first" for key in range(50)}
    target.upsert(make_df(spark, expected.items(), KEY_VALUE_SCHEMA), 0)
    base_files = list_data_files(target.store)
    for load_no in (1, 2, 3, 3, 4):
        updates = {0: str(load_no), 48 + load_no: str(load_no)}
        target.upsert(make_df(spark, updates.items(), KEY_VALUE_SCHEMA), load_no)
        expected |= updates
    assert len(
        target.store.partition_values(merge.LAYER)
    ) <= 3 and base_files < list_data_files(target.store)
    assert_same_rows(target.read(), expected.items())
    target.compact()
    assert_same_rows(target.store.read().drop(merge.LAYER), expected.items())


def test_tracked_upsert_records_first_and_last_load(spark, target):
    target.upsert_tracked(make_df(spark, [], KEY_VALUE_SCHEMA), 0)
    target.upsert_tracked(
        make_df(spark, [(1, None), (2, "b"), (3, "c")], KEY_VALUE_SCHEMA), 1
    )
    updates_df = make_df(spark, [(1, None), (2, None), (4, "d")], KEY_VALUE_SCHEMA)
    for _ in range(2):
        target.upsert_tracked(updates_df, 2, only_changes=True)
        expected = [(1, None, 1, 1), (2, None, 1, 2), (3, "c", 1, 1), (4, "d", 2, 2)]
        assert_same_rows(target.read(), expected)


def test_failed_or_rejected_merge_preserves_existing_rows(spark, target):
    initial_df = make_df(spark, [(1, "a"), (2, "b")], KEY_VALUE_SCHEMA)
    target.upsert(initial_df, 1)
    with pytest.raises(SchemaMismatchError, match="value"):
        target.upsert(make_df(spark, [(1, 1)], "key int, value int"), 2)
    failing_expr = when(col("key") == 2, raise_error(lit("lost"))).otherwise("x")
    with pytest.raises(PySparkException, match="lost"):
        target.merge(initial_df, 2, lambda df, _: df.withColumn("value", failing_expr))
    assert_same_rows(target.read(), initial_df)


def test_existing_tables_are_readable_from_new_database(spark, warehouse):
    df = make_df(spark, [("a", 1), ("b", 2)], "value string, key int")
    warehouse.table("plain").replace(df)
    warehouse.table("split").replace(df, partition_by="key")
    reopened = Warehouse(spark, f"test_{uuid.uuid4().hex}", warehouse.root)
    assert_same_rows(reopened.table("plain").read(), df)
    assert_same_rows(reopened.table("split").read(), df)
    with pytest.raises(FileNotFoundError):
        reopened.table("absent").read()


def test_view_reflects_table_overwrite(spark, warehouse):
    warehouse.table("t").replace(spark.range(2))
    assert warehouse.publish_view("v", "t").count() == 2
    warehouse.table("t").replace(spark.range(5))
    assert spark.sql(f"SELECT * FROM {warehouse.database}.v").count() == 5


@pytest.mark.parametrize("ascii_only", [False, True])
def test_names_are_escaped_to_prevent_path_traversal(spark, warehouse, ascii_only):
    warehouse.files.ascii_only |= ascii_only
    assert warehouse.path("año").isascii() == warehouse.files.ascii_only
    names = ["..", "../x", "_hidden", "a*", "a%2A", "", "diagnóstico ", "c:d"]
    assert len(set(map(safe_name, names))) == len(names)
    for index, name in enumerate(names):
        warehouse.folder("bronze", name).replace(
            spark.range(index, index + 1, numPartitions=1)
        )
    assert len(list(warehouse.files.visible_names(warehouse.path("bronze")))) == len(
        names
    )
    for index, name in enumerate(names):
        assert_same_rows(warehouse.folder("bronze", name).read(), [(index,)])
    with pytest.raises(ValueError, match="not a valid"):
        warehouse.table("a; b")


def test_date_range_read_prunes_month_partitions(spark, warehouse):
    days = [
        None,
        date(2023, 2, 28),
        date(2023, 3, 14),
        date(2023, 3, 15),
        date(2023, 4, 1),
    ]
    table = warehouse.table("visits")
    monthly.write_by_month(make_df(spark, zip(days), "fecha_atencion date"), table)
    result_df = monthly.read_date_range(table, date(2023, 3, 15), date(2023, 4, 1))
    assert table.read().count() == len(days)
    assert_same_rows(result_df, zip(days[3:]))
    assert "InMemoryFileIndex(2 paths)" in get_final_plan(result_df)


@pytest.mark.parametrize("is_mounted", [True, False])
@pytest.mark.parametrize("copies", [0, 50])
def test_export_writes_single_file_and_overwrites_previous_export(
    spark, tmp_path, monkeypatch, is_mounted, copies
):
    monkeypatch.setattr(FileSystem, "is_mounted", is_mounted)
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda *_: False)
    monkeypatch.delattr(FileSystem, "concatenate")
    texts = ['a, "b"', "two\nlines", "ñ | \\", " padded ", "", None] * copies
    df = make_df(
        spark, [(text, 0.1 + 0.2) for text in texts], "text string, cost double"
    )
    export_csv(spark.range(3), str(tmp_path), single_file=False)
    export_csv(df.repartition(5), str(tmp_path))

    (file,) = tmp_path.rglob("*.csv")
    with file.open(newline="", encoding="utf-8") as lines:
        header, *records = csv.reader(lines)
    assert header == ["text", "cost"]
    assert_same_rows(
        records, [((text or "").strip(), "0.30000000000000004") for text in texts]
    )
    expected = [((text or "").strip() or None, 0.1 + 0.2) for text in texts]
    assert_same_rows(read_uniform_csv(spark, str(tmp_path), df.schema), expected)
    assert FileSystem(spark, str(tmp_path)).committed_at(str(tmp_path))


def test_large_export_is_read_in_multiple_partitions(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "10k"})
    df = spark.range(10_000).withColumn("text", lit('say "x"'))
    export_csv(df, str(tmp_path))
    exported_df = read_uniform_csv(spark, str(tmp_path), df.schema)
    assert exported_df.select(spark_partition_id()).distinct().count() > 5
    assert_same_rows(exported_df, df)


def test_materialize_writes_under_shared_root(spark):
    root = Path(scratch.get_shared_root(spark).removeprefix("file:"))
    assert all(
        str(root) in file for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
