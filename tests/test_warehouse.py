"""Test atomic publishing of warehouse tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import LongType, StringType

from starwright.sources import catalog, folders
from starwright.sources import warehouse as warehouse_module
from starwright.sources.tables import Table, optional, required
from starwright.sources.warehouse import StoredTableConflict, Warehouse
from tests.support import assert_same_rows, get_physical_plan

FIELDS = (
    required("id", LongType(), "The item's id"),
    optional("label", StringType(), "What it's called"),
)
ITEMS = Table("items", FIELDS, key=("id",), clustered_by="id")
PAIRS = Table("pairs", FIELDS, key=("id", "label"))


@pytest.fixture
def items(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id INT, label STRING")


def test_release_is_not_visible_until_published(warehouse, items):
    with warehouse.release() as release:
        release.replace_all({ITEMS: items((1, "a")), PAIRS: items((2, "b"))})
        assert_same_rows(release.read(ITEMS), [(1, "a")])
        with pytest.raises(LookupError):
            warehouse.read(ITEMS)
    assert warehouse.snapshot().number == 1
    assert_same_rows(
        Warehouse(warehouse.spark, warehouse.root.uri).read(PAIRS), [(2, "b")]
    )


def test_failed_release_rolls_back_and_its_files_are_listed_as_unused(warehouse, items):
    warehouse.store(PAIRS, items((1, "a")))
    with pytest.raises(ZeroDivisionError), warehouse.release() as release:
        release.append(PAIRS, items((2, "b")))
        release.note(PAIRS, step=1 / 0)
    assert_same_rows(warehouse.read(PAIRS), [(1, "a")])
    (unused_folder,) = warehouse.unused_folders()
    assert_same_rows(warehouse.spark.read.parquet(unused_folder), [(2, "b")])


def test_reads_use_snapshot_isolation(warehouse, items):
    original_df = warehouse.store(PAIRS, items((1, "a")))
    warehouse.store(PAIRS, items((2, "b")))
    assert_same_rows(original_df, [(1, "a")])
    assert_same_rows(warehouse.snapshot(1).read(PAIRS), [(1, "a")])


def test_concurrent_releases_conflict_only_on_same_table(warehouse, items):
    first, second, third = (warehouse.begin() for _ in range(3))
    first.replace(PAIRS, items((1, "a")))
    second.replace("other", items((2, "b")))
    third.replace(PAIRS, items((3, "c")))
    warehouse.publish(first)
    warehouse.publish(second)
    with pytest.raises(StoredTableConflict):
        warehouse.publish(third)
    assert_same_rows(
        warehouse.read(PAIRS).union(warehouse.read("other")), [(1, "a"), (2, "b")]
    )


@pytest.mark.parametrize("table", [ITEMS, PAIRS], ids=["bucketed", "plain"])
def test_parquet_schema_has_declared_types_and_comments(
    spark, warehouse, items, as_if_large, table
):
    warehouse.store(table, items((1, "a")).select("label", "id"))
    parquet_schema = spark.read.parquet(
        warehouse.root / warehouse.snapshot().stored(table).folders[0]
    ).schema
    assert parquet_schema == warehouse.read(table).schema == table.schema
    assert parquet_schema["label"].metadata["comment"] == "What it's called"


def test_upserts_replace_all_rows_for_key_and_survive_compaction(
    warehouse, items, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PATCHES", 2)
    with warehouse.release() as release:
        release.replace(ITEMS, items((1, "a"), (1, "b"), (2, "c"), (None, "default")))
        release.note(ITEMS, batch=7)
        release.upsert(ITEMS, items((1, "d"), (3, "e")))
        release.upsert(ITEMS, items((3, "f"), (3, "g")))
        assert_same_rows(
            release.read(ITEMS),
            [(1, "d"), (2, "c"), (3, "f"), (3, "g"), (None, "default")],
        )
        release.upsert(ITEMS, items((2, "h")))
    assert len(warehouse.snapshot().stored(ITEMS).patches) == 1
    assert warehouse.snapshot().notes(ITEMS) == {"batch": 7}
    assert_same_rows(
        warehouse.read(ITEMS),
        [(1, "d"), (2, "h"), (3, "f"), (3, "g"), (None, "default")],
    )


def test_appends_are_compacted_without_rewriting_initial_load(
    warehouse, items, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_APPENDS", 2)
    for item_id in range(4):
        with warehouse.release() as release:
            release.append(PAIRS, items((item_id, "a")))
    initial_folder, *appended_folders = warehouse.snapshot().stored(PAIRS).folders
    assert [initial_folder] == warehouse.snapshot(1).stored(PAIRS).folders
    assert len(appended_folders) == 2
    assert_same_rows(warehouse.read(PAIRS), [(item_id, "a") for item_id in range(4)])


def test_upsert_on_composite_key_is_null_safe(warehouse, items):
    with warehouse.release() as release:
        release.upsert(PAIRS, items((1, None)))
        release.upsert(PAIRS, items((1, None)))
    assert_same_rows(warehouse.read(PAIRS), [(1, None)])


def test_bucketed_table_is_read_and_grouped_without_shuffle(
    spark, warehouse, items, as_if_large
):
    with warehouse.release() as release:
        release.replace(ITEMS, items((1, "a"), (2, "b")))
        release.upsert(ITEMS, items((2, "c")))
        release.upsert(ITEMS, items((3, "d")))
        release.append(ITEMS, items((4, "e")))
        release.append(ITEMS, items((4, "f")))
    counts_df = warehouse.read(ITEMS).groupBy("id").count()
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_same_rows(counts_df, [(1, 1), (2, 1), (3, 1), (4, 2)])
    assert not spark.catalog.listTables(pattern="starwright_buckets_*")


def test_undeclared_table_supports_schema_evolution(warehouse, items):
    with warehouse.release() as release:
        release.append("notes", items((1, "a")))
        release.append("notes", items((2, "b")).toDF("id", "remark"))
    assert_same_rows(warehouse.read("notes"), [(1, "a", None), (2, None, "b")])


def test_table_names_do_not_allow_path_traversal(warehouse, target, items):
    assert_same_rows(warehouse.store("../../outside", items((1, "a"))), [(1, "a")])
    assert [path.name for path in Path(target).parent.iterdir()] == [Path(target).name]


def test_registered_view_is_queryable_and_preserves_column_comments(
    spark, warehouse, items
):
    with warehouse.release() as release:
        release.replace(ITEMS, items((1, "a"), (2, "b")))
        release.upsert(ITEMS, items((2, "c")))
    catalog.register_table_view(warehouse, "shop", ITEMS)
    assert_same_rows(spark.sql("SELECT * FROM shop.items"), [(1, "a"), (2, "c")])
    assert spark.sql("DESCRIBE shop.items").first().comment == "The item's id"


def _make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(
        sparkContext=context, conf={folders.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_shared_root_uses_checkpoint_dir_with_temp_fallback_only_in_local_mode():
    assert (
        folders.shared_root(_make_stub_session("yarn", "hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )
    assert Path(folders.shared_root(_make_stub_session("local[2]", None))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=folders.CHECKPOINT_SETTING):
            folders.shared_root(_make_stub_session(master, None))
