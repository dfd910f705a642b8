"""Tests for reading dumps in different file layouts and writing warehouse tables."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from forumlake.cli import main
from forumlake.sizing import estimate_bucket_count, is_small
from forumlake.sources import layouts, scratch
from forumlake.sources.dump import Dump, MissingColumnsError, SchemaError
from forumlake.sources.literals import literal_table
from forumlake.sources.scratch import (
    IterationScratchSpace,
    ScratchSpace,
    shuffle_cleanup,
    shared_folder,
    unique_name,
)
from forumlake.sources.warehouse import Warehouse, dropping_temporary_warehouses
from forumlake.streaming.ingest import ingest_once
from forumlake.tables import bronze
from tests.compare import assert_same_rows, get_physical_plan
from tests.dumps import arrow_table, data_file_mtimes, source_path, write_table

YEAR_PARTITIONED_SCHEMA = "id int, creation_year int"


def vote(vote_id, year):
    return {"id": vote_id, "creation_date": year and datetime(year, 12, 31, 23, 59, 59)}


def ids(df):
    return sorted(row.id for row in df.collect())


def replace_column(table, name, values):
    return table.set_column(table.schema.get_field_index(name), name, values)


@pytest.mark.parametrize(
    "layout",
    ["votes/{}.parquet", "raw_votes/{}/a.parquet", "votes.parquet/year={}/a.parquet"],
)
def test_year_partitioned_source_scans_only_requested_year(spark, tmp_path, layout):
    for year in (2008, 2009):
        write_table(
            tmp_path / layout.format(year), arrow_table("votes", [vote(year, year)])
        )
    dump = Dump(spark, tmp_path.as_uri())

    assert ids(dump.read("votes")) == [2008, 2009]
    assert ids(dump.read("votes", 2009)) == [2009]
    assert len(dump.read("votes", 2009).inputFiles()) == 1
    assert ids(dump.read("votes", 2010)) == []


def test_year_filter_on_single_file_excludes_null_dates(spark, make_dump):
    dump = Dump(spark, make_dump(votes=[vote(1, 2007), vote(2, 2008), vote(3, None)]))
    assert ids(dump.read("votes", 2008)) == [2]


def test_missing_source_error_includes_source_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="votes"):
        Dump(spark, tmp_path).read("votes")


def test_normalizes_camel_case_and_short_column_names(spark, tmp_path, warehouse):
    table = arrow_table("comments", [{"id": 1, "user_id": 2, "comment_text": "Thanks"}])
    source_columns = [
        "Id",
        "PostId",
        "Score",
        "Text",
        "CreationDate",
        "UserId",
        "UserDisplayName",
    ]
    write_table(tmp_path / "comments.parquet", table.rename_columns(source_columns))
    dump = Dump(spark, tmp_path)
    for df in (
        dump.read("comments"),
        ingest_once(dump.stream("comments"), warehouse, "comments"),
    ):
        assert [
            row.asDict() for row in df.drop("creation_year").collect()
        ] == table.to_pylist()


def test_reads_timezone_aware_timestamps_as_utc(spark, tmp_path):
    utc_timestamps = pa.array(
        [datetime(2009, 1, 1, tzinfo=UTC)], pa.timestamp("ms", "UTC")
    )
    write_table(
        tmp_path / "votes.parquet",
        replace_column(
            arrow_table("votes", [{"id": 1}]), "creation_date", utc_timestamps
        ),
    )
    assert Dump(spark, tmp_path).read("votes", 2009).first().creation_date == datetime(
        2009, 1, 1
    )


@pytest.mark.parametrize(
    "stored_as",
    [pa.int64(), pa.timestamp("ns"), pa.timestamp("ns", "UTC"), pa.timestamp("us")],
)
def test_loads_post_history_dates_from_integers_and_timestamps(
    spark, tmp_path, warehouse, stored_as
):
    timestamps = pa.array([1234567890900000000], pa.timestamp("ns")).cast(stored_as)
    history = replace_column(
        arrow_table("posthistory", [{"id": 1}]), "creation_date", timestamps
    )
    write_table(source_path(tmp_path, "posthistory"), history)
    loaded_df = bronze.source_job(Dump(spark, tmp_path), "posthistory").run(warehouse)
    assert loaded_df.first().creation_date == "2009-02-13 23:31:30"


def test_invalid_bytes_become_replacement_characters(spark, make_dump):
    # Synthetic test value containing deliberately invalid UTF-8.
    dump = Dump(spark, make_dump(posts=[{"id": 1, "parent_id": b"4\xff2"}]))
    assert (
        dump.read("posts").selectExpr("hex(parent_id)").first()[0]
        == "4�2".encode().hex().upper()
    )


def test_loads_nothing_when_source_is_missing_column(spark, make_dump, warehouse):
    source = make_dump()
    write_table(
        source_path(source, "votes"), arrow_table("votes", []).drop_columns("user_id")
    )
    with pytest.raises(MissingColumnsError, match="user_id"):
        bronze.load_all(Dump(spark, source), warehouse)
    assert spark.catalog.listTables(warehouse.schema) == []
    with pytest.raises(MissingColumnsError, match="user_id"):
        Dump(spark, source).stream("votes")


@pytest.mark.parametrize(
    "scheme", ["file", "viewfs"], ids=["Arrow reads the footers", "only Spark can"]
)
@pytest.mark.parametrize(
    ("drift", "complaint"),
    [
        (lambda table: table.drop_columns("user_id"), "lacks the columns user_id"),
        (
            lambda table: table.rename_columns({"user_id": "voter"}),
            "lacks the columns user_id",
        ),
        (
            lambda table: replace_column(table, "user_id", pa.array(["x"])),
            "stored as integer and text",
        ),
    ],
)
def test_incompatible_schema_drift_fails_batch_and_streaming_loads(
    spark, make_dump, warehouse, scheme, drift, complaint
):
    source = make_dump(votes=None)
    votes = arrow_table("votes", [vote(1, 2008)])
    for year, table in ((2008, votes), (2009, drift(votes)), (2010, votes)):
        write_table(source_path(source, "votes") / f"{year}.parquet", table)
    if scheme == "viewfs":
        spark._jsc.hadoopConfiguration().set(
            f"fs.viewfs.mounttable.{Path(source).name}.link./dump", f"file://{source}"
        )
        source = f"viewfs://{Path(source).name}/dump"
    with pytest.raises(SchemaError, match=complaint):
        bronze.load_all(Dump(spark, source), warehouse)
    assert warehouse.tables() == []
    with pytest.raises(SchemaError, match=complaint):
        Dump(spark, source).stream("votes")


def test_schema_evolution_preserves_added_column_and_widened_ids(
    spark, make_dump, warehouse
):
    source = make_dump(votes=None)
    int32_table = replace_column(
        arrow_table("votes", [vote(1, 2008)]), "id", pa.array([1], pa.int32())
    )
    evolved_table = arrow_table("votes", [vote(2**40, 2009)]).append_column(
        "device", pa.array([b"phone"])
    )
    write_table(source_path(source, "votes") / "2008.parquet", int32_table)
    write_table(
        source_path(source, "votes") / "2009" / "part 1.parquet",
        evolved_table.rename_columns({"user_id": "UserId"}),
    )
    bronze.load_all(Dump(spark, source), warehouse)
    assert_same_rows(
        warehouse.read("votes").select("id", "device").collect(),
        [(1, None), (2**40, "phone")],
    )


def test_load_preserves_declared_schema(spark, make_dump, warehouse):
    source = make_dump()
    int32_table = replace_column(
        arrow_table("votes", [vote(1, 2008)]), "id", pa.array([1], pa.int32())
    )
    write_table(
        source_path(source, "votes"),
        int32_table.append_column("extra", pa.array(["x"])),
    )
    for _ in range(2):
        bronze.load_all(Dump(spark, source), warehouse, declared_types=True)
    assert warehouse.read("votes").schema == bronze.declared_schema(spark, "votes")
    assert ids(warehouse.read("votes")) == [1]


def test_replace_drops_all_previous_partitions(spark, warehouse):
    warehouse.replace(
        "things", literal_table(spark, [(1, 2008), (2, 2009)], YEAR_PARTITIONED_SCHEMA)
    )
    assert ids(
        warehouse.replace(
            "things", literal_table(spark, [(3, 2009)], YEAR_PARTITIONED_SCHEMA)
        )
    ) == [3]
    assert len(data_file_mtimes(warehouse.folder("things"))) == 1


def test_replace_partitions_overwrites_or_drops_only_listed_partitions(
    spark, warehouse
):
    warehouse.replace(
        "things",
        literal_table(
            spark, [(1, 2008), (2, 2009), (3, 2010), (4, None)], YEAR_PARTITIONED_SCHEMA
        ),
    )
    mtimes_before = data_file_mtimes(f"{warehouse.folder('things')}/creation_year=2008")

    years = [2009, 2010, 2011, None]
    warehouse.replace_partitions(
        "things",
        literal_table(spark, [(5, 2009), (6, 2011)], YEAR_PARTITIONED_SCHEMA),
        years,
    )
    assert_same_rows(
        warehouse.read("things").collect(), [(1, 2008), (5, 2009), (6, 2011)]
    )
    assert spark.sql(f"SHOW PARTITIONS {warehouse.qualified('things')}").count() == 3

    warehouse.replace_partitions(
        "things", literal_table(spark, [(7, None)], YEAR_PARTITIONED_SCHEMA), [None]
    )
    assert ids(warehouse.read("things")) == [1, 5, 6, 7]
    assert (
        data_file_mtimes(f"{warehouse.folder('things')}/creation_year=2008")
        == mtimes_before
    )


@pytest.mark.parametrize(
    "columns", [["id"], ["id", "2008 AS creation_year"]], ids=["plain", "partitioned"]
)
def test_failed_write_preserves_existing_rows(spark, warehouse, columns):
    warehouse.replace("things", spark.range(2).selectExpr(*columns))
    failing_df = (
        spark.range(5, 9)
        .selectExpr("if(id = 8, raise_error('planned'), id) AS id")
        .selectExpr(*columns)
    )
    write_methods = [
        warehouse.replace,
        warehouse.append,
        lambda *args: warehouse.replace_partitions(*args, [2008]),
    ]
    for write in write_methods[: len(columns) + 1]:
        with pytest.raises(SparkRuntimeException, match="planned"):
            write("things", failing_df)
        reopened = Warehouse(spark, unique_name("reopened"), warehouse.location)
        assert ids(warehouse.read("things")) == ids(reopened.read("things")) == [0, 1]


def test_files_from_previous_runs_are_listed_as_unused_but_not_deleted(
    spark, warehouse, monkeypatch, capsys
):
    warehouse.replace(
        "things", literal_table(spark, [(1, 2008), (2, 2009)], YEAR_PARTITIONED_SCHEMA)
    )
    original_folder = warehouse.folder("things")
    mtimes_before = data_file_mtimes(warehouse.folder("things"))
    monkeypatch.setattr(layouts, "_OWN_FOLDERS", set())

    warehouse.replace_partitions(
        "things", literal_table(spark, [], YEAR_PARTITIONED_SCHEMA), [2009]
    )
    warehouse.append(
        "things", literal_table(spark, [(3, 2009)], YEAR_PARTITIONED_SCHEMA)
    )
    reopened = Warehouse(spark, unique_name("reopened"), warehouse.location)
    assert ids(warehouse.read("things")) == ids(reopened.read("things")) == [1, 3]
    assert warehouse.unused_folders() == [f"{original_folder}/creation_year=2009"]

    warehouse.replace("things", warehouse.read("things"))
    main(["unused", "--schema", warehouse.schema])
    assert (
        capsys.readouterr().out.split() == [original_folder]
        and data_file_mtimes(original_folder) == mtimes_before
    )


def test_cleans_up_temporary_warehouses_and_scratch_files(
    spark, warehouse, monkeypatch
):
    with dropping_temporary_warehouses(spark):
        temp_warehouse = Warehouse.temporary(spark)
        temp_warehouse.replace("things", spark.range(3))
    assert spark.catalog.databaseExists(
        warehouse.schema
    ) and not spark.catalog.databaseExists(temp_warehouse.schema)
    assert not data_file_mtimes(temp_warehouse.location)

    monkeypatch.setattr(scratch, "_RUN_ID", "released")
    scratch.materialize(spark.range(3), "test")
    scratch.release_scratch(spark)
    assert not data_file_mtimes(scratch.run_folder(spark))


def test_reopened_warehouse_recovers_tables_missing_from_catalog(spark, warehouse):
    tables = {
        "yearly": literal_table(spark, [(1, 2008), (2, None)], YEAR_PARTITIONED_SCHEMA),
        "undated": literal_table(spark, [(1, None)], YEAR_PARTITIONED_SCHEMA),
        "yearly_empty": literal_table(spark, [], YEAR_PARTITIONED_SCHEMA),
        "plain": literal_table(spark, [(1,)], "id int"),
        "plain_empty": literal_table(spark, [], "id int"),
    }
    for name, df in tables.items():
        warehouse.replace(name, df)

    reopened = Warehouse(spark, unique_name("reopened"), warehouse.location)
    for name, df in tables.items():
        assert reopened.read(name).dtypes == df.dtypes
        assert_same_rows(reopened.read(name).collect(), df.collect())


def test_reopened_table_keeps_bucketing_and_avoids_shuffle(
    spark, warehouse, as_if_huge
):
    warehouse.replace("things", spark.range(500), bucket_by="id")
    bucketed_df = Warehouse(spark, unique_name("reopened"), warehouse.location).read(
        "things"
    )
    assert "Exchange" not in get_physical_plan(bucketed_df.groupBy("id").count())
    assert ids(bucketed_df.distinct()) == list(range(500))


def test_skips_bucketing_when_table_size_is_small_or_unknown(spark, warehouse):
    partitioned_df = warehouse.replace(
        "things", literal_table(spark, [(1, 2008)], YEAR_PARTITIONED_SCHEMA)
    )
    assert is_small(partitioned_df) and estimate_bucket_count(partitioned_df) is None

    no_stats_table = warehouse.qualified("unmeasured")
    partitioned_df.write.saveAsTable(no_stats_table, partitionBy="creation_year")
    assert (
        not is_small(spark.table(no_stats_table))
        and estimate_bucket_count(spark.table(no_stats_table)) is None
    )


def test_sql_reads_tables_files_and_dataframes(spark, warehouse, make_dump):
    warehouse.replace(
        "things",
        literal_table(
            spark, [(1, 2008), (2, 2009), (3, 2009)], YEAR_PARTITIONED_SCHEMA
        ),
    )
    votes_path = source_path(make_dump(votes=[vote(2, 2008), vote(3, 2008)]), "votes")
    statement = f"SELECT id FROM things JOIN parquet.`{votes_path}` USING (id) JOIN {{wanted}} USING (id)"
    assert ids(warehouse.sql(statement, wanted=spark.range(3))) == [2]
    assert spark.catalog.currentDatabase() == "default"


def test_warehouse_in_dump_folder_does_not_overwrite_source_files(spark, tmp_path):
    write_table(
        tmp_path / "votes" / "2008.parquet", arrow_table("votes", [vote(1, 2008)])
    )
    with pytest.raises(FileExistsError, match="votes"):
        bronze.source_job(Dump(spark, tmp_path), "votes").run(
            Warehouse(spark, unique_name("mistaken"), tmp_path)
        )
    assert ids(Dump(spark, tmp_path).read("votes")) == [1]


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="not a valid"):
        warehouse.create("../elsewhere", "id int")


def test_scratch_space_uses_shared_folder_and_deletes_only_its_own_files(spark):
    def get_data_folder(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    other_folder = get_data_folder(ScratchSpace(spark, "test").save(spark.range(3)))
    with ScratchSpace(spark, "test") as scratch_space:
        own_folder = get_data_folder(scratch_space.save(spark.range(3)))
        assert own_folder.is_relative_to(shared_folder(spark).removeprefix("file:"))
    assert other_folder.exists() and not own_folder.exists()


def test_iteration_scratch_space_preserves_session_and_keeps_only_final_result(spark):
    original_conf = spark.conf.getAll
    with shuffle_cleanup(spark), IterationScratchSpace(
        spark.range(3), "test"
    ) as scratch_space:
        assert scratch_space.input.sparkSession is spark
        intermediate_file = Path(
            scratch_space.save(scratch_space.input)
            .inputFiles()[0]
            .removeprefix("file://")
        )
        result_df = scratch_space.finish(scratch_space.input)
    assert result_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert ids(result_df) == [0, 1, 2] and not intermediate_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
