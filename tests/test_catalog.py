"""Tests for stored procedures, table DDL, and namespace dump and restore."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, ParseException

from recordloom.jobs.school import backups, tables, year_end
from recordloom.sources import catalog, dumps
from recordloom.sources.outputs import Output
from recordloom.sources.procedures import (
    call_procedure,
    create_procedure,
    drop_procedure,
)
from recordloom.sources.tables import read_table
from tests.support.conditions import stop_at_commit
from tests.support.tables import (
    assert_same_rows,
    frame,
    load,
    collect_tuples,
    write_tables,
)

YOUNGEST_UNUSED_AGE_SQL = """
DECLARE age INT DEFAULT lowest;
LOOP
    IF NOT EXISTS (SELECT 1 FROM IDENTIFIER(pupils) WHERE sage = age) THEN
        SET result = age;
        LEAVE routine;
    END IF;
    SET age = age + 1;
END LOOP;
"""


def test_create_call_replace_and_drop_procedure(spark, sample_dir):
    catalog.create_view("pupils", read_table(spark, sample_dir, "students"))
    create_procedure(
        spark, "lookup", "pupils STRING, lowest INT", "INT", YOUNGEST_UNUSED_AGE_SQL
    )
    expected_age = min(
        set(range(17, 999)) - {student.sage for student in load(sample_dir, "students")}
    )
    assert call_procedure(spark, "lookup", "pupils", lowest=17) == expected_age > 17
    with pytest.raises(TypeError, match="takes"):
        call_procedure(spark, "lookup", "pupils")
    with pytest.raises(ParseException):
        create_procedure(spark, "lookup", "", "INT", "SET result = ;")

    create_procedure(
        spark, "lookup", "text STRING", "STRING", "SET result = text || ':text\\\\';"
    )
    assert (
        call_procedure(spark.newSession(), "lookup", "'; LEAVE routine; --")
        == "'; LEAVE routine; --:text\\"
    )
    drop_procedure(spark, "lookup")
    with pytest.raises(AnalysisException):
        call_procedure(spark, "lookup", "")
    with pytest.raises(ValueError, match="not a procedure"):
        drop_procedure(spark, "pupils")


def test_year_end_commits_tables_atomically_and_can_be_rerun(
    spark, tmp_path, output_dir
):
    age_and_class_by_id = {
        1: (12, 1),
        2: (11, 2),
        3: (10, 3),
        4: (None, 4),
        5: (2**31 - 1, None),
    }
    students = [
        {"entry_id": entry_id, "sage": age, "cid": cid}
        for entry_id, (age, cid) in age_and_class_by_id.items()
    ]
    data_dir = write_tables(
        tmp_path,
        students=students,
        school_classes=[{"cid": cid} for cid in range(1, 6)],
    )
    with stop_at_commit(1, after=False):
        year_end.close_school_years(spark, data_dir, output_dir, years=1)
    assert not Output(spark, output_dir).commits

    year_end.close_school_years(spark, data_dir, output_dir, years=2, leaving_age=12)
    output = Output(spark, output_dir)
    archived = collect_tuples(
        output.read("archive").select("entry_id", "sage", "left_in_year")
    )
    assert sorted(archived) == [(1, 12, 1), (2, 12, 2), (5, 2**31 - 1, 1)]
    assert sorted(
        collect_tuples(output.read("students").select("entry_id", "sage"))
    ) == [(3, 12), (4, None)]
    assert sorted(collect_tuples(output.read("classes").select("cid"))) == [(3,), (4,)]
    assert not [
        name for name in catalog.list_namespaces(spark) if name.startswith("year_end")
    ]


def test_dumped_ddl_recreates_table_with_defaults_and_comments(spark, tmp_path):
    comment = "It's in C:\\first.students\\\nLOCATION 'there'\\"
    for namespace in ("first", "second"):
        catalog.create_namespace(spark, namespace)
    catalog.create_table(
        spark,
        "first.students",
        tables.TABLE_COLUMNS["students"],
        str(tmp_path),
        comment,
    )
    other_session = spark.newSession()
    other_session.catalog.setCurrentDatabase("second")
    other_session.sql(dumps.definition(spark, "first.students"))

    assert spark.table("second.students").schema == spark.table("first.students").schema
    assert spark.catalog.getTable("second.students").description == comment
    catalog.insert_into("second.students", frame("sid bigint", [(1,)]))
    assert collect_tuples(spark.table("second.students").select("gender")) == [
        ("male",)
    ]
    assert spark.table("first.students").isEmpty()


def test_restored_namespace_is_independent_of_source_name_and_files(
    spark, tmp_path, output_dir
):
    rows = [(1, "", "north"), (2, None, "south"), (3, "shop.zitems", None)]
    items_df = frame("id int, note string, region string", rows)
    catalog.create_namespace(spark, "shop", "A shop")
    catalog.create_table(
        spark,
        "shop.zitems",
        catalog.build_column_definitions(items_df),
        f"{tmp_path}/old",
        partition_by=["region"],
    )
    catalog.insert_into("shop.zitems", items_df)
    spark.sql("CREATE VIEW shop.middle AS SELECT * FROM spark_catalog.`SHOP`.zitems")
    spark.sql(
        "CREATE VIEW shop.above AS SELECT id FROM shop.middle shop WHERE shop.note = 'shop.zitems'"
    )

    dump_files = sorted(
        name
        for name, _ in collect_tuples(backups.dump_namespace(spark, "shop", output_dir))
    )
    assert dump_files == ["000001-zitems.sql", "000002-middle.sql", "000003-above.sql"]
    catalog.drop_namespace_cascade(spark, "shop")
    assert (
        backups.restore_namespace(
            spark, output_dir, "store", str(tmp_path / "new")
        ).count()
        == 3
    )
    for file in [
        *(tmp_path / "old").rglob("*.parquet"),
        *Path(output_dir).rglob("*.parquet"),
    ]:
        file.write_bytes(b"")

    assert_same_rows(collect_tuples(spark.table("store.middle")), rows)
    assert collect_tuples(spark.table("store.above")) == [(3,)]
    assert spark.sql("SHOW PARTITIONS store.zitems").count() == 3
    assert (
        spark.catalog.getDatabase("store").description,
        spark.catalog.currentDatabase(),
    ) == ("A shop", "default")
    with pytest.raises(ValueError, match="not empty"):
        backups.restore_namespace(spark, output_dir, "store")
