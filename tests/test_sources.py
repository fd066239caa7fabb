"""Test lossless round trips and failure recovery for files, table stores and warehouses."""

import datetime
import uuid
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.plans.health.warehouse import body_weights, open_health_records
from tallyloom.plans.trips.cleaning import HEADER_PREFIX, read_quarters
from tallyloom.sources.delimited import read_csv, write_csv
from tallyloom.sources.store import MissingTableError, TableExistsError, TableStore
from tallyloom.sources.tables import read_raw
from tallyloom.sources.warehouse import JdbcWarehouse, LakeWarehouse, bulk_load
from tests.support import assert_rows

# Synthetic strings that CSV readers and writers tend to corrupt.
WHITESPACE_EDGE_CASES = ["a\r\nb", "a\rb", "x\n", " lead", "trail "]
STRING_EDGE_CASES = [
    *WHITESPACE_EDGE_CASES,
    'q"q',
    '"',
    "back\\",
    'b\\"c',
    "#c",
    ",",
    "ação 𝒵",
    "null",
    None,
]
DST_GAP_TIMESTAMP = datetime.datetime(2019, 3, 10, 2, 30, 0, 123456)


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last partition raises an error, so writes fail partway through."""
    value = F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error("stop"))
    return spark.range(4, numPartitions=4).select(value.alias("id"))


def test_csv_round_trip(spark, table, tmp_path):
    rows = [(text, DST_GAP_TIMESTAMP, 2**62 + 1) for text in [*STRING_EDGE_CASES, ""]]
    df = table("text string, at timestamp_ntz, id bigint", rows)
    write_csv(df, str(tmp_path / "rows"), separator=";")
    assert_rows(
        read_csv(spark, str(tmp_path / "rows"), df.schema, ";", keep_empty_text=True),
        df,
    )


def test_csv_header_aliases_padding_and_schema_inference(spark, tmp_path):
    path = tmp_path / "export.csv"
    schema = StructType.fromDDL("id int, total double")
    path.write_bytes(b"Total, id\r\n 1.5, 1\r\n , 2\r\n")
    assert_rows(
        read_csv(spark, str(path), schema, aliases={"Total": "total"}, padded=True),
        [(1.5, 1), (None, 2)],
    )
    assert read_csv(spark, str(path), padded=True).dtypes == [
        ("Total", "double"),
        ("id", "int"),
    ]
    with pytest.raises(ValueError, match="declared"):
        read_csv(spark, str(path), schema, padded=True)


def test_read_quarters_unions_by_column_name(spark, tiny, tmp_path):
    trips = read_raw(spark, tiny, "bike_trips").filter("NOT isnan(birth_year)")
    exports = {1: str(tmp_path / "plain"), 2: str(tmp_path / "odd")}
    write_csv(trips, exports[1])
    write_csv(
        trips.select(
            [
                F.col(name).alias(HEADER_PREFIX + name)
                for name in reversed(trips.columns)
            ]
        ),
        exports[2],
    )
    assert_rows(
        read_quarters(spark, exports), trips.select(F.explode(F.lit([1, 2])), "*")
    )


def write_workbook(path: Path, rows_xml: str, settings: str = "") -> None:
    """Write an XLSX workbook with 'Cover' and 'Data' sheets, using the layout spreadsheet applications produce."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office_ns = "http://schemas.openxmlformats.org/officeDocument"
    sheets = '<sheet name="Cover" r:id="one"/><sheet name="Data" r:id="two"/>'
    relationships = '<Relationship Id="two" Target="/xl/sheets/a.xml"/><Relationship Id="one" Target="sheets/b.xml"/>'
    rich_text = "<si><r><t> ri</t></r><r><t>ch_x000D_</t></r></si>"
    shared_strings = (
        f"<si><t>ID</t></si><si><t>Day</t></si><si><t>NOTE</t></si>{rich_text}"
    )
    cover = "<row><c><v>-1</v></c></row>"
    header = '<row><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="AA1" t="s"><v>2</v></c></row>'
    parts = {
        "workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{office_ns}/2006/relationships">{settings}{sheets}</workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "sharedStrings.xml": f'<sst xmlns="{main_ns}">{shared_strings}</sst>',
        "sheets/a.xml": f'<worksheet xmlns="{main_ns}"><sheetData>{header}{rows_xml}</sheetData></worksheet>',
        "sheets/b.xml": f'<worksheet xmlns="{main_ns}"><sheetData>{header}{cover}</sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as workbook:
        for name, text in parts.items():
            workbook.writestr(f"xl/{name}", text)


def test_store_writes_are_atomic_and_never_overwrite(spark, tmp_path, failing):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="stop"):
        store.write("numbers", failing)
    with pytest.raises(MissingTableError):
        store.read("numbers")
    store.write("numbers", spark.range(2))
    with pytest.raises(TableExistsError):
        store.write("numbers", spark.range(5))
    assert_rows(store.publish({"numbers": spark.range(5)})["numbers"], [(0,), (1,)])


def test_bulk_load_reports_failures_and_resumes_with_new_catalog(
    spark, table, tmp_path
):
    notes = table("id int, note string", [(1, text) for text in STRING_EDGE_CASES * 2])
    source_dir = tmp_path / "sources"
    location = str(tmp_path / "it's a warehouse")
    write_csv(notes, str(source_dir / "notes.csv"))
    (source_dir / "broken.csv").write_text("id,note\n1,fine\nnot a number,bad\n")
    names = ["absent", "broken", "notes"]
    schemas = dict.fromkeys(["broken", "notes"], notes.schema)

    first_load = bulk_load(
        LakeWarehouse(spark, location=location), str(source_dir), names, schemas
    ).collect()
    assert [(row.status, row.row_count) for row in first_load] == [
        ("failed", None),
        ("failed", None),
        ("loaded", 28),
    ]
    assert first_load[2].write_seconds > 0 and first_load[2].column_names == "id,note"

    (source_dir / "broken.csv").write_text("id,note\n1,fine\n2,mended\n")
    reopened = LakeWarehouse(spark, location=location)
    second_load = bulk_load(reopened, str(source_dir), names, schemas).collect()
    assert [(row.status, row.row_count) for row in second_load] == [
        ("failed", None),
        ("loaded", 2),
        ("exists", 28),
    ]
    assert_rows(reopened.read_table("df_notes"), notes)


@pytest.fixture(params=["lake", "jdbc"])
def warehouse(request, spark):
    """Return an empty warehouse. The JDBC backend uses an in-memory Derby database in the Spark session's JVM."""
    if request.param == "lake":
        return LakeWarehouse(spark)
    return JdbcWarehouse(
        spark, "APP", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    )


def test_warehouse_backends_behave_consistently(spark, warehouse, failing):
    with pytest.raises(Exception, match="stop"):
        warehouse.write_table("NUMBERS", failing)
    with pytest.raises(MissingTableError):
        warehouse.read_table("NUMBERS")
    numbers = spark.range(10).toDF("N")
    warehouse.write_table("NUMBERS", numbers)
    with pytest.raises(TableExistsError):
        warehouse.write_table("NUMBERS", numbers)
    assert_rows(warehouse.read_table("NUMBERS"), numbers)
    assert_rows(
        warehouse.read_query(f"SELECT max(N) AS TOP FROM {warehouse.schema}.NUMBERS"),
        [(9,)],
    )
    if isinstance(warehouse, JdbcWarehouse):
        partitioned_df = warehouse.read_table_in_parallel("NUMBERS", "N", connections=3)
        assert partitioned_df.rdd.getNumPartitions() == 3
        assert_rows(partitioned_df, numbers)
        warehouse.split_by["NUMBERS"] = "N"
        assert warehouse.read_table("NUMBERS").rdd.getNumPartitions() == 8


def test_body_weights_match_for_table_and_query_reads(spark, tiny):
    records = open_health_records(spark, tiny)
    assert not body_weights(records).isEmpty()
    assert_rows(body_weights(records, "query"), body_weights(records, "table"))


def test_large_csv_is_split_unless_it_has_multiline_values(spark, tmp_path):
    schema = StructType.fromDDL("id int, note string")
    csv_text = "id,note\n" + '1,"a ""quoted"" remark, of some length"\n' * 300_000
    (tmp_path / "plain.csv").write_text(csv_text)
    (tmp_path / "notes.csv").write_text(csv_text + '2,"two\nlines"\n')
    plain_df, multiline_df = (
        read_csv(spark, str(tmp_path / name), schema)
        for name in ("plain.csv", "notes.csv")
    )
    assert plain_df.rdd.getNumPartitions() > 1
    assert_rows(
        plain_df.groupBy("note").count(),
        [('a "quoted" remark, of some length', 300_000)],
    )
    assert_rows(multiline_df.filter("id = 2"), [(2, "two\nlines")])
