"""Tests for reading CSV files and partitioned series. All test data is synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tabforge.plans.participants.tables import PARTICIPANTS_TRAIN
from tabforge.plans.sensors.tables import SENSOR_SERIES
from tabforge.plans.survey.tables import SURVEY_EXTRA
from tabforge.runtime import session_setting, create_small_df
from tabforge.sources.delimited import read_csv
from tabforge.sources.series import read_partitioned_series, write_partitioned_series


def test_infers_schema_and_parses_missing_tokens_as_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'whole,a.b,text,empty\n1,2,"x, ""y""\nz",NA\nNone,1e1,"",\n-3,nan,N/A,NULL\n'
    )
    df = read_csv(spark, str(tmp_path), line_breaks=True)
    assert df.dtypes == [
        ("whole", "bigint"),
        ("a.b", "double"),
        ("text", "string"),
        ("empty", "string"),
    ]
    assert df.sort("`a.b`").collect() == [
        (-3, None, None, None),
        (1, 2.0, 'x, "y"\nz', None),
        (None, 10.0, "", None),
    ]


def test_parses_quoted_fields_in_single_line_mode(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\ufeffa,"b,c",d\r\n"","x, ""y""",\r\n\r\n, é ,""\r\n#1,NA,z'.encode()
    )
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["a", "b,c", "d"]
    assert df.collect() == [("", 'x, "y"', None), (None, " é ", ""), ("#1", None, "z")]


@pytest.mark.parametrize("line_breaks", [False, True])
@pytest.mark.parametrize(
    "record", ['2,"unclosed', '2,"one\n3,"two', "2", "2,long,record"]
)
def test_malformed_record_raises_even_on_count(spark, tmp_path, record, line_breaks):
    (tmp_path / "a.csv").write_text(f"n,text\n1,a\n{record}\n" + "4,b\n" * 1_000)
    with pytest.raises(
        (ValueError, PySparkException, Py4JJavaError), match=tmp_path.name
    ):
        read_csv(
            spark, str(tmp_path), "n int, text string", line_breaks=line_breaks
        ).count()


def test_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("b,a\n1,2\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_explicit_schema_is_matched_by_name_and_enforced(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,id\n3.0,007\n")
    assert read_csv(spark, str(tmp_path), "id string, n int").collect() == [(3, "007")]
    (tmp_path / "b.csv").write_text("n,id\nthree,008\n")
    with pytest.raises(PySparkException, match="column n holds no int in: three"):
        read_csv(spark, str(tmp_path), "id string, n int").collect()


def test_csv_without_multiline_fields_is_splittable(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,text\n" + '1,"a,b"\n' * 2_000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    df = read_csv(session, str(tmp_path), "n int, text string")
    assert df.rdd.getNumPartitions() > 1
    assert df.groupBy("n", "text").count().collect() == [(1, "a,b", 2_000)]


@pytest.mark.parametrize(
    ("table", "header", "column"),
    [
        (SURVEY_EXTRA, "Work/Study Hours", "work_study_hours"),
        (SURVEY_EXTRA, "Have you ever had suicidal thoughts ?", "suicidal_thoughts"),
        (PARTICIPANTS_TRAIN, "Basic_Demos-Enroll_Season", "enroll_season"),
        (PARTICIPANTS_TRAIN, "FGC-FGC_CU_Zone", "fgc_cu_zone"),
    ],
)
def test_maps_raw_headers_to_column_names(table, header, column):
    assert table.column_for(header) == column
    assert [table.column_for(name) for name in table.types] == list(table.types)


@pytest.mark.parametrize("folder", ["sensor_series", "sensor_series.parquet"])
def test_partition_values_are_read_as_strings(spark, tmp_path, folder):
    ids = ["", "00000007", "000001e3", "00001000"]
    write_partitioned_series(
        create_small_df(spark, zip(ids, range(4)), "id string, step bigint"),
        str(tmp_path / folder),
    )
    readings_df = SENSOR_SERIES.read(spark, str(tmp_path))
    assert readings_df.columns == list(SENSOR_SERIES.types)
    assert sorted(row[:2] for row in readings_df.collect()) == list(zip(ids, range(4)))


def test_series_partition_layout_is_compatible_with_spark(spark, tmp_path):
    ids = ["a/b", "50%41", "x=y: z", "é+ [1]", "..", "_a"]
    schema = "id string, step bigint, motion float"
    rows = [
        (key, step, 0.5 if step else None) for key in sorted(ids) for step in range(3)
    ]
    series_df = create_small_df(spark, rows, schema)
    custom_path = tmp_path / "our own"
    native_path = tmp_path / "theirs"
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        write_partitioned_series(series_df, str(custom_path))
    series_df.write.partitionBy("id").parquet(str(native_path))
    assert {path.name for path in custom_path.glob("id=*")} == {
        path.name for path in native_path.glob("id=*")
    }
    assert (
        sorted(
            spark.read.schema(schema)
            .parquet(str(custom_path))
            .select(series_df.columns)
            .collect()
        )
        == rows
    )
    assert (
        sorted(read_partitioned_series(spark, str(native_path), schema).collect())
        == rows
    )


def test_many_small_directories_are_read_with_bounded_task_count(spark, tmp_path):
    num_series = 200 * spark.sparkContext.defaultParallelism
    write_partitioned_series(
        spark.range(num_series).selectExpr("string(id) AS id", "id AS step"),
        str(tmp_path / "series"),
    )
    readings_df = read_partitioned_series(
        spark, str(tmp_path / "series"), "id string, step bigint"
    )
    assert (
        readings_df.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    )
    assert sorted(readings_df.collect(), key=lambda row: row.step) == [
        (str(step), step) for step in range(num_series)
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="has no table survey_extra"):
        SURVEY_EXTRA.read(spark, str(tmp_path))
