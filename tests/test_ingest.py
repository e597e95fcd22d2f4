"""Typed ingest, numbered result runs and the SQLite database reader."""

import os
import sqlite3

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from cityscope import jobs
from cityscope.schemas import COORDINATES, CRIME_INCIDENTS, POPULATION, TABLE_SCHEMAS
from cityscope.sinks import existing_runs, read_run, restore_folder, save_run
from cityscope.sources import ingest
from cityscope.sources.database import ingest_database_file, read_database_table
from cityscope.sources.ingest import ingest_table
from cityscope.sources.tables import SchemaMismatch, scan_table

ODD_RECORDS = [
    ("ALDER", 2015, 1, "Assault", 3),
    ("ALDER", 2015, 1, "Assault", 3),
    (None, None, None, None, None),
    ("É", 2016, 13, " Assault", -2),
    ("Alder ", 2016, 0, "Break & Enter", 0),
    ("B", None, 5, "x'y", 7),
]


def write_parquet(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).write.parquet(path)
    return path


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_crime_ingest_round_trip_partitioned_by_year(spark, scratch):
    src = write_parquet(spark, ODD_RECORDS, CRIME_INCIDENTS, f"{scratch}/src")
    stored = ingest_table(spark, "crime_incidents", src, f"{scratch}/crime")
    assert rows_of(stored) == sorted(ODD_RECORDS, key=repr)
    parts = sorted(d for d in os.listdir(f"{scratch}/crime") if d.startswith("year="))
    assert parts == ["year=2015", "year=2016", "year=__HIVE_DEFAULT_PARTITION__"]
    assert stored.schema == CRIME_INCIDENTS


def test_ingest_widens_int_and_ignores_extra_columns(spark, scratch):
    schema = T.StructType([
        T.StructField("neighbourhood_name", T.StringType()),
        T.StructField("canadian_citizen", T.IntegerType()),
        T.StructField("non_canadian_citizen", T.LongType()),
        T.StructField("no_response", T.ShortType()),
        T.StructField("extra", T.StringType()),
    ])
    src = write_parquet(spark, [("A", 1, 2, 3, "x"), ("A", 1, 2, 3, "x"), (None, None, None, None, None)],
                        schema, f"{scratch}/src")
    stored = ingest_table(spark, "population", src, f"{scratch}/pop")
    assert stored.schema == POPULATION
    assert rows_of(stored) == sorted([("A", 1, 2, 3), ("A", 1, 2, 3), (None, None, None, None)], key=repr)


def test_bad_source_fails_and_writes_nothing(spark, scratch):
    schema = T.StructType([
        T.StructField("neighbourhood_name", T.StringType()),
        T.StructField("latitude", T.StringType()),
    ])
    src = write_parquet(spark, [("A", "1.5")], schema, f"{scratch}/src")
    with pytest.raises(SchemaMismatch):
        ingest_table(spark, "coordinates", src, f"{scratch}/coords")
    assert not os.path.exists(f"{scratch}/coords")
    with pytest.raises(AnalysisException):
        ingest_table(spark, "coordinates", f"{scratch}/missing", f"{scratch}/coords")
    assert not os.path.exists(f"{scratch}/coords")


def test_rerun_leaves_one_complete_copy(spark, scratch):
    first = write_parquet(spark, ODD_RECORDS, CRIME_INCIDENTS, f"{scratch}/a")
    second = write_parquet(spark, ODD_RECORDS[:2], CRIME_INCIDENTS, f"{scratch}/b")
    ingest_table(spark, "crime_incidents", first, f"{scratch}/crime")
    stored = ingest_table(spark, "crime_incidents", second, f"{scratch}/crime")
    assert rows_of(stored) == sorted(ODD_RECORDS[:2], key=repr)
    assert sorted(d for d in os.listdir(f"{scratch}/crime") if d.startswith("year=")) == ["year=2015"]


def test_scan_checks_declared_columns(spark, scratch):
    schema = T.StructType([T.StructField("neighbourhood_name", T.StringType())])
    src = write_parquet(spark, [("A",)], schema, f"{scratch}/src")
    with pytest.raises(SchemaMismatch, match="missing column latitude"):
        scan_table(spark, src, T.StructType([
            T.StructField("neighbourhood_name", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
        ]))


def test_runs_are_numbered_and_never_overwritten(spark, scratch):
    df1 = spark.createDataFrame([(1,)], "x int")
    df2 = spark.createDataFrame([(2,), (3,)], "x int")
    p1 = save_run(df1, scratch, "report")
    p2 = save_run(df2, scratch, "report")
    assert p1.endswith("report/run=1") and p2.endswith("report/run=2")
    assert existing_runs(spark, scratch, "report") == [1, 2]
    assert [r.x for r in read_run(spark, p1).collect()] == [1]
    assert sorted(r.x for r in read_run(spark, p2).collect()) == [2, 3]
    assert not [d for d in os.listdir(f"{scratch}/report") if d.startswith("_staging")]


def test_failed_run_is_not_published(spark, scratch):
    bad = spark.createDataFrame([(0,)], "x int").selectExpr("1 / x AS y")
    with pytest.raises(Exception):
        save_run(bad, scratch, "report")
    assert existing_runs(spark, scratch, "report") == []
    assert not [d for d in os.listdir(f"{scratch}/report") if not d.startswith("_claims")]


def make_database(path):
    con = sqlite3.connect(path)
    con.execute('CREATE TABLE crime_incidents ("Neighbourhood_Name" TEXT, "Year" INTEGER, '
                '"Month" INTEGER, "Crime_Type" TEXT, "Incidents_Count" INTEGER)')
    con.executemany("INSERT INTO crime_incidents VALUES (?, ?, ?, ?, ?)", ODD_RECORDS * 7)
    # SQLite keeps whatever type a value arrives with; these still read as their declared types.
    con.execute("INSERT INTO crime_incidents VALUES ('C', '2017', 2.0, 'Arson', '4')")
    con.execute('CREATE TABLE population (neighbourhood_name TEXT, canadian_citizen INTEGER, '
                'non_canadian_citizen INTEGER, no_response INTEGER)')
    con.executemany("INSERT INTO population VALUES (?, ?, ?, ?)",
                    [("A", 1, 2, 3), ("A", 1, 2, 3), (None, None, 0, -4)])
    con.execute("CREATE TABLE coordinates (neighbourhood_name TEXT, latitude REAL, longitude REAL)")
    con.executemany("INSERT INTO coordinates VALUES (?, ?, ?)", [("A", 53.12345678, -113.5), ("B", 0, None)])
    con.commit()
    con.close()


def test_sqlite_tables_read_in_parallel(spark, scratch):
    db = f"{scratch}/city.db"
    make_database(db)
    df = read_database_table(spark, db, "crime_incidents", partitions=4)
    assert df.rdd.getNumPartitions() == 4
    expected = ODD_RECORDS * 7 + [("C", 2017, 2, "Arson", 4)]
    assert rows_of(df) == sorted(expected, key=repr)
    stored = ingest_database_file(spark, db, f"{scratch}/tables", partitions=3)
    assert rows_of(stored["crime_incidents"]) == sorted(expected, key=repr)
    assert rows_of(stored["coordinates"]) == sorted([("A", 53.12345678, -113.5), ("B", 0.0, None)], key=repr)
    assert stored["population"].count() == 3


def test_sqlite_value_of_wrong_type_fails(spark, scratch):
    db = f"{scratch}/bad.db"
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE coordinates (neighbourhood_name TEXT, latitude REAL, longitude REAL)")
    con.execute("INSERT INTO coordinates VALUES ('A', 'north', 1.0)")
    con.commit()
    con.close()
    with pytest.raises(Exception, match="cannot read|could not convert"):
        read_database_table(spark, db, "coordinates").collect()


def test_reports_read_stored_tables_with_partition_pruning(spark, scratch, data_dir):
    import contextlib
    import io

    from cityscope import jobs

    raw = os.path.join(data_dir, "sf0.001")
    stored = f"{scratch}/stored"
    jobs.ingest_crime_incidents(spark, raw, f"{stored}/crime_incidents")
    jobs.ingest_population(spark, raw, f"{stored}/population")
    jobs.ingest_coordinates(spark, raw, f"{stored}/coordinates")
    for name in ("crime_hotspots", "crime_rate_ranking", "monthly_profile", "population_extremes"):
        a = rows_of(getattr(jobs, name)(spark, raw))
        b = rows_of(getattr(jobs, name)(spark, stored))
        assert a == b, name
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.crime_hotspots(spark, stored, save=False).explain("formatted")
    assert "PartitionFilters: [isnotnull(year" in out.getvalue()


def test_sqlite_empty_table(spark, scratch):
    db = f"{scratch}/empty.db"
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE population (neighbourhood_name TEXT, canadian_citizen INTEGER, "
                "non_canadian_citizen INTEGER, no_response INTEGER)")
    con.commit()
    con.close()
    df = read_database_table(spark, db, "population", partitions=4)
    assert df.count() == 0 and df.schema == POPULATION


def test_rewritten_source_is_checked_again(spark, scratch):
    src = write_parquet(spark, [("A", 1.0, 2.0)], "neighbourhood_name string, latitude double, longitude double",
                        f"{scratch}/coords")
    from cityscope.schemas import COORDINATES

    assert scan_table(spark, src, COORDINATES).count() == 1
    spark.createDataFrame([("A", 1.0)], "neighbourhood_name string, latitude double").write.mode(
        "overwrite").parquet(src)
    with pytest.raises(SchemaMismatch, match="missing column longitude"):
        scan_table(spark, src, COORDINATES)


def test_report_jobs_save_numbered_runs(spark, scratch, data_dir):
    from cityscope import jobs

    root = os.path.join(data_dir, "sf0.001")
    first = jobs.crime_hotspots(spark, root, runs=scratch)
    second = jobs.crime_hotspots(spark, root, runs=scratch)
    plan = jobs.crime_hotspots(spark, root, save=False)
    assert rows_of(first) == rows_of(second) == rows_of(plan)
    assert existing_runs(spark, scratch, "crime_hotspots") == [1, 2]
    profile = jobs.monthly_profile(spark, root, runs=scratch).collect()
    months = [r.month for r in profile]
    assert months == sorted(m for m in months if m is not None) + [None] * months.count(None)
    with pytest.raises(ValueError):
        jobs.crime_rate_ranking(spark, root, n=-1, runs=scratch)
    assert existing_runs(spark, scratch, "crime_rate_ranking") == []


def test_rerun_after_partial_write_leaves_one_copy(spark, scratch):
    src = write_parquet(spark, ODD_RECORDS, CRIME_INCIDENTS, f"{scratch}/src")
    target = f"{scratch}/crime"
    # Leftovers of an interrupted earlier run: committed files of another
    # year and an uncommitted temporary folder.
    spark.createDataFrame([("Z", 1999, 1, "Q", 1)], CRIME_INCIDENTS).write.partitionBy("year").parquet(target)
    os.makedirs(f"{target}/_temporary/0/task_x", exist_ok=True)
    stored = ingest_table(spark, "crime_incidents", src, target)
    assert rows_of(stored) == sorted(ODD_RECORDS, key=repr)
    assert "year=1999" not in os.listdir(target)


def test_concurrent_runs_get_distinct_numbers(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    frames = [spark.createDataFrame([(i,)], "x int") for i in range(4)]
    with ThreadPoolExecutor(max_workers=4) as pool:
        paths = list(pool.map(lambda df: save_run(df, scratch, "report"), frames))
    assert sorted(p.rsplit("=", 1)[1] for p in paths) == ["1", "2", "3", "4"]
    assert sorted(r.x for p in paths for r in read_run(spark, p).collect()) == [0, 1, 2, 3]


def test_column_missing_from_one_file_fails_and_keeps_the_earlier_copy(spark, scratch):
    whole = spark.createDataFrame([("A", 50.0, -114.0)], COORDINATES)
    whole.write.parquet(f"{scratch}/source")
    ingest_table(spark, "coordinates", f"{scratch}/source", f"{scratch}/stored")
    whole.drop("longitude").write.mode("append").parquet(f"{scratch}/source")
    with pytest.raises(SchemaMismatch):
        ingest_table(spark, "coordinates", f"{scratch}/source", f"{scratch}/stored")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/stored").collect()] == [("A", 50.0, -114.0)]


def test_stop_between_the_renames_is_repaired(spark, scratch):
    os.makedirs(f"{scratch}/stored.replaced-1")
    restore_folder(spark, f"{scratch}/stored")
    assert os.listdir(scratch) == ["stored"]


def test_run_without_a_claim_is_not_written_into(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/report/run=1")
    assert save_run(spark.range(5), scratch, "report").endswith("run=2")
    assert spark.read.parquet(f"{scratch}/report/run=1").count() == 1


def test_many_splits_leave_few_files_per_year(spark, scratch):
    rows = [("A", 2015 + i % 4, 1, "Assault", i) for i in range(400)]
    spark.createDataFrame(rows, CRIME_INCIDENTS).repartition(40).write.parquet(f"{scratch}/source")
    ingest_table(spark, "crime_incidents", f"{scratch}/source", f"{scratch}/stored")
    files = [f for _, _, names in os.walk(f"{scratch}/stored") for f in names if f.endswith(".parquet")]
    assert len(files) <= 8


def test_empty_ingested_table_can_be_reported_on(spark, scratch):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/raw/{name}.parquet")
        ingest_table(spark, name, f"{scratch}/raw/{name}.parquet", f"{scratch}/tables/{name}")
    assert jobs.crime_hotspots(spark, f"{scratch}/tables", save=False).count() == 0


def test_sqlite_fraction_in_an_integer_column_fails_and_names_are_escaped(spark, scratch):
    with sqlite3.connect(f"{scratch}/a#b.db") as con:
        con.execute("CREATE TABLE population (neighbourhood_name, canadian_citizen, non_canadian_citizen, no_response)")
        con.execute("INSERT INTO population VALUES ('A', 3.7, 0, 0)")
    con.close()
    table = read_database_table(spark, f"{scratch}/a#b.db", "population")
    with pytest.raises(Exception, match="3.7"):
        table.collect()


def test_partitioned_ingest_moves_no_rows_between_tasks(spark, scratch, monkeypatch):
    rows = [("A", 2015 + i % 4, 1, "Assault", i) for i in range(400)]
    spark.createDataFrame(rows, CRIME_INCIDENTS).repartition(8).write.parquet(f"{scratch}/source")
    plans = []
    write = DataFrameWriter.parquet

    def recorded(self, path, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    stored = ingest_table(spark, "crime_incidents", f"{scratch}/source", f"{scratch}/stored")
    assert plans and not [p for p in plans if "Exchange" in p]
    assert rows_of(stored) == sorted(rows, key=repr)
    assert sorted(os.listdir(scratch)) == ["source", "stored"]


def test_large_years_take_several_ordered_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "FILE_ROWS", 50)
    monkeypatch.setattr(ingest, "MERGED_AT_ONCE", 2)
    years = [2015] * 200 + [2016] * 20 + [None] * 5 + [-1]
    rows = [("A", year, 1, "ABC"[i % 3], i) for i, year in enumerate(years)]
    spark.createDataFrame(rows, CRIME_INCIDENTS).repartition(8).write.parquet(f"{scratch}/source")
    stored = ingest_table(spark, "crime_incidents", f"{scratch}/source", f"{scratch}/stored")
    assert rows_of(stored) == sorted(rows, key=repr)
    files = {
        d: [f"{scratch}/stored/{d}/{f}" for f in os.listdir(f"{scratch}/stored/{d}") if f.endswith(".parquet")]
        for d in os.listdir(f"{scratch}/stored") if d.startswith("year=")
    }
    counts = {d: len(names) for d, names in files.items()}
    assert 1 < counts.pop("year=2015") <= 4
    assert counts == {"year=2016": 1, "year=-1": 1, "year=__HIVE_DEFAULT_PARTITION__": 1}
    for name in sum(files.values(), []):
        types = [r.crime_type for r in spark.read.parquet(name).coalesce(1).collect()]
        assert types == sorted(types)


def test_written_rows_are_counted_without_reading_them(spark, scratch, monkeypatch):
    spark.createDataFrame(ODD_RECORDS, CRIME_INCIDENTS).write.parquet(f"{scratch}/source")
    plans = []
    frame = type(spark.range(0))
    collect = frame.collect

    def recorded(self):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return collect(self)

    monkeypatch.setattr(frame, "collect", recorded)
    before = spark.conf.get("spark.sql.sources.useV1SourceList")
    stored = ingest_table(spark, "crime_incidents", f"{scratch}/source", f"{scratch}/stored")
    assert len(plans) == 1 and "PushedAggregation: [COUNT(*)]" in plans[0]
    assert spark.conf.get("spark.sql.sources.useV1SourceList") == before
    assert rows_of(stored) == sorted(ODD_RECORDS, key=repr)
