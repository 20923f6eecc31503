"""What one run keeps must not leak into another run, input or parameter."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from ledgerline.functions.columns import excel_serial_to_date
from ledgerline.plans import cohorts, posts
from ledgerline.session import input_key
from ledgerline.sources.history import replace_periods


def test_a_rerun_without_rows_empties_its_period_only(spark, tmp_path):
    path, days = str(tmp_path / "history"), [dt.date(2020, 1, 1), dt.date(2020, 2, 1)]
    rows = spark.createDataFrame([(1, days[0]), (2, days[1])], "id long, day date")
    replace_periods(rows, path, "day", days)
    replace_periods(rows.where("id = 9"), path, "day", days[1:])
    assert [tuple(r) for r in spark.read.schema(rows.schema).parquet(path).collect()] == [(1, days[0])]


def test_report_of_an_input_without_households_is_empty(spark, sf, small, tmp_path):
    root = str(tmp_path / "report")
    assert cohorts.new_relationship_report(spark, sf, out_root=root).count() > 0
    assert cohorts.new_relationship_report(spark, small, out_root=root).count() == 0


def test_folders_of_one_name_are_told_apart():
    assert input_key("/a/month") == input_key("/a/month/") != input_key("/b/month")


def test_posts_of_two_folders_with_one_name_and_other_keywords(spark, small, tmp_path):
    folders = [tmp_path / x / "posts" for x in "ab"]
    for folder in folders:
        folder.mkdir(parents=True)
        shutil.copy(f"{small}/post_messages.parquet", folder)
    first, second = (posts.post_stream_ingest(spark, str(f)).count() for f in folders)
    assert first == second > 0
    found = posts.post_keyword_tracking(spark, str(folders[0]), keywords=("good",))
    assert {k for r in found.select("keywords").distinct().collect() for k in r.keywords} <= {"good"}
    lumen = posts.post_keyword_tracking(spark, str(folders[0]), keywords=("lumen",))
    assert lumen.where(F.array_contains("keywords", "lumen")).count() == lumen.count() > 0


def test_posts_landed_as_a_table_of_part_files(spark, small, tmp_path):
    spark.read.parquet(f"{small}/post_messages.parquet").repartition(3).write.parquet(f"{tmp_path}/post_messages.parquet")
    for query in (posts.post_stream_ingest, posts.post_keyword_tracking):
        found, whole = (query(spark, folder) for folder in (str(tmp_path), small))
        assert found.count() == whole.count() > 0 == found.exceptAll(whole).count()


def test_keywords_of_a_folder_without_messages(spark, tmp_path):
    assert posts.post_keyword_tracking(spark, str(tmp_path)).collect() == []


def test_impossible_excel_serials_are_null(spark):
    rows = spark.createDataFrame([("43889",), ("99999999999",), ("2958466",), ("x",)], "s string")
    assert [r[0] for r in rows.select(excel_serial_to_date("s")).collect()] == [dt.date(2020, 2, 28), None, None, None]
