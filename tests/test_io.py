"""Round trips of the sources and sinks, and the relational helpers on small frames."""

import datetime as dt
import os
import tempfile
import tracemalloc
import zipfile

from pyspark.sql import functions as F

from ledgerline.operators import relational
from ledgerline.plans import xref
from ledgerline.plans.xref import XREF_CELLS, typed_xref
from ledgerline.sources import history, tables, workbooks

_CT = '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>'
_BOOK = (
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
    '<sheet name="A" sheetId="1" r:id="rId1"/><sheet name="B" sheetId="2" r:id="rId2"/></sheets></workbook>'
)
_RELS = (
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="ws" Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="ws" Target="worksheets/sheet2.xml"/></Relationships>'
)
_SHARED = (
    '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    "<si><t>Acct Key</t></si><si><t>INDIVIDUAL</t></si><si><t> 7000001</t></si></sst>"
)


def _sheet(rows):
    body = "".join(
        f'<row r="{r}">' + "".join(cells) + "</row>" for r, cells in rows
    )
    return f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>'


def _write_workbook(path):
    # Made-up workbook rows for the test.
    sheet1 = _sheet(
        [
            (1, ['<c r="A1" t="inlineStr"><is><t>title</t></is></c>']),
            (4, ['<c r="A4" t="s"><v>0</v></c>']),
            (5, ['<c r="A5"><v>2000000000001</v></c>', '<c r="C5"><v>43830.0</v></c>', '<c r="G5" t="s"><v>2</v></c>', '<c r="J5" t="s"><v>1</v></c>', '<c r="L5"><v>43889</v></c>']),
        ]
    )
    sheet2 = _sheet([(4, ['<c r="A4"><v>2000000000002</v></c>', '<c r="J4" t="inlineStr"><is><t>trust</t></is></c>'])])
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", _CT)
        z.writestr("xl/workbook.xml", _BOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/sharedStrings.xml", _SHARED)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)


def test_workbooks_read_every_sheet_from_row_four(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    _write_workbook(os.path.join(folder, "book_2020_02.xlsx"))
    rows = workbooks.read_workbooks(spark, folder, XREF_CELLS).orderBy("sheet_no", "row_no").collect()
    assert [(r["sheet_no"], r["row_no"]) for r in rows] == [(1, 4), (1, 5), (2, 4)]
    assert rows[1]["customer_number"] == " 7000001" and rows[1]["role"] == "INDIVIDUAL"
    customers = spark.createDataFrame([(11, 7000001)], "customer_id long, customer_number long")
    typed = typed_xref(workbooks.read_workbooks(spark, folder, XREF_CELLS), customers).orderBy("sheet_no", "row_no").collect()
    assert len(typed) == 2
    assert typed[0]["open_date"] == dt.date(2019, 12, 31) and typed[0]["customer_id"] == 11
    assert typed[1]["role"] == "TRUST" and typed[1]["customer_id"] is None


def test_a_long_sheet_is_read_row_by_row(tmp_path):
    path = tmp_path / "long.xlsx"
    with open(path, "wb") as out:
        workbooks.save_workbook(out, ((1, i, ["0"] * 12) for i in range(1, 20_001)))
    tracemalloc.start()
    with open(path, "rb") as file:
        assert sum(1 for _ in workbooks.workbook_rows(file, 4, 12)) == 19_997
    assert tracemalloc.get_traced_memory()[1] < 5_000_000
    tracemalloc.stop()


def test_csv_round_trip_and_report_file(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up rows; the text has a comma and a quote.
    df = spark.createDataFrame([(1, 'a, "b"', 2.5), (2, None, None)], "id int, t string, x double")
    workbooks.write_csv(df, folder + "/out")
    back = tables.read_csv(spark, folder + "/out", schema=df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    path = history.write_report_tsv(df.select("id"), folder + "/reports", dt.date(2020, 4, 30), "store_report")
    assert path.endswith("2020/04 Apr/store_report")
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert text.splitlines()[0] == "id"


def test_history_overwrites_only_its_period(spark):
    folder = tempfile.mkdtemp(prefix="run-") + "/hist"
    a = spark.createDataFrame([(1, dt.date(2020, 3, 1)), (2, dt.date(2020, 4, 1))], "v int, period date")
    history.write_history(a, folder, ["period"])
    history.write_history(spark.createDataFrame([(3, dt.date(2020, 4, 1))], "v int, period date"), folder, ["period"])
    got = sorted((r["v"], r["period"]) for r in spark.read.parquet(folder).collect())
    assert got == [(1, dt.date(2020, 3, 1)), (3, dt.date(2020, 4, 1))]


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "a", dt.date(2020, 1, 5)), (1, "b", dt.date(2020, 1, 3)), (2, "c", dt.date(2020, 2, 1))], "k int, v string, d date")
    first = relational.first_per_key(df, ["k"], ["d", "v"]).orderBy("k").collect()
    assert [r["v"] for r in first] == ["b", "c"]
    flags = relational.membership_flag(df, spark.createDataFrame([(1,), (1,)], "k int"), "k", "member").orderBy("v").collect()
    assert [r["member"] for r in flags] == [1, 1, 0]
    keys = relational.eligible_keys(df.select("k"), spark.createDataFrame([(2,)], "k int"))
    assert [r["k"] for r in keys.collect()] == [1]
    xt = {(r["x"], r["y"]): r["n"] for r in relational.crosstab_margins(spark.createDataFrame([(0, 1), (1, 1), (1, 0)], "x int, y int"), "x", "y").collect()}
    assert xt[("All", "All")] == 3 and xt[("1", "All")] == 2 and xt[("All", "1")] == 2
    agg = relational.sorted_set_agg(df, ["k"], "v").orderBy("k").collect()
    assert agg[0]["v"] == "a, b"
    latest = relational.latest_snapshot(df, "d").collect()
    assert [r["v"] for r in latest] == ["c"]
    jittered = relational.jitter(spark.createDataFrame([(1.0,)] * 5, "x double"), ["x"], 0.3, 1)
    assert jittered.where((F.col("x") < 0.7) | (F.col("x") > 1.3)).count() == 0


def test_tab_separated_export_in_splits(spark, tmp_path):
    (tmp_path / "accounts.tsv").write_text("\tid\tname\n0\t1\tann\n1\t2\t\n")
    rows = tables.read_tsv(spark, str(tmp_path), multi_line=False).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "ann"), (2, None)]


def test_written_workbooks_come_back_unchanged(spark, small, tmp_path):
    # Made-up cells that files tend to change.
    texts = ["007", " edge ", "1.0", "Ünï 日本 🙂", "a\r\nb\tc\nd", "\x01 _x0041_ __x", "<&>\"'", "", None, "=1+1", "_x", "0"]
    rows = [("b.xlsx", 3, 9, *texts), ("b.xlsx", 1, 4, *texts[::-1]), ("a.xlsx", 1, 5, *[None] * 12), ("a.xlsx", 1, 2, *texts)]
    schema = "file_name string, sheet_no int, row_no int, " + ", ".join(f"{c} string" for c in XREF_CELLS)
    folder = str(tmp_path / "books")
    for _ in range(2):  # written again, a file is replaced
        written = workbooks.write_workbooks(spark.createDataFrame([*rows, rows[0]], schema), folder, XREF_CELLS)
        assert {tuple(r) for r in written.collect()} == {("a.xlsx", 2), ("b.xlsx", 2)}
    found = workbooks.read_workbooks(spark, folder, XREF_CELLS).collect()
    assert {tuple(r) for r in found} == {tuple(x or None for x in r) for r in rows[:2]}
    history = str(tmp_path / "history")
    loaded = [xref.xref_workbook_load(spark, small, history, folder) for _ in range(2)][-1]
    assert loaded.count() == spark.read.parquet(history).count() == 1
    assert spark.read.parquet(history + "_load_log").where("file_name = 'b.xlsx' and rows_loaded = 1").count() == 2


def test_reports_read_only_the_snapshots_they_ask_for(spark, small, capsys):
    xref.load_typed_xref(spark, small).where("snapshot_date = DATE '2020-03-31'").explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "PythonUDF" not in plan
