"""Spreadsheet workbooks (.xlsx) as rows of text cells.

Each workbook is one ``binaryFile`` row; ``mapInArrow`` unpacks it in one
task (the file is a zip of XML parts) and emits one row per sheet row from
``start_row`` on, with the file name, sheet number and row number, so rows
from any number of files and sheets stay distinct. A task holds the packed
file and some thousand rows, never a whole sheet. Only cell values are read
(shared strings, inline strings, numbers as written); styles and formulas are
not evaluated. ``write_workbooks`` writes such rows back as workbooks of text
cells, a file in one task, row by row.
"""

from __future__ import annotations

import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import groupby, islice
from uuid import uuid4
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..session import materialize

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)([0-9]+)")
_ESCAPED = re.compile(r"_x[0-9A-Fa-f]{4}_")
#: Sheet rows that a task passes on at once.
ROWS_AT_ONCE = 5_000
#: Characters that XML drops or changes, and text that reads like an escaped one.
_UNSAFE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    text = "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))
    return _ESCAPED.sub(lambda m: chr(int(m[0][2:6], 16)), text)


def _cell_xml(reference: str, text: str) -> str:
    """A text cell. XML can't hold all control characters, so workbooks write them as ``_x0001_``."""
    told = escape(_UNSAFE.sub(lambda m: f"_x{ord(m[0]):04X}_", text))
    return f'<c r="{reference}" t="inlineStr"><is><t xml:space="preserve">{told}</t></is></c>'


def _column_letters(index: int) -> str:
    letters = ""
    while index >= 0:
        index, letters = index // 26 - 1, chr(65 + index % 26) + letters
    return letters


def _elements(part, name: str) -> Iterator[ET.Element]:
    """The elements called ``name`` of an XML part, each forgotten once it is used."""
    above: list[ET.Element] = []
    for event, element in ET.iterparse(part, events=("start", "end")):
        if event == "start":
            above.append(element)
            continue
        above.pop()
        if element.tag == f"{{{NS['m']}}}{name}":
            yield element
            above[-1].clear()


def workbook_rows(file, start_row: int, width: int) -> Iterator[tuple[int, int, list]]:
    """(sheet number from 1, row number, first ``width`` cell texts) for every
    non-empty sheet row at or after ``start_row`` of an open workbook."""
    with zipfile.ZipFile(file) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = book.findall("m:sheets/m:sheet", NS)
        for number, sheet in enumerate(sheets, start=1):
            target = targets[sheet.get(f"{{{NS['r']}}}id")]
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            with z.open(path) as part:
                for row in _elements(part, "row"):
                    row_no = int(row.get("r"))
                    if row_no < start_row:
                        continue
                    cells: list = [None] * width
                    for c in row.findall("m:c", NS):
                        m = _REF.match(c.get("r", ""))
                        if not m:
                            continue
                        col = _column_index(m.group(1))
                        if col >= width:
                            continue
                        kind = c.get("t")
                        v = c.find("m:v", NS)
                        if kind == "s" and v is not None:
                            cells[col] = shared[int(v.text)]
                        elif kind == "inlineStr":
                            node = c.find("m:is", NS)
                            cells[col] = _text(node) if node is not None else None
                        elif v is not None:
                            cells[col] = v.text
                    cells = [x or None for x in cells]
                    if any(cells):
                        yield number, row_no, cells


def read_workbooks(spark: SparkSession, folder: str, columns: list[str], start_row: int = 4) -> DataFrame:
    """Every ``*.xlsx`` directly in ``folder`` (not recursive), every sheet,
    from ``start_row``, with ``columns`` imposed on the first cells by position."""
    schema = StructType(
        [StructField("file_name", StringType()), StructField("sheet_no", IntegerType()), StructField("row_no", IntegerType())]
        + [StructField(c, StringType()) for c in columns]
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path", "content")
    )
    width = len(columns)

    types = pa.schema([("file_name", pa.string()), ("sheet_no", pa.int32()), ("row_no", pa.int32()), *((c, pa.string()) for c in columns)])

    def parse(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                name = posixpath.basename(path.as_py())
                rows = workbook_rows(pa.BufferReader(content.as_buffer()), start_row, width)
                while some := [(name, sheet_no, row_no, *cells) for sheet_no, row_no, cells in islice(rows, ROWS_AT_ONCE)]:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*some), types)], schema=types)

    # One workbook per task: the binary rows are spread across partitions.
    n = max(1, files.count())
    return files.repartition(n).mapInArrow(parse, schema)


def save_workbook(out, rows: Iterator[tuple]) -> int:
    """Writes ``(sheet number, row number, cells)`` in this order as one workbook; returns the number of rows."""
    sheets = written = 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:

        def sheet(of_sheet) -> int:
            count = 0
            with book.open(f"xl/worksheets/sheet{sheets}.xml", "w", force_zip64=True) as part:
                part.write(f'<worksheet xmlns="{NS["m"]}"><sheetData>'.encode())
                for count, (_, row_no, cells) in enumerate(of_sheet, 1):
                    told = "".join(_cell_xml(f"{_column_letters(i)}{row_no}", c) for i, c in enumerate(cells) if c is not None)
                    part.write(f'<row r="{row_no}">{told}</row>'.encode())
                part.write(b"</sheetData></worksheet>")
            return count

        for number, of_sheet in groupby(rows, key=lambda row: row[0]):
            while sheets < number - 1:
                sheets += 1
                sheet(())
            sheets += 1
            written += sheet(of_sheet)
        numbers = range(1, sheets + 1)
        listed = "".join(f'<sheet name="Sheet{i}" sheetId="{i}" r:id="rId{i}"/>' for i in numbers)
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{NS["m"]}" xmlns:r="{NS["r"]}"><sheets>{listed}</sheets></workbook>')
        links = "".join(f'<Relationship Id="rId{i}" Type="{NS["r"]}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in numbers)
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{NS["rel"]}">{links}</Relationships>')
        start = f'<Relationship Id="rId1" Type="{NS["r"]}/officeDocument" Target="xl/workbook.xml"/>'
        book.writestr("_rels/.rels", f'<Relationships xmlns="{NS["rel"]}">{start}</Relationships>')
        kind = "application/vnd.openxmlformats-officedocument.spreadsheetml"
        parts = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{kind}.worksheet+xml"/>' for i in numbers)
        book.writestr(
            "[Content_Types].xml",
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{kind}.sheet.main+xml"/>{parts}</Types>',
        )
    return written


def write_workbooks(rows: DataFrame, folder: str, columns: list[str]) -> DataFrame:
    """Writes a workbook for each ``file_name`` into a shared folder that ``pyarrow.fs`` can open.

    ``rows`` needs ``file_name``, ``sheet_no``, ``row_no`` (repeated ones are
    written once) and ``columns`` of text. A file appears under its name when
    it is whole, and replaces one of that name, so lost tasks do no harm.
    Returns ``file_name`` and ``rows_written``.
    """
    place = ["file_name", "sheet_no", "row_no"]
    ordered = rows.select(*place, *columns).dropDuplicates(place).repartition("file_name").sortWithinPartitions(*place)

    def save(batches):
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root)
        cells = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for name, of_file in groupby(cells, key=lambda row: row[0]):
            draft = f"{root}/.{name}-{uuid4().hex}"
            with store.open_output_stream(draft) as out:
                written = save_workbook(out, ((sheet, row, values) for _, sheet, row, *values in of_file))
            store.move(draft, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"file_name": [name], "rows_written": [written]})

    return materialize(ordered.mapInArrow(save, "file_name string, rows_written long"))


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Headered CSV for the next stage of a pipeline (read back with ``read_csv``)."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).option("escape", '"').csv(path)
