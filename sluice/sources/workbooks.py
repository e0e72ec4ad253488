"""Spreadsheet files (.xlsx) as rows of strings.

Each file is read inside a task, sheet rows one by one. The first tab counts, in the order
that the user sees. Its first row that holds anything names the columns, so files whose
columns stand in another order agree. Cells keep the text that is stored: numbers as
written, the last result of a formula, and formatted runs joined; empty cells are empty
strings. Rows without any content are skipped, and ``row_no`` is the number in the sheet.
A damaged file gives one row with a null ``cells`` and the reason in ``problem``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from io import BytesIO
from posixpath import join, normpath
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile
from zlib import error as ZlibError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.tables import read_table, spread

_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
CELLS = pa.map_(pa.string(), pa.string())


def _elements(part, name: str) -> Iterator[ElementTree.Element]:
    """Every element of that name, whatever its namespace, emptied after use."""
    for _, element in ElementTree.iterparse(part):
        if element.tag.rpartition("}")[2] == name:
            yield element
            element.clear()


def _text(element: ElementTree.Element) -> str:
    """The text of a cell or shared string, without reading aids."""
    runs = [t.text or "" for child in element for t in ([child] if child.tag.endswith("}t") else child.findall("{*}t"))
            if not child.tag.endswith("}rPh")]
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(runs))


def _column(reference: str) -> int:
    number = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        number = 26 * number + ord(letter) - 64
    return number - 1


def first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Row number and cells by column of every row with content in the first tab."""
    with ZipFile(BytesIO(content)) as book:
        targets = {}
        with book.open("xl/_rels/workbook.xml.rels") as part:
            for link in _elements(part, "Relationship"):
                targets[link.get("Id")] = normpath(join("/xl", link.get("Target"))).lstrip("/")
        with book.open("xl/workbook.xml") as part:
            tab = next(_elements(part, "sheet"))
            sheet = targets[next(v for k, v in tab.items() if k.endswith("}id"))]
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as part:
                shared = [_text(s) for s in _elements(part, "si")]
        with book.open(sheet) as part:
            number = 0
            for row in _elements(part, "row"):
                number, cells, at = int(row.get("r", number + 1)), {}, -1
                for cell in row:
                    at = _column(cell.get("r")) if cell.get("r") else at + 1
                    if cell.get("t") == "inlineStr":
                        cells[at] = "".join(_text(s) for s in cell.findall("{*}is"))
                    else:
                        value = cell.findtext("{*}v") or ""
                        cells[at] = shared[int(value)] if cell.get("t") == "s" and value else value
                if any(cells.values()):
                    yield number, cells


def named_rows(content: bytes) -> Iterator[tuple[int, dict[str, str]]]:
    """Rows below the header, as header name to text; of equal names the first column counts."""
    rows = first_sheet(content)
    names: dict[str, int] = {}
    for at, name in sorted(next(rows, (0, {}))[1].items()):
        if name.strip():
            names.setdefault(name.strip(), at)
    for number, cells in rows:
        yield number, {name: cells.get(at, "") for name, at in names.items()}


def workbook_rows(files: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per sheet row: the other columns of ``files``, row_no, cells (by header name) and problem."""
    kept = [f for f in files.schema if f.name not in (content_col, "row_no", "cells", "problem")]

    def rows(batch: pa.RecordBatch, i: int, found: list) -> pa.RecordBatch:
        numbers, cells, problems = zip(*found, strict=True)
        others = [batch[f.name].take(pa.array([i] * len(found))) for f in kept]
        return pa.RecordBatch.from_arrays([*others, pa.array(numbers, pa.int32()), pa.array(cells, CELLS), pa.array(problems, pa.string())],
                                          names=[*(f.name for f in kept), "row_no", "cells", "problem"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                try:  # a file counts as a whole or not at all
                    found = [(number, list(cells.items()), None) for number, cells in named_rows(batch[content_col][i].as_py() or b"")]
                except (BadZipFile, ZlibError, EOFError, ElementTree.ParseError, LookupError, StopIteration, ValueError) as problem:
                    found = [(None, None, f"{type(problem).__name__}: {problem}")]
                if found:
                    yield rows(batch, i, found)

    schema = T.StructType([*kept, T.StructField("row_no", T.IntegerType()), T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
                           T.StructField("problem", T.StringType())])
    return files.mapInArrow(read, schema)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the spreadsheet files under ``path``: file_name, row_no, cells and problem."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return workbook_rows(files.select(F.col("path").alias("file_name"), "content"))


def workbook_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    """The category lists of all workbooks, with damaged files reported."""
    rows = workbook_rows(spread(read_table(spark, root, "workbooks")))
    columns = ["category_id", "department_id", "category_name", "margin", "remark"]
    return rows.select("file_id", "file_name", "row_no", *[F.col("cells")[c].alias(c) for c in columns], "problem")
