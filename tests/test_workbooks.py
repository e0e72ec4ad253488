import os
from io import BytesIO
from zipfile import ZipFile

from sluice.session import new_run_dir
from sluice.sources.workbooks import read_workbooks, workbook_ingest_query, workbook_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def book(rows, shared=""):
    """A made-up workbook whose first tab is stored second."""
    out = BytesIO()
    with ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="A" r:id="r2"/><sheet name="B" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="x"><Relationship Id="r1" Target="worksheets/sheet1.xml"/>'
                                                 '<Relationship Id="r2" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


SHARED = ("<si><t>id</t></si><si><t>name</t></si><si><r><t>for</t></r><r><t>matted </t></r><rPh><t>aid</t></rPh></si>"
          "<si><t>two_x000D_\nlines</t></si>")
ROWS = ('<row r="2"><c r="B2" t="s"><v>0</v></c><c r="AA2" t="s"><v>1</v></c></row><row r="3"/><row r="4"><c r="B4"/></row>'
        '<row r="5"><c r="B5"><f>1+1</f><v>2</v></c><c r="AA5" t="s"><v>2</v></c></row>'
        '<row r="7"><c r="AA7" t="s"><v>3</v></c></row><row r="8"><c r="B8" t="inlineStr"><is><t>007</t></is></c></row>')


def test_cells_of_every_kind(spark):
    whole = book(ROWS, SHARED)
    files = [(1, whole), (2, whole[:len(whole) // 2]), (3, None), (4, book("")), (5, book('<row><c t="s"><v>8</v></c></row>'))]
    got = workbook_rows(spark.createDataFrame(files, "file_id int, content binary")).collect()
    assert [(r.row_no, r.cells) for r in got if r.file_id == 1] == [
        (5, {"id": "2", "name": "formatted "}), (7, {"id": "", "name": "two\r\nlines"}), (8, {"id": "007", "name": ""})]
    assert sorted(r.file_id for r in got if r.problem) == [2, 3, 5] and not [r for r in got if r.file_id == 4]


def test_files_of_a_folder(spark):
    path = new_run_dir(spark, "books")
    os.makedirs(path)
    for name in ("a.xlsx", "b.xlsx", "c.txt"):
        with open(f"{path}/{name}", "wb") as file:
            file.write(book(ROWS, SHARED))
    got = read_workbooks(spark, path).collect()
    assert len(got) == 6 and {r.file_name[-6:] for r in got} == {"a.xlsx", "b.xlsx"}


def test_category_lists(spark, sf001):
    got = workbook_ingest_query(spark, sf001)
    files = spark.read.parquet(f"{sf001}/workbooks.parquet")
    assert got.select("file_id").distinct().count() == files.count()
    rows = got.where("problem IS NULL")
    # ids are whole numbers and margins numbers in every file, whatever the order of its columns
    assert rows.where("category_id <> '' AND NOT category_id RLIKE '^[0-9]+$'").count() == 0
    assert rows.where("category_name IS NULL OR remark IS NULL").count() == 0 and rows.count() > 20 * files.count()
