"""Workbook files made up for the test, with the variants that spreadsheet programs write."""

from __future__ import annotations

import io
import zipfile

from casebook.plans import worksheets
from casebook.sources.tables import read_table
from casebook.sources.workbooks import workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def relations(*of):
    rows = "".join(f'<Relationship Id="r{i}" Type="{OFFICE}/{kind}" Target="{target}"/>' for i, (kind, target) in enumerate(of))
    return f'<Relationships xmlns="{PACKAGE}">{rows}</Relationships>'


def workbook(*sheets, shared=""):
    """A workbook of (name, rows in XML)."""
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w") as book:
        book.writestr("_rels/.rels", relations(("officeDocument", "/xl/workbook.xml")))
        book.writestr("xl/_rels/workbook.xml.rels", relations(*(("worksheet", f"worksheets/s{i}.xml") for i in range(len(sheets))), ("sharedStrings", "sharedStrings.xml")))
        names = "".join(f'<sheet name="{name}" sheetId="{i + 1}" r:id="r{i}"/>' for i, (name, _) in enumerate(sheets))
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets>{names}</sheets></workbook>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
        for i, (_, rows) in enumerate(sheets):
            book.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return made.getvalue()


def test_cells_of_all_kinds(spark):
    shared = "<si><t> padded </t></si><si><r><t>two </t></r><r><rPr/><t>formats</t></r><rPh><t>aid</t></rPh></si><si><t/></si>"
    first = ('<row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AA3"><v>43661</v></c><c r="AB3" t="s"><v>2</v></c></row>'
             '<row><c><f>1+1</f><v>2.50</v></c><c t="str"><f>A1</f><v>done</v></c><c s="4"/><c t="inlineStr"><is><t>x</t></is></c><c t="b"><v>1</v></c></row>')
    whole = workbook(("2019 ", first), ("Notes", '<row r="1"><c r="A1"><v>0</v></c></row>'), shared=shared)
    files = [(1, "a", whole), (2, "a", whole[:-40]), (3, "b", None), (4, "c", b"no workbook"), (5, "d", workbook(("2020", ""))),
             (6, "e", workbook(("2020", '<row><c t="inlineStr"><is><t>y</t></is></c><c t="s"><v>9</v></c></row>')))]
    got = workbook_cells(spark.createDataFrame(files, "file_id long, path string, content binary")).collect()
    assert {tuple(r)[2:] for r in got if r.file_id == 1} == {
        ("2019 ", 3, 2, " padded ", True), ("2019 ", 3, 3, "two formats", True), ("2019 ", 3, 27, "43661", False),
        ("2019 ", 4, 1, "2.50", False), ("2019 ", 4, 2, "done", True), ("2019 ", 4, 4, "x", True), ("2019 ", 4, 5, "1", True), ("Notes", 1, 1, "0", False)}
    assert sorted((r.file_id, r.sheet) for r in got if r.file_id > 1) == [(2, None), (3, None), (4, None), (6, None)]


def test_register_recovered_from_workbook_files(spark, tiny_dir, scratch):
    cells = worksheets.workbook_cells(spark, tiny_dir, out=scratch)
    assert cells.count() == cells.select("file_id", "sheet", "row_idx", "col_idx").distinct().count() > 0
    register, *_ = worksheets.recover_register(cells, read_table(spark, tiny_dir, "column_catalogue"))
    assert register.where("name is not null and tb_no is not null").count() > 0
