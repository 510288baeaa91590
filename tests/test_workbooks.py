"""Workbook decoding from hand-written sheet XML, and row mapping."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from kessan.sources.xlsx import is_date_format
from kessan.sources.workbooks import decode_workbooks, scan_workbooks, sheet_rows, workbook_failures
from kessan.sources.xlsx import WorkbookError, read_first_sheet

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_xlsx(sheet_rows_xml: str, strings: list[str], first_sheet="sheetA.xml") -> bytes:
    """A small workbook written by hand: two sheets, the first listed one is
    ``first_sheet``; style 1 is a custom date format, style 2 a built-in one."""
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in strings)
    # A phonetic run inside a shared string must not leak into the text.
    sst += "<si><r><t>決算</t></r><rPh sb=\"0\" eb=\"2\"><t>ケッサン</t></rPh></si>"
    files = {
        "[Content_Types].xml": "<Types/>",
        "xl/workbook.xml": f'<workbook {NS} {REL}><sheets><sheet name="first" sheetId="2" r:id="rId7"/>'
                           f'<sheet name="second" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId1" Target="worksheets/sheetB.xml"/>'
                                      f'<Relationship Id="rId7" Target="worksheets/{first_sheet}"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="176" formatCode="yyyy/m/d"/>'
                         '</numFmts><cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="176"/><xf numFmtId="14"/>'
                         '</cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {NS}>{sst}</sst>",
        f"xl/worksheets/{first_sheet}": f"<worksheet {NS}><sheetData>{sheet_rows_xml}</sheetData></worksheet>",
        "xl/worksheets/sheetB.xml": f'<worksheet {NS}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in files.items():
            zf.writestr(name, text)
    return buf.getvalue()


ROWS = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    '<row r="5"><c r="A5" t="s"><v>1</v></c><c r="B5" t="s"><v>2</v></c></row>'
    '<row r="6"><c r="A6" s="1"><v>45883</v></c><c r="B6"><v>1301</v></c><c r="C6" t="s"><v>3</v></c>'
    '<c r="E6" s="2"><v>46112</v></c><c r="H6" t="s"><v>4</v></c></row>'
    '<row r="7"><c r="A7" t="s"><v>5</v></c><c r="B7"><v>1302</v></c></row>'
    '<row r="8"><c r="A8" s="1"><v>45884.5</v></c><c r="B8" t="inlineStr"><is><t> 130A </t></is></c>'
    '<c r="E8" t="s"><v>6</v></c><c r="F8" t="b"><v>1</v></c></row>'
    '<row r="9"><c r="A9" s="1"><v>45885</v></c><c r="C9" t="s"><v>3</v></c></row>'
    '<row r="10"><c r="A10" s="1"/></row>'
    '<row r="11"><c r="A11" s="2"><v>45886</v></c><c r="B11"><v>72.5</v></c><c r="E11" t="s"><v>7</v></c></row>'
)
STRINGS = ["決算発表予定日一覧", "発表日", "コード", "　テスト会社 ", "第２四半期", "2025-08-14", "2026-03", "3月31日"]


def test_reader_keeps_types_and_positions():
    rows = dict(read_first_sheet(make_xlsx(ROWS, STRINGS)))
    assert sorted(rows) == [1, 5, 6, 7, 8, 9, 11]
    assert rows[6][0] == ("date", "2025-08-14")
    assert rows[6][1] == ("number", "1301")
    assert rows[6][2] == ("text", "　テスト会社 ")
    assert rows[6][3] is None and rows[6][4] == ("date", "2026-03-31")
    assert rows[8][0] == ("date", "2025-08-15") and rows[8][5] == ("bool", "true")
    assert rows[11][1] == ("number", "72.5")


def test_reader_rejects_broken_content():
    for content in [b"not a zip", make_xlsx(ROWS, STRINGS)[:200], b""]:
        try:
            list(read_first_sheet(content))
        except WorkbookError:
            continue
        raise AssertionError("expected a decode failure")


def test_sheet_rows_and_failures(spark):
    good = make_xlsx(ROWS, STRINGS)
    df = spark.createDataFrame([("a.xlsx", "https://h/a.xlsx", good), ("b.xlsx", None, b"PK\x03\x04junk")],
                               "input_id string, url string, content binary")
    assert [r.input_id for r in workbook_failures(df).collect()] == ["b.xlsx"]
    mapped = sheet_rows(scan_workbooks(df)).orderBy("row_no").collect()
    got = [(r.row_no, r.Code, r.CompanyName, r.Date, r.FiscalYearEnd, r.FiscalQuarter, r.FiscalYear)
           for r in mapped]
    assert got == [
        (6, "1301", "テスト会社", "2025-08-14", "2026-03-31", "第２四半期", "2026"),
        (8, "130A", "", "2025-08-15", "2026-03", "", "2026"),
        (11, "0072", "", "2025-08-17", "3月31日", "", "3月31日"),
    ]
    markers = decode_workbooks(df).filter(F.col("row_no").isNull()).count()
    assert markers == 2


def test_times_are_no_dates():
    dates = ["yyyy/m/d h:mm", 'm"月"d"日"', "mmm-yy", "mmmm", 'ggge"年"', "[$-411]ge.m.d"]
    others = ["h:mm", "mm:ss.0", "[h]:mm:ss", "[mm]:ss", "h:mm AM/PM", 'hh"時"mm"分"', "0.00", "General", None]
    assert [is_date_format(code) for code in dates + others] == [True] * len(dates) + [False] * len(others)
