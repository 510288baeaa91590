"""A minimal reader for the first worksheet of an .xlsx file.

Spark has no Excel source, so each workbook is decoded inside a task with
``zipfile`` and ``xml.etree``.  Only what the schedule workbooks need is
read: the sheet list, shared and inline strings, number formats (to tell
dates from numbers) and cell values placed by their references.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Built-in number formats that show a date (ECMA-376, including the East
# Asian ones, of which 32 and 33 show a time only).
DATE_FORMAT_IDS = frozenset([14, 15, 16, 17, 22, *range(27, 32), 34, 35, 36, *range(50, 59)])

EXCEL_EPOCH = dt.date(1899, 12, 30)
EPOCH_1904 = dt.date(1904, 1, 1)


class WorkbookError(Exception):
    """The content is not a readable workbook with a first worksheet."""


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def is_date_format(code: str) -> bool:
    """Whether a custom number format shows a date: outside quoted text, escapes
    and bracketed sections it has a day, year or era token, or an ``m`` that is a month.
    Next to hours or seconds, ``m`` stands for minutes."""
    elapsed = re.sub(r"\[[hms]+\]", "h", (code or "").lower())
    stripped = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]|am/pm|a/p', "", elapsed)
    minutes = r"(?<=h)([^a-z]*)m{1,2}(?!m)|(?<!m)m{1,2}(?=[^a-z]*s)"
    return bool(re.search(r"[dymg]", re.sub(minutes, "", stripped))) and "general" not in stripped


def _text_of(node) -> str:
    """Text of a string item, skipping phonetic runs."""
    parts = []
    for child in node:
        if child.tag == _q("t"):
            parts.append(child.text or "")
        elif child.tag == _q("r"):
            for t in child.iter(_q("t")):
                parts.append(t.text or "")
    return "".join(parts)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Za-z]+", ref or "")
    if not letters:
        return -1
    index = 0
    for ch in letters.group(0).upper():
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _row_number(ref: str) -> int | None:
    digits = re.search(r"[0-9]+$", ref or "")
    return int(digits.group(0)) if digits else None


def format_number(value: float) -> str:
    """Shortest decimal text: ``1301`` rather than ``1301.0``."""
    if value == int(value) and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


def serial_to_date(serial: float, date1904: bool = False) -> str:
    base = EPOCH_1904 if date1904 else EXCEL_EPOCH
    return (base + dt.timedelta(days=int(serial // 1))).isoformat()


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = workbook.find(_q("sheets"))
    if sheets is None or len(sheets) == 0:
        raise WorkbookError("no worksheet")
    rid = sheets[0].get(f"{{{REL_NS}}}id")
    target = None
    try:
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target")
    except KeyError:
        target = None
    if not target:
        target = "worksheets/sheet1.xml"
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    if path not in zf.namelist():
        raise WorkbookError("first worksheet missing")
    return path


def _date_styles(zf: zipfile.ZipFile) -> list[bool]:
    try:
        styles = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return []
    custom = {}
    fmts = styles.find(_q("numFmts"))
    if fmts is not None:
        for fmt in fmts:
            custom[int(fmt.get("numFmtId", "-1"))] = fmt.get("formatCode", "")
    flags = []
    xfs = styles.find(_q("cellXfs"))
    if xfs is not None:
        for xf in xfs:
            fid = int(xf.get("numFmtId", "0"))
            flags.append(fid in DATE_FORMAT_IDS or (fid in custom and is_date_format(custom[fid])))
    return flags


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text_of(si) for si in sst.iter(_q("si"))]


def read_first_sheet(content: bytes) -> list:
    """``(row_no, cells)`` of every sheet row with a non-blank cell.

    ``cells`` lists columns A.. up to the last non-blank cell as
    ``(kind, value)`` pairs or ``None`` for a blank cell.  ``kind`` is
    ``date`` (a number with a date format, as yyyy-MM-dd), ``number``,
    ``bool`` or ``text``.  Damage can surface anywhere in decoding, so any
    error means that the content is not a readable workbook, and raises
    ``WorkbookError``.
    """
    try:
        return list(_sheet_rows(content))
    except WorkbookError:
        raise
    except Exception as exc:
        raise WorkbookError(f"{type(exc).__name__}: {exc}") from exc


def _sheet_rows(content: bytes):
    zf = zipfile.ZipFile(io.BytesIO(content))
    sheet_path = _first_sheet_path(zf)
    date_styles = _date_styles(zf)
    strings = _shared_strings(zf)
    date1904 = False
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = workbook.find(_q("workbookPr"))
    if pr is not None and pr.get("date1904") in ("1", "true"):
        date1904 = True
    sheet = ET.fromstring(zf.read(sheet_path))
    data = sheet.find(_q("sheetData"))
    if data is None:
        return
    next_row = 1
    for row in data.iter(_q("row")):
        row_no = int(row.get("r")) if row.get("r") else next_row
        next_row = row_no + 1
        cells: dict[int, tuple[str, str]] = {}
        next_col = 0
        for c in row.iter(_q("c")):
            ref = c.get("r")
            col = _column_index(ref) if ref else next_col
            next_col = col + 1
            cell = _cell_value(c, strings, date_styles, date1904)
            if cell is not None:
                cells[col] = cell
        if not cells:
            continue
        width = max(cells) + 1
        yield row_no, [cells.get(i) for i in range(width)]


def _cell_value(c, strings, date_styles, date1904):
    kind = c.get("t", "n")
    v = c.find(_q("v"))
    raw = v.text if v is not None else None
    if kind == "inlineStr":
        node = c.find(_q("is"))
        text = _text_of(node) if node is not None else ""
        return ("text", text) if text != "" else None
    if raw is None:
        return None
    if kind == "s":
        try:
            text = strings[int(raw)]
        except (ValueError, IndexError) as exc:
            raise WorkbookError("bad shared string index") from exc
        return ("text", text) if text != "" else None
    if kind in ("str", "e"):
        return ("text", raw) if raw != "" else None
    if kind == "b":
        return ("bool", "true" if raw.strip() in ("1", "true") else "false")
    if kind == "d":
        return ("date", raw[:10])
    try:
        number = float(raw)
    except ValueError:
        return ("text", raw)
    style = int(c.get("s", "0"))
    if 0 <= style < len(date_styles) and date_styles[style]:
        return ("date", serial_to_date(number, date1904))
    return ("number", format_number(number))
