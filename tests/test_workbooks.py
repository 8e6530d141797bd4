"""Workbook feeds: odd files built here, and all landed workbooks against a plain XML reading."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from xml.etree import ElementTree

import pytest

from meteolake.plans.workbooks import workbook_feed, workbook_station_feed
from meteolake.sources import tables
from meteolake.sources.workbooks import tab_rows, workbook_files

HEAD = '<?xml version="1.0" encoding="UTF-8"?>\n'
STYLES = '<styleSheet><numFmts><numFmt numFmtId="170" formatCode="[Red]0.0"/><numFmt numFmtId="171" formatCode="d/m/yy"/></numFmts><cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>'
BOOKS = "workbook_id long, station_id long, feed string, file_name string, content binary"


def workbook(rows: str, shared="", book='<sheets><sheet name="Data" id="a"/><sheet name="Notes" id="b"/></sheets>', target="worksheets/sheet2.xml"):
    """A made-up workbook whose first tab is stored second."""
    parts = {
        "xl/workbook.xml": f"<workbook>{book}</workbook>",
        "xl/_rels/workbook.xml.rels": f'<Relationships><Relationship Id="b" Target="worksheets/sheet1.xml"/><Relationship Id="a" Target="{target}"/></Relationships>',
        "xl/worksheets/sheet1.xml": '<worksheet><sheetData><row r="1"><c r="A1"><v>99</v></c></row><row r="2"><c r="A2"><v>1</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f"<worksheet><sheetData>{rows}</sheetData></worksheet>",
        "xl/styles.xml": STYLES,
        "xl/media/photo.png": b"\xff\xfe not text",
    }
    if shared:
        parts["xl/sharedStrings.xml"] = f"<sst>{shared}</sst>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        for name, part in parts.items():
            file.writestr(name, part if isinstance(part, bytes) else HEAD + part)
    return out.getvalue()


def inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


HEADER = '<row r="1">' + inline("A1", "pres") + inline("B1", " date ") + inline("C1", "tavg") + inline("D1", "prcp") + "</row>"
STATION_ROWS = (
    HEADER
    + '<row r="2"><c r="A2"><v>940.5</v></c><c r="B2" s="1"><v>45717</v></c><c r="C2"><v>1.5</v></c><c r="D2"><v>0.2</v></c></row>'
    + '<row r="3"></row><row r="5"><c r="A5" s="1"/></row>'
    + '<row r="6">' + inline("B6", "2025-03-02") + inline("C6", "NA") + "</row>"
    + '<row r="7"><c r="B7" s="2"><v>45718</v></c></row>'  # a number that isn't shown as a date
    + '<row r="8"><c r="B8" s="3"><v>45718.75</v></c><c r="A8"><v>1E3</v></c></row>'
    + '<row r="9">' + inline("B9", "2025-02-30") + "</row>"
)
RAIN_ROWS = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
    '<row r="2"><c r="A2"><v>20250301</v></c><c r="B2"><v>0.6</v></c></row>'
    '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3" t="s"><v>3</v></c></row>'
    '<row r="4"><c r="A4" t="s"><v>4</v></c><c r="B4"><v>7</v></c></row>'
    '<row r="5"><c r="A5"><v>20250301</v></c><c r="B5"><v>0.6</v></c></row>'
)
SHARED = "<si><t>date</t></si><si><r><t>ra</t></r><r><t>in</t></r></si><si><t> 20250302 </t></si><si><t>0,5</t></si><si><t>20250303.0</t></si>"


@pytest.fixture(scope="module")
def books(spark):
    rows = [(1, 5, "station", "a.xlsx", workbook(STATION_ROWS)), (2, 5, "rain", "b.xlsx", workbook(RAIN_ROWS, SHARED, target="/xl/worksheets/sheet2.xml")),
            (3, 5, "rain", "c.xlsx", b"not a workbook"), (4, 5, "rain", "d.xlsx", None), (5, 6, "rain", "e.xlsx", workbook("")), (6, 6, "station", "f.xlsx", workbook(HEADER))]
    return spark.createDataFrame(rows, BOOKS)


def test_rows_quarantine_and_unmatched(spark, books, scratch):
    day = lambda d: dt.datetime(2025, 3, d, tzinfo=dt.timezone.utc)
    days = spark.createDataFrame([(1, 5, day(1), 1.5, 0.2, 940.5), (2, 5, day(2), None, float("nan"), float("nan")), (3, 5, day(9), 1.0, 1.0, 1.0)],
                                 "row_id long, station_id long, date timestamp, tavg double, prcp double, pres double")
    reports = spark.createDataFrame([(1, 5, "20250301", "0.60", None), (2, 5, "20250302", "NA", None), (3, 5, "20250302", "1", None), (4, 5, "n/d", "1", None)],
                                    "report_id long, station_id long, day_code string, rain string, published_at timestamp")
    found = workbook_feed(books, days, reports, scratch)
    rows = {(r.workbook_id, r.row_no): tuple(r)[4:] for r in spark.read.parquet(found.rows_path).collect()}
    date = lambda d: dt.date(2025, 3, d)
    assert rows == {
        (1, 2): (date(1), 1.5, 940.5, 0.2, 1, True), (1, 6): (date(2), None, None, None, 0, True), (1, 8): (date(2), None, 1000.0, None, 0, False),
        (2, 2): (date(1), None, None, 0.6, 1, True), (2, 3): (date(2), None, None, None, 0, True), (2, 5): (date(1), None, None, 0.6, 1, True)}
    bad = {(r.workbook_id, r.row_no, r.reason) for r in spark.read.parquet(found.quarantine_path).collect()}
    assert bad == {(1, 7, "bad_date"), (1, 9, "bad_date"), (2, 4, "bad_date"), (3, None, "unreadable"), (4, None, "unreadable")}
    assert {(r.feed, r.table_id) for r in spark.read.parquet(found.unmatched_path).collect()} == {("station", 3), ("rain", 3)}


def test_dates_counted_from_1904_and_files_on_disk(spark, scratch):
    book = workbook(STATION_ROWS, book='<workbookPr date1904="1"/><sheets><sheet id="a"/></sheets>')
    with open(f"{scratch}/old.xlsx", "wb") as file:
        file.write(book)
    rows = {r.row_no: {c.name: c.date for c in r.cells} for r in tab_rows(workbook_files(spark, f"{scratch}/*.xlsx")).collect()}
    assert rows[2]["date"] == dt.date(1904, 1, 1) + dt.timedelta(45717)
    assert rows[3] == rows[5] == {}


def plain_rows(content):
    """Sheet rows of a workbook as {column name: (is text, value)}, read with the standard library."""
    strip = lambda xml: ElementTree.fromstring(re.sub(r' xmlns(:r)?="[^"]*"', "", xml.decode()).replace("r:id", "id"))
    book = zipfile.ZipFile(io.BytesIO(content))
    first = strip(book.read("xl/workbook.xml")).find("sheets/sheet").get("id")
    path = next(r.get("Target") for r in strip(book.read("xl/_rels/workbook.xml.rels")) if r.get("Id") == first)
    shared = [si.findtext("t") for si in strip(book.read("xl/sharedStrings.xml"))] if "xl/sharedStrings.xml" in book.namelist() else []
    out = {}
    for row in strip(book.read(f"xl/{path}")).iter("row"):
        cells = {}
        for c in row:
            kind, value = c.get("t"), c.findtext("v")
            cells[re.sub("[0-9]", "", c.get("r"))] = (kind is not None, shared[int(value)] if kind == "s" else c.findtext("is/t") if kind else value)
        out[int(row.get("r"))] = cells
    names = {column: text for column, (_, text) in out.pop(1).items()}
    return {n: {names[c]: v for c, v in cells.items()} for n, cells in out.items()}


def test_landed_workbooks(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = {}
    for book in tables.read_table(spark, folder, "workbooks").collect():
        for n, cells in plain_rows(book.content).items():
            is_text, date = cells.get("date", (True, ""))
            if book.feed == "station":
                date = dt.date.fromisoformat(date) if is_text and date else dt.date(1899, 12, 30) + dt.timedelta(int(date)) if date else None
            else:
                date = dt.datetime.strptime(date.strip(), "%Y%m%d").date() if re.fullmatch(" *[0-9]{8} *", date) else None
            number = lambda name: float(cells[name][1]) if name in cells and re.fullmatch(r" *[0-9.+-]*[0-9] *", cells[name][1]) else None
            if date:
                measures = [number(name) for name in (("tavg", "pres", "prcp") if book.feed == "station" else ("", "", "rain"))]
                want[book.workbook_id, n] = (date, *measures)
    got = workbook_station_feed(spark, folder).collect()
    assert {(r.workbook_id, r.row_no): (r.date, r.tmean, r.pmean, r.rain) for r in got} == want
    assert len(got) == len(want) and 0.9 < sum(r.in_table for r in got) / len(got) < 1
