"""Rows of spreadsheet workbooks (.xlsx), read by column name from each workbook's first tab.

Python only unzips the files. Spark parses the XML parts, looks up shared texts and
explodes the rows, so workbooks are read in parallel and none passes through the driver.
"""

from __future__ import annotations

import io
import zipfile
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

XML = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}
TEXT = "t: string, r: array<struct<t: string>>"  # plain, or in runs of different fonts
BOOK = "workbookPr struct<_date1904: string>, sheets struct<sheet: array<struct<_id: string>>>"
LINKS = "Relationship array<struct<_Id: string, _Target: string>>"
SHARED = f"si array<struct<{TEXT}>>"
STYLES = ("numFmts struct<numFmt: array<struct<_numFmtId: int, _formatCode: string>>>, "
          "cellXfs struct<xf: array<struct<_numFmtId: int>>>")
SHEET = f"sheetData struct<row: array<struct<_r: int, c: array<struct<_r: string, _t: string, _s: int, v: string, is: struct<{TEXT}>>>>>>"

# Numbers of the file format's own date and time formats.
DATE_FORMATS = (14, 22)


def workbook_files(spark: SparkSession, glob: str) -> DataFrame:
    """``file_name`` and ``content`` of all workbooks on a path; fails if there is none."""
    return spark.read.format("binaryFile").load(glob).select(F.col("path").alias("file_name"), "content")


@F.pandas_udf(MapType(StringType(), StringType()))
def xml_parts(contents: pd.Series) -> pd.Series:
    """The XML parts of zipped files by name, or null for what isn't a readable zip file."""
    def parts(content):
        try:
            with zipfile.ZipFile(io.BytesIO(content or b"")) as book:
                names = [n for n in book.namelist() if n.startswith("xl/") and n.endswith((".xml", ".rels"))]
                return {n: book.read(n).decode("utf-8-sig") for n in names}
        except (zipfile.BadZipFile, UnicodeDecodeError, zlib.error):
            return None

    return contents.map(parts)


def _plain(text: Column) -> Column:
    """A text element as one string."""
    return F.coalesce(text["t"], F.array_join(F.transform(text["r"], lambda r: r["t"]), ""))


def _date_styles(styles: Column) -> Column:
    """For each cell style, whether it shows a number as a date."""
    def shows_date(style):
        own = F.filter(styles["numFmts"]["numFmt"], lambda f: f["_numFmtId"] == style["_numFmtId"])
        code = F.regexp_replace(F.get(own, 0)["_formatCode"], r'\[[^\]]*\]|"[^"]*"|\\.', "")
        return style["_numFmtId"].between(*DATE_FORMATS) | F.coalesce(code.rlike("[yYdD]"), F.lit(False))

    return F.transform(styles["cellXfs"]["xf"], shows_date)


def tab_rows(books: DataFrame) -> DataFrame:
    """One row per row below the header of each workbook's first tab.

    ``content`` gives way to ``row_no``, the sheet's row number, and ``cells``: an array
    of name (from the header), text, number and date. A number cell has its digits as
    text, and a date only if its style shows one. Rows without any value have no cells.
    A workbook that can't be read gives one row whose ``row_no`` is null.
    """
    opened = books.withColumn("_parts", xml_parts("content")).drop("content")
    part = lambda name, schema: F.from_xml(F.try_element_at("_parts", name), schema, XML)
    parsed = opened.select(
        "*", part(F.lit("xl/workbook.xml"), BOOK).alias("_book"), part(F.lit("xl/_rels/workbook.xml.rels"), LINKS).alias("_links"),
        part(F.lit("xl/sharedStrings.xml"), SHARED).alias("_shared"), part(F.lit("xl/styles.xml"), STYLES).alias("_styles"))
    first = F.get(F.col("_book.sheets.sheet"), 0)["_id"]
    target = F.get(F.filter("_links.Relationship", lambda link: link["_Id"] == first), 0)["_Target"]
    path = F.when(target.startswith("/"), F.substring(target, 2, 1 << 20)).otherwise(F.concat(F.lit("xl/"), target))
    epoch = F.when(F.col("_book.workbookPr._date1904").isin("1", "true"), F.lit("1904-01-01")).otherwise(F.lit("1899-12-30"))
    sheets = parsed.select(
        *opened.columns, F.transform("_shared.si", _plain).alias("_texts"), _date_styles(F.col("_styles")).alias("_dates"),
        epoch.cast("date").alias("_epoch"), part(path, SHEET).alias("_sheet"))

    def cell(c, i):
        number = F.when(F.coalesce(c["_t"], F.lit("n")) == "n", c["v"].try_cast("double"))
        text = F.when(c["_t"] == "s", F.get("_texts", c["v"].try_cast("int"))).when(c["_t"] == "inlineStr", _plain(c["is"]))
        whole = (number == F.floor(number)) & (F.abs(number) < 1e15)
        digits = F.when(whole, number.cast("long").cast("string")).otherwise(c["v"])
        is_date = F.coalesce(F.get("_dates", F.coalesce(c["_s"], F.lit(0))), F.lit(False))
        return F.struct(
            F.coalesce(F.regexp_extract(c["_r"], "^[A-Z]+", 0), F.char(i + 65)).alias("column"),
            F.coalesce(text, F.when(number.isNotNull(), digits).otherwise(c["v"])).alias("text"), number.alias("number"),
            F.when(is_date & number.between(0, 2958465), F.date_add("_epoch", F.floor(number).cast("int"))).alias("date"))

    filled = lambda row: F.filter(F.transform(row["c"], cell), lambda c: F.length(c["text"]) > 0)
    rows = F.transform("_sheet.sheetData.row", lambda row, i: F.struct(F.coalesce(row["_r"], i + 1).alias("row_no"), filled(row).alias("cells")))
    kept = [c for c in opened.columns if c != "_parts"]
    listed = sheets.select(*kept, F.col("_sheet.sheetData").isNull().alias("_unread"), rows.alias("_rows"))
    header = F.get("_rows", 0)["cells"]

    def named(c):
        name = F.get(F.filter(F.col("_header"), lambda h: h["column"] == c["column"]), 0)["text"]
        return F.struct(F.trim(name).alias("name"), c["text"].alias("text"), c["number"].alias("number"), c["date"].alias("date"))

    below = F.when(F.col("_unread"), F.array(F.lit(None))).otherwise(F.slice("_rows", 2, 1 << 30))
    exploded = listed.withColumn("_header", header).select(*kept, "_header", F.explode(below).alias("_row"))
    return exploded.select(*kept, F.col("_row.row_no").alias("row_no"), F.coalesce(F.transform("_row.cells", named), F.array()).alias("cells"))


def cell_of(name: str) -> Column:
    """The cell of ``tab_rows`` under a header, null if it is empty."""
    return F.get(F.filter("cells", lambda c: c["name"] == name), 0)
