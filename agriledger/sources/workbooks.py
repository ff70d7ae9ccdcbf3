"""Reading a folder of spreadsheet workbooks (``.xlsx``, ``.xlsm``) as one table.

The folder is listed by Spark as binary files, and each workbook is decoded by
the task that holds it (``mapInPandas``), so many workbooks are read in
parallel and no file passes through the driver. Only the first sheet of each
workbook is read; its first row is the header, and columns are aligned to the
requested schema by header name, in any order. Subfolders and files that are
not workbooks are ignored.

An ``.xlsx`` file is a zip archive of XML parts; the decoder below reads the
workbook part for the first sheet, the shared strings, and the cells of that
sheet (shared, inline and plain strings, numbers, booleans, skipped cells).
Cells bound for a timestamp column may hold a date serial (days since
1899-12-30) or ISO text.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import IO
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_EPOCH = _dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
#: Rows that leave a task at once.
BATCH_ROWS = 10_000


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text_of(node: ElementTree.Element | None) -> str:
    if node is None:
        return ""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = first.get(f"{_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("workbook has no first sheet")


def _elements(stream: IO[bytes], tag: str, within: str) -> Iterator[ElementTree.Element]:
    """The ``tag`` elements directly in ``within``, one at a time; each is dropped after its turn."""
    holder = None
    for event, element in ElementTree.iterparse(stream, events=("start", "end")):
        if event == "start" and element.tag == f"{_MAIN}{within}":
            holder = element
        elif event == "end" and element.tag == f"{_MAIN}{tag}":
            yield element
            holder.clear()


def _value(cell: ElementTree.Element, shared: list[str]) -> object:
    kind, raw = cell.get("t", "n"), cell.find(f"{_MAIN}v")
    if kind == "inlineStr":
        return _text_of(cell.find(f"{_MAIN}is"))
    if raw is None or raw.text is None:
        return None
    if kind == "s":
        return shared[int(raw.text)]
    if kind in ("str", "e"):
        return raw.text
    return raw.text == "1" if kind == "b" else float(raw.text)


def sheet_rows(content: bytes) -> Iterator[list[object]]:
    """Cell values of the first sheet, row by row (None for blank cells).

    The sheet is parsed as it is read, so memory holds one row and the workbook's distinct
    texts. Rows that the sheet leaves out before its last one are blank rows.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        with book.open("xl/sharedStrings.xml") as stream:
            shared = [_text_of(text) for text in _elements(stream, "si", "sst")]
    with book.open(_first_sheet_path(book)) as stream:
        expected = 1
        for row in _elements(stream, "row", "sheetData"):
            number = int(row.get("r", expected))
            for _ in range(expected, number):
                yield []
            expected = number + 1
            values: list[object] = []
            for cell in row.iter(f"{_MAIN}c"):
                index = _column_index(cell.get("r")) if cell.get("r") else len(values)
                values.extend([None] * (index + 1 - len(values)))
                values[index] = _value(cell, shared)
            yield values


def _to_timestamp(value: object) -> _dt.datetime | None:
    if value is None or value == "":
        return None
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        micros = round(float(value) * 86_400_000_000)
        return _EPOCH + _dt.timedelta(microseconds=micros)
    return pd.Timestamp(str(value).replace("/", "-")).to_pydatetime()


def _convert(value: object, kind: T.DataType) -> object:
    if value is None or (isinstance(value, str) and value == "" and not isinstance(kind, T.StringType)):
        return None
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return _to_timestamp(value)
    if isinstance(kind, T.DateType):
        stamp = _to_timestamp(value)
        return stamp.date() if stamp else None
    if isinstance(kind, T.DoubleType):
        return float(value)
    if isinstance(kind, T.LongType):
        return int(float(value))
    if isinstance(kind, T.StringType):
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return str(value)
    return value


class MissingHeadingError(ValueError):
    """A workbook's first sheet lacks a heading that its rows are read by."""


def find_headings(header: list[object], headings: Mapping[str, Sequence[str]]) -> tuple[dict[str, int], list[str]]:
    """The place of each field's column, and the headings that are missing.

    ``headings`` has the accepted headings of every field; a missing field is named by its first.
    """
    titles = [str(h).strip() if h is not None else None for h in header]
    places = {field: titles.index(name) for field, names in headings.items() for name in reversed(names) if name in titles}
    return places, [names[0] for field, names in headings.items() if field not in places]


def _decoder(schema: T.StructType, headings: Mapping[str, Sequence[str]], summary: bool) -> Callable:
    names = [f.name for f in schema.fields]

    def frame(workbook: str, records: list[list[object]], missing: str | None = None, count: int | None = None) -> pd.DataFrame:
        out = pd.DataFrame(records, columns=names, dtype=object)
        out.insert(0, "workbook", workbook)
        return out.assign(missing_heading=missing, sheet_rows=pd.array([count] * len(out), "Int64")) if summary else out

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, content in ((p, c) for batch in batches for p, c in zip(batch["path"], batch["content"])):
            name = path.rstrip("/").rsplit("/", 1)[-1]
            rows = sheet_rows(bytes(content))
            places, missing = find_headings(next(rows, []), headings)
            if missing and not summary:
                raise MissingHeadingError(f"{name} has no column {', '.join(missing)}")
            records, count = [], 0
            for row in rows:
                count += 1
                if missing:
                    continue
                records.append([_convert(row[places[f.name]] if places[f.name] < len(row) else None, f.dataType) for f in schema.fields])
                if len(records) == BATCH_ROWS:
                    yield frame(name, records)
                    records = []
            if records:
                yield frame(name, records)
            if summary:
                yield frame(name, [[None] * len(names)], ", ".join(missing) or None, count)
    return decode


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, headings: Mapping[str, Sequence[str]] | None = None,
                   summary: bool = False) -> DataFrame:
    """Stack the first sheet of every ``.xlsx`` and ``.xlsm`` file directly in ``folder``.

    Returns ``workbook`` (the file name) and ``schema``'s fields. ``headings`` maps a field to the
    headings that its column may have (default: the field's name); a workbook that lacks one
    ends the read with a :class:`MissingHeadingError`. Blank cells are null, and blank rows
    are rows. Subfolders and other files are ignored.

    With ``summary``, workbooks that lack a heading are passed over instead, and every workbook
    adds one row without values: ``missing_heading`` and ``sheet_rows``, its number of data rows.
    """
    base = folder.rstrip("/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xls[xm]")
             .option("recursiveFileLookup", "false").load(f"{base}/*.xls[xm]"))
    files = files.where(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).endswith(base.split(":", 1)[-1]))
    wanted = {f.name: (headings or {}).get(f.name, [f.name]) for f in schema.fields}
    columns = [T.StructField("workbook", T.StringType()), *schema.fields]
    if summary:
        columns += [T.StructField("missing_heading", T.StringType()), T.StructField("sheet_rows", T.LongType())]
    return files.select("path", "content").mapInPandas(_decoder(schema, wanted, summary), T.StructType(columns))
