"""Decoding cycler workbooks (.xlsx, a zip of XML files) into sample rows inside Spark tasks.

A table of files (``path``, ``content``) is decoded where it is read, one file
at a time. XML is read as a stream, so a sheet takes the memory of its
numbers alone, of which the format allows a million rows. A file gives its rows
only after it has been read to its end; a damaged one gives a reason instead,
and the other files of its task are not affected.
"""

from __future__ import annotations

import io
import math
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.sources.samples import INFO_SHEET_WORD, with_folder_keys

#: Headers of the data sheet, with the column and type that each gives.
HEADERS = {
    "Cycle_Index": ("cycle_index", "bigint"), "Step_Index": ("step_index", "bigint"), "Step_Time": ("step_time_s", "double"),
    "Current(A)": ("current_a", "double"), "Voltage(V)": ("voltage_v", "double"),
    "Charge_Capacity(Ah)": ("charge_capacity_ah", "double"), "Discharge_Capacity(Ah)": ("discharge_capacity_ah", "double"),
    "Temperature (C)": ("temperature_c", "double"),
}
LEGACY_START = b"\xd0\xcf\x11\xe0"
DECODED = ("path string, sheet_name string, row_number bigint, " + ", ".join(f"{name} {kind}" for name, kind in HEADERS.values())
           + ", reason string")
SAMPLE_COLUMNS = ["path", "series", "cell_id", "sheet_name", "row_number", *[name for name, _ in HEADERS.values()]]


class Unreadable(Exception):
    """A workbook that gives no rows; the message is the reason."""


def _elements(archive: zipfile.ZipFile, name: str, wanted: str) -> Iterator[ElementTree.Element]:
    """Elements of one local name, each forgotten after its use."""
    with archive.open(name) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local(element.tag) == wanted:
                yield element
                element.clear()


def _local(tag: str) -> str:
    return tag.rpartition("}")[2]


def _text(element: ElementTree.Element) -> str:
    """Text of a string item, whose runs may be formatted apart; phonetic notes don't count."""
    if _local(element.tag) == "rPh":
        return ""
    return (element.text or "" if _local(element.tag) == "t" else "") + "".join(map(_text, element))


def data_sheet(archive: zipfile.ZipFile) -> tuple[str, str]:
    """Name and file of the first sheet, in the workbook's own order, that isn't an info sheet."""
    files = {each.get("Id"): each.get("Target") for each in _elements(archive, "xl/_rels/workbook.xml.rels", "Relationship")}
    for sheet in _elements(archive, "xl/workbook.xml", "sheet"):
        name = sheet.get("name", "")
        if INFO_SHEET_WORD not in name:
            place = next(value for key, value in sheet.attrib.items() if _local(key) == "id" and key != "id")
            return name, posixpath.normpath(posixpath.join("/xl", files[place])).lstrip("/")
    raise Unreadable("no data sheet")


def _column(reference: str | None, following: int) -> int:
    """Column of a cell from a reference like ``AB12``, from 0; cells without one follow each other."""
    letters = (reference or "").rstrip("0123456789")
    if not letters:
        return following
    place = 0
    for letter in letters:
        place = place * 26 + ord(letter) - ord("A") + 1
    return place - 1


def _cells(row: ElementTree.Element) -> Iterator[tuple[int, str, ElementTree.Element]]:
    """Column, type and element of each cell of a row."""
    column = -1
    for cell in row:
        if _local(cell.tag) == "c":
            column = _column(cell.get("r"), column + 1)
            yield column, cell.get("t", "n"), cell


def _value(cell: ElementTree.Element) -> str | None:
    return next((part.text for part in cell if _local(part.tag) == "v"), None)


def _header_names(row: ElementTree.Element, archive: zipfile.ZipFile) -> dict[int, str]:
    names, shared = {}, {}
    for column, kind, cell in _cells(row):
        if kind == "s":
            shared[int(_value(cell))] = column
        elif kind in ("inlineStr", "str"):
            names[column] = _text(cell) if kind == "inlineStr" else _value(cell) or ""
    if shared:
        for place, item in enumerate(_elements(archive, "xl/sharedStrings.xml", "si")):
            if place in shared:
                names[shared[place]] = _text(item)
    return names


def _number(cell: ElementTree.Element, whole: bool) -> float | int | None:
    text = _value(cell)
    try:
        number = float(text) if text else math.nan
    except ValueError:
        return None
    if not math.isfinite(number) or (whole and number != int(number)):
        return None
    return int(number) if whole else number


def decode_workbook(path: str, content: bytes | None) -> pa.RecordBatch:
    """Rows of a workbook's data sheet; raises ``Unreadable`` if there are none to be had."""
    if not content:
        raise Unreadable("empty file")
    if content.startswith(LEGACY_START) or path.lower().endswith(".xls"):
        raise Unreadable("legacy .xls workbook")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet, file = data_sheet(archive)
            columns: dict[str, list] = {name: [] for name, _ in HEADERS.values()}
            numbers: list[int] = []
            placed: dict[int, tuple[str, bool]] = {}
            top = None
            for row in _elements(archive, file, "row"):
                at = int(row.get("r") or (top or 0) + len(numbers) + 1)
                if top is None:
                    top = at
                    for column, header in sorted(_header_names(row, archive).items(), reverse=True):
                        if header in HEADERS:  # of equal headers the first counts
                            placed = {c: each for c, each in placed.items() if each[0] != HEADERS[header][0]}
                            placed[column] = HEADERS[header][0], HEADERS[header][1] == "bigint"
                    continue
                found = {placed[column][0]: _number(cell, placed[column][1]) for column, kind, cell in _cells(row) if kind == "n" and column in placed}
                numbers.append(at - top)
                for name, values in columns.items():
                    values.append(found.get(name))
    except (zipfile.BadZipFile, zlib.error, EOFError, ElementTree.ParseError, KeyError, ValueError, TypeError,
            StopIteration, NotImplementedError, RuntimeError) as error:
        raise Unreadable(f"damaged: {error}") from error
    if not numbers:
        raise Unreadable("no data rows")
    n = len(numbers)
    arrays = [pa.array([path] * n), pa.array([sheet] * n), pa.array(numbers, pa.int64()),
              *[pa.array(columns[name], pa.int64() if kind == "bigint" else pa.float64()) for name, kind in HEADERS.values()],
              pa.nulls(n, pa.string())]
    return pa.RecordBatch.from_arrays(arrays, ["path", "sheet_name", "row_number", *columns, "reason"])


def _rejected(path: str, reason: str, schema: pa.Schema) -> pa.RecordBatch:
    known = {"path": path, "reason": reason}
    return pa.RecordBatch.from_arrays([pa.array([known.get(field.name)], field.type) for field in schema], schema=schema)


EMPTY = pa.schema([("path", pa.string()), ("sheet_name", pa.string()), ("row_number", pa.int64()),
                   *[(name, pa.int64() if kind == "bigint" else pa.float64()) for name, kind in HEADERS.values()], ("reason", pa.string())])


def decode_files(files: DataFrame) -> DataFrame:
    """Every row of every readable workbook, and one row with a ``reason`` for every other file.

    A task holds the files of its input split, so their number does not matter.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                path = batch.column(0)[at].as_py()
                try:
                    yield decode_workbook(path, batch.column(1)[at].as_py())
                except Unreadable as error:
                    yield _rejected(path, str(error), EMPTY)

    return files.select("path", "content").mapInArrow(decoded, DECODED)


def sample_rows(decoded: DataFrame) -> DataFrame:
    """Decoded rows with the series and cell that their folder names."""
    return with_folder_keys(decoded.where(F.col("reason").isNull())).select(*SAMPLE_COLUMNS)


def rejected_files(decoded: DataFrame) -> DataFrame:
    """Files without rows, and why."""
    return decoded.where(F.col("reason").isNotNull()).select("path", "reason")
