"""Workbooks written by the tests themselves, with made-up values, and what decoding gives."""

import io
import zipfile

import pytest

from cellsight.schemas import RAW_WORKBOOKS
from cellsight.sources import workbooks as WB

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINK = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
HEADERS = ["Temperature (C)", "Cycle_Index", "Remark", "Voltage(V)", "Step_Index", "cycle_index"]


def cell(column, row, value, shared):
    place = f'r="{chr(65 + column)}{row}"'
    if value is None:
        return ""
    if value == "#DIV/0!":
        return f'<c {place} t="e"><v>{value}</v></c>'
    if isinstance(value, str) and shared is not None:
        shared.append(value)
        return f'<c {place} t="s"><v>{len(shared) - 1}</v></c>'
    if isinstance(value, str):
        return f'<c {place} t="inlineStr"><is><r><t>{value[:3]}</t></r><r><t>{value[3:]}</t></r></is></c>'
    return f"<c {place}><v>{value}</v></c>"


def workbook(sheets, share=False):
    """Bytes of a workbook: ``sheets`` maps names to rows; files are numbered against their order."""
    shared, out = [] if share else None, io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        listed, links = "", ""
        for i, (name, rows) in enumerate(sheets.items()):
            file = f"sheet{len(sheets) - i}.xml"
            listed += f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i}"/>'
            links += f'<Relationship Id="rId{i}" Target="{"/xl/" if i % 2 else ""}worksheets/{file}"/>'
            body = "".join(f'<row r="{r}">' + "".join(cell(c, r, v, shared) for c, v in enumerate(row)) + "</row>" for r, row in enumerate(rows, 1))
            archive.writestr(f"xl/worksheets/{file}", f"<worksheet {MAIN}><sheetData>{body}</sheetData></worksheet>")
        archive.writestr("xl/workbook.xml", f"<workbook {MAIN} {LINK}><sheets>{listed}</sheets></workbook>")
        archive.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{links}</Relationships>")
        if share:
            archive.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>" + "".join(f"<si><t>{text}</t></si>" for text in shared) + "</sst>")
    return out.getvalue()


ROWS = [HEADERS, [25.5, 1, "ok", 3.7, 2, 9], [None, 2, "ok", "#DIV/0!", 2.0, 9], ["warm", 3.5, None, 4.1e0, None, 9], []]
WANT = [(1, 1, 2, 3.7, 25.5), (2, 2, 2, None, None), (3, None, None, 4.1, None), (4, None, None, None, None)]
INFO = [["Test name", "made up"], ["Cycles", 3]]


@pytest.mark.parametrize("share", [False, True])
def test_decodes_first_sheet_that_is_not_info(spark, share):
    good = workbook({"Info": INFO, "Channel_1-001": ROWS, "Statistics_1-001": [HEADERS, [1, 1, "x", 1, 1, 1]]}, share)
    broken, inside = bytearray(good), good.index(b"worksheets/sheet2.xml") + 60  # in the data sheet's packed text
    broken[inside:inside + 30] = bytes(30)
    files = {"a.xlsx": good, "a (1).xlsx": good, "cut.xlsx": good[:-200], "flipped.xlsx": bytes(broken), "old.xls": WB.LEGACY_START + b"x" * 50,
             "setup.xlsx": workbook({"Info": INFO}, share), "blank.xlsx": workbook({"Channel_1-001": [HEADERS]}, share), "none.xlsx": b""}
    table = spark.createDataFrame([(f"inbox/CS2/CS2_N1/{name}", data) for name, data in files.items()], RAW_WORKBOOKS).repartition(2)
    decoded = WB.decode_files(table).cache()
    rows = WB.sample_rows(decoded).orderBy("path", "row_number").collect()
    assert {(r.series, r.cell_id, r.sheet_name) for r in rows} == {("CS2", "CS2_N1", "Channel_1-001")}
    assert {r.current_a for r in rows} == {None}
    for name in ("a.xlsx", "a (1).xlsx"):
        assert [(r.row_number, r.cycle_index, r.step_index, r.voltage_v, r.temperature_c) for r in rows if r.path.endswith("/" + name)] == WANT
    reasons = {r.path.rsplit("/", 1)[1]: r.reason.split(":")[0] for r in WB.rejected_files(decoded).collect()}
    assert reasons == {"cut.xlsx": "damaged", "flipped.xlsx": "damaged", "old.xls": "legacy .xls workbook", "setup.xlsx": "no data sheet",
                       "blank.xlsx": "no data rows", "none.xlsx": "empty file"}


def test_no_files_give_no_rows(spark):
    assert WB.decode_files(spark.createDataFrame([], RAW_WORKBOOKS)).count() == 0


def test_every_delivered_file_is_accounted_for(spark, sf001):
    files = spark.read.schema(RAW_WORKBOOKS).parquet(f"{sf001}/raw_workbooks.parquet")
    decoded = WB.decode_files(files).cache()
    paths = {r.path for r in decoded.select("path").distinct().collect()}
    assert paths == {r.path for r in files.select("path").collect()}
    assert WB.rejected_files(decoded).where("reason LIKE 'damaged%' AND path NOT LIKE '%partial%'").count() == 0
