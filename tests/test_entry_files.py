"""Loading delimited and workbook entries from files. All file contents here are made up for the tests."""

import io
import zipfile

from tablestage.jobs import budgets
from tablestage.operators import tables as tbl
from tablestage.sources.entries import delivered_cells, file_cells, typed_table
from tablestage.sources.ingest import IngestSources, ingest, ingest_new_deliveries
from tablestage.sources.xlsx import workbook_cells

from compare import data_dir

ENTRY = {"entry_name": "shop", "file_format": "csv", "filepath": "in/*.csv", "load_args": {"sep": ";", "nullValue": "n/a"}}
FILES = {
    "a.csv": 'id;Name;price\n1;"x;y";1.5\n\n2;n/a;2;left over;;"6"\n',
    "b.csv": 'price;id\n3;3\n3;3\n4;4;"sur""plus"\n',
}


def _write(folder):
    (folder / "in").mkdir()
    for name, text in FILES.items():
        (folder / "in" / name).write_text(text)


def _expected():
    return sorted([(1, "x;y", 1.5, []), (2, None, 2.0, ["left over", "6"]), (3, None, 3.0, []), (3, None, 3.0, []), (4, None, 4.0, ['sur"plus'])], key=str)


def _rows(df):
    return sorted([(r.id, r.Name, r.price, r._extra) for r in df.collect()], key=str)


def test_columns_are_found_by_each_files_header(spark, tmp_path):
    _write(tmp_path)
    got = typed_table(ENTRY, *file_cells(spark, ENTRY, str(tmp_path)))
    assert _rows(got) == _expected()
    assert dict(got.dtypes)["price"] == "double"


def _lines(spark, files, arrived="2025-01-01 00:00:00"):
    rows = [("shop", k, n, i + 1, line) for k, (n, t) in enumerate(files.items()) for i, line in enumerate(t.split("\n"))]
    df = spark.createDataFrame(rows, "entry_name string, file_id bigint, file_path string, line_no int, line string")
    return df.selectExpr("*", f"timestamp_ntz'{arrived}' as arrived_at")


def test_delivered_lines_load_like_files(spark):
    assert _rows(typed_table(ENTRY, *delivered_cells(ENTRY, _lines(spark, FILES)))) == _expected()


def test_ingest_loads_from_the_entrys_path(spark, tmp_path):
    _write(tmp_path)
    root = str(tmp_path / "out")
    assert [r.n_rows for r in ingest(spark, {"shop": ENTRY}, ["shop"], IngestSources(base=str(tmp_path)), root).collect()] == [5]
    assert _rows(tbl.read_raw(spark, f"{root}/shop")) == _expected()


def test_later_values_may_widen_a_column(spark, tmp_path):
    import datetime as dt

    old = _lines(spark, {"a.csv": "id;Name\n1;x"})
    new = _lines(spark, {"b.csv": "id;Name\nA7;y"}, "2025-02-01 00:00:00").selectExpr("* except (file_id)", "file_id + 9 as file_id")
    root, since = str(tmp_path), dt.datetime(2025, 1, 15)
    sources = IngestSources(lines=old.unionByName(new))
    ingest(spark, {"shop": ENTRY}, ["shop"], sources, root, until=since)
    ingest_new_deliveries(spark, {"shop": ENTRY}, ["shop"], sources, root, since)
    assert {(r.id, r.Name) for r in tbl.read_raw(spark, f"{root}/shop").collect()} == {("1", "x"), ("A7", "y")}


def _workbook(sheet: str) -> bytes:
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "_rels/.rels": f'<Relationships><Relationship Id="r1" Type="{rel}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name=" Jan" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships><Relationship Id="r1" Type="{rel}/worksheet" Target="worksheets/s9.xml"/>'
        f'<Relationship Id="r2" Type="{rel}/sharedStrings" Target="/xl/strings.xml"/></Relationships>',
        "xl/strings.xml": f"<sst {main}><si><t>id</t></si><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>no</t></rPh></si></sst>",
        "xl/worksheets/s9.xml": f"<worksheet {main}><sheetData>{sheet}</sheetData></worksheet>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return out.getvalue()


def test_workbook_cells():
    book = _workbook(
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="s"><v>1</v></c></row>'
        '<row r="4"><c r="A4"><v>7</v></c><c r="B4"/><c r="C4" t="inlineStr"><is><t> a </t></is></c><c r="D4" t="str"><f>X()</f><v>5</v></c></row>'
    )
    assert workbook_cells(book) == [
        (" Jan", 0, 0, "s", "id"), (" Jan", 0, 27, "s", "two runs"),
        (" Jan", 3, 0, "n", "7"), (" Jan", 3, 2, "inlineStr", " a "), (" Jan", 3, 3, "str", "5"),
    ]
    for broken in (b"", b"text", book[:-30], book[:200], _workbook("<row>")):
        assert workbook_cells(broken) is None


def test_workbook_files_load_as_a_sheet_set(spark):
    got = budgets.load_workbook_files(spark, data_dir("sf0.001")).collect()
    assert got and len({(r.file_path, r.sheet_idx, r.row_idx) for r in got}) == len(got)
    assert any(r.amount is not None for r in got) and any(r.booked_on is not None for r in got)
