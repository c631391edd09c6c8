from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pytest

from tablegate import read_uploads
from tablegate.plans.checking import load_workbooks
from tests import samples
from tests.helpers import collect_sorted

STRINGS = """<si><t>value</t></si><si><r><t>rich </t></r><r><t>text</t></r><rPh><t>reading aid</t></rPh></si>
    <si><t/></si><si><t> a_x000D_&amp;_x005F_x000D_ </t></si>"""
STYLES = r"""<numFmts><numFmt numFmtId="164" formatCode="yyyy\-mm\-dd"/>
    <numFmt numFmtId="165" formatCode="[Red]0.0 &quot;mm&quot;"/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""


def test_parses_upload_file_names(spark, tmp_path):
    for name in (
        "17~204~20240131T120000~v%C3%A4xt a+b.part-2-of-3.xml",
        "18~50%.xlsx",
        "plain.xlsx",
    ):
        (tmp_path / name).write_bytes(b"x")
    uploads = {
        row.file_name: row for row in read_uploads(spark, str(tmp_path)).collect()
    }
    assert uploads["växt a+b.xml"][:6] == (
        17,
        204,
        2,
        3,
        "växt a+b.xml",
        datetime(2024, 1, 31, 12),
    )
    assert (uploads["50%.xlsx"].submission_id, uploads["50%.xlsx"].n_parts) == (18, 1)
    assert (
        uploads["plain.xlsx"].submission_id is None
        and uploads["plain.xlsx"].sent_at is not None
    )


def test_loads_latest_upload_and_quarantines_corrupt_files(
    spark, catalog, store, tmp_path
):
    upload_dir = tmp_path / "up loads"
    upload_dir.mkdir()
    valid_workbook = samples.build_workbook(
        {"taxa_sheet": [["species"], [None], ["Betula"]], "Read me": [["x"]]}
    )
    # Synthetic corrupt files: truncated, empty, not a ZIP archive, and malformed after many valid rows.
    files = {
        "1~20240102T000000~new.xlsx": valid_workbook,
        "2~cut.xlsx": valid_workbook[:200],
        "3~empty.xlsx": b"",
        "4~text.xlsx": b"a;b",
    }
    files["1~20240101T000000~old.xlsx"] = samples.build_workbook(samples.VALID_SHEETS)
    corrupt_sheet_xml = (
        "<row><c><v>1</v></c></row>" * 600 + '<row><c t="s"><v>7</v></c></row>'
    )
    files["5~half.xlsx"] = samples.build_xlsx({"sites": corrupt_sheet_xml})
    for name, content in files.items():
        (upload_dir / name).write_bytes(content)
    for _ in range(2):
        workbooks = load_workbooks(store, catalog, read_uploads(spark, str(upload_dir)))
    assert collect_sorted(workbooks.cells) == [
        (1, "taxa_sheet", 1, 1, "species", "text", "species"),
        (1, "taxa_sheet", 3, 1, "species", "text", "Betula"),
    ]
    expected_sizes = [(2, 200), (3, 0), (4, 3), (5, len(files["5~half.xlsx"]))]
    assert (
        collect_sorted(store.quarantine.read(), "submission_id", "length(content)")
        == expected_sizes
    )
    assert collect_sorted(store.ignored_sheets.read()) == [(1, "new.xlsx", "Read me")]
