"""Small hand-made inputs written as Parquet tables in a temporary folder.

All patents, names, codes and rules here are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

from pyspark.sql import SparkSession

from patfold import schemas

# Twenty rules covering 19 fields; field names follow the published 35-field scheme.
FIELDS = {
    1: ("Electrical machinery, apparatus, energy", 1, "Electrical engineering"),
    2: ("Audio-visual technology", 1, "Electrical engineering"),
    3: ("Telecommunications", 1, "Electrical engineering"),
    4: ("Digital communication", 1, "Electrical engineering"),
    6: ("Computer technology", 1, "Electrical engineering"),
    7: ("IT methods for management", 1, "Electrical engineering"),
    8: ("Semiconductors", 1, "Electrical engineering"),
    10: ("Measurement", 2, "Instruments"),
    11: ("Analysis of biological materials", 2, "Instruments"),
    13: ("Medical technology", 2, "Instruments"),
    14: ("Organic fine chemistry", 3, "Chemistry"),
    15: ("Biotechnology", 3, "Chemistry"),
    16: ("Pharmaceuticals", 3, "Chemistry"),
    23: ("Chemical engineering", 3, "Chemistry"),
    24: ("Environmental technology", 3, "Chemistry"),
    31: ("Mechanical elements", 4, "Mechanical engineering"),
    32: ("Transport", 4, "Mechanical engineering"),
    33: ("Furniture, games", 5, "Other fields"),
    35: ("Civil engineering", 5, "Other fields"),
}
RULES = [
    ("maingroup", "H04N", 5, 2), ("maingroup", "H04N", 7, 3), ("maingroup", "G01N", 33, 11),
    ("maingroup", "B01D", 53, 24),
    ("subclass", "G01N", None, 10), ("subclass", "B01D", None, 23), ("subclass", "G06Q", None, 7),
    ("subclass", "A61K", None, 16), ("subclass", "H01L", None, 8), ("subclass", "H01M", None, 1),
    ("subclass", "H04L", None, 4), ("subclass", "A61B", None, 13), ("subclass", "C07D", None, 14),
    ("subclass", "C12N", None, 15),
    ("prefix3", "G06", None, 6), ("prefix3", "F21", None, 1), ("prefix3", "B60", None, 32),
    ("prefix3", "F16", None, 31), ("prefix3", "E04", None, 35), ("prefix3", "A47", None, 33),
]


def rule_rows():
    out = []
    for i, (kind, value, group, field) in enumerate(RULES, 1):
        name, sector, sector_name = FIELDS[field]
        out.append((i, field, name, sector, sector_name, kind, value, group, None, value))
    return out


def _codes(*codes):
    return [(c, i == 0, False) for i, c in enumerate(codes)]


def _parties(*pairs):
    return [(n, c) for n, c in pairs]


def _cites(*numbers):
    return [(n, "X") for n in numbers]


def golden_publications():
    """Seven made-up publications exercising the roll-up, scope and citation rules."""
    rows = [
        ("PUB1", "F1", 20100315, 20090101, 0, _codes("H04N 5/00", "G06F17/30"), _codes("Y02E10/50"),
         _parties(("ACME", "US"), ("BETA", "DE")), _parties(("INV A", "US")), _cites("PUB2")),
        ("PUB2", "F1", 20110601, 0, 20130101, _codes("G06F17/30", "G06Q10/00"), [],
         _parties(("ACME", "US")), _parties(("INV B", "DE"), ("INV C", "")), _cites("", "PUB9")),
        ("PUB3", "F2", 20150700, 0, 0, _codes("H04W4/00", "A61K8/02", "F21V8/00"), _codes("G06N3/08"),
         _parties(("BETA", "DE"), ("BETA", "")), [], _cites("PUB1", "PUB2")),
        ("PUB4", "F3", 20050101, 20060101, 20080101, [], [], _parties(("", "US")), _parties(("INV D", "JP")),
         _cites("PUB1", "PUB3", "PUB7")),
        ("PUB5", "F4", 0, 0, 0, _codes("H01L21/00"), [], _parties(("GAMMA", "JP")), [], _cites("PUB1", "PUB4")),
        ("PUB6", "-1", 20120101, 0, 0, _codes("H01L21/00"), [], _parties(("ACME", "US")), [], _cites("PUB1")),
        ("PUB7", "F5", 20120101, 0, 20140101, _codes("H01L21/00"), [], _parties(("GAMMA", "JP")),
         _parties(("INV E", "JP")), []),
    ]
    out = []
    for pub, fam, filing, prio, grant, ipc, cpc, apps, invs, cites in rows:
        out.append((pub, "APP" + pub[3:], "EP", "B1" if grant else "A1", fam, filing, prio, 0, grant,
                    ipc, cpc, apps, invs, cites))
    return out


def write_source(spark: SparkSession, folder: str, publications=None, rules=None, mirror_families=None,
                 mirror_assignees=None, sync_log=None, search_requests=None, workbook_files=None) -> str:
    """Write the given rows as the source tables of ``folder``; returns the folder."""
    tables = {
        "publications": (publications if publications is not None else golden_publications(), schemas.PUBLICATIONS),
        "tech_rules": (rules if rules is not None else rule_rows(), schemas.TECH_RULES),
        "mirror_families": (mirror_families or [], schemas.MIRROR_FAMILIES),
        "mirror_assignees": (mirror_assignees or [], schemas.MIRROR_ASSIGNEES),
        "sync_log": (sync_log or [(1, datetime(2026, 1, 1), "full", 0, 0, 1.0, "first copy")], schemas.SYNC_LOG),
        "search_requests": (search_requests or [], schemas.SEARCH_REQUESTS),
        "workbook_files": (workbook_files or [], schemas.WORKBOOK_FILES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def _col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def xlsx(rows, sheet: str = "Results", shared: bool = True) -> bytes:
    """A minimal made-up workbook with one sheet; numbers given as float/int are numeric cells."""
    strings: list[str] = []
    xml_rows = []
    for r, row in enumerate(rows, 1):
        cells = []
        for c, value in enumerate(row):
            if value is None:
                continue
            ref = f"{_col_letter(c)}{r}"
            if isinstance(value, (int, float)):
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif shared:
                strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml",
                   f'<workbook {ns} {rel_ns}><sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
        if shared:
            sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()


def golden_workbooks():
    """Two made-up vendor exports plus one file without a Results sheet."""
    file1 = [
        ["", "Publication number", "Title", "Title language", "Filing date", "Owner"],
        ["1.", "DOC1", "Lamp", "en", 45000.75, "ACME"],
        ["", "", "Lampe", "de", "", ""],
        ["2.", "", "Lost", "en", "", ""],
        ["", "", "Also lost", "fr", "", ""],
        ["3.", "DOC2", "Pump", "en", "n.a.", "BETA"],
    ]
    file2 = [
        ["", "Publication number", "Title", "Title language", "Filing date"],
        ["", "", "Orphan", "en", ""],
        ["1.", "DOC1", "Lamp", "en", 45001],
    ]
    file3 = [["", "Publication number"], ["1.", "DOC9"]]
    now = datetime(2026, 5, 1)
    blobs = [xlsx(file1, shared=True), xlsx(file2, shared=False), xlsx(file3, sheet="Other")]
    return [(f"/landing/export_{i}.xlsx", now, len(b), b) for i, b in enumerate(blobs, 1)]
