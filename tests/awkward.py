"""Synthetic edge-case rows to add to the sample tables. Many are intentionally malformed."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablegate.sources.schemas import SCHEMAS
from tests.samples import cell_rows, document_rows, build_site_document

EDGE_CASE_TEXTS = [
    *(
        "12",
        "012",
        "12.0",
        "+12",
        "-0",
        "-0.75",
        "3.5",
        " 17",
        "17\n",
        "1e3",
        "NaN",
        "NULL",
        "NA",
        "",
        " ",
    ),
    *(
        "32767",
        "32768",
        "-32768",
        "-32769",
        "2147483648",
        "9007199254740993",
        "9223372036854775808",
        "9" * 50,
    ),
    *("999.9999994", "999.9999995", "99999.95", "true", "FALSE", "yes"),
    *(
        "2023-02-29",
        "2024-02-29",
        "2024-02-29 23:59:59",
        "2024-02-29 24:00:00",
        "2024-2-9",
    ),
    *(
        'a "b", c;\td\\',
        "<&>]]>",
        "line\r\nend\r",
        "bell\x07",
        "\U0001f331 växt",
        "x" * 32_767,
    ),
]

_SHEETS = {
    # Every edge-case string in columns of every type, as ids, and as foreign keys.
    9001: {
        "physical_samples": [
            [
                "system_id",
                "sample_group_id",
                "sample_name",
                "date_sampled",
                "depth_cm",
                "weight_g",
                "is_sieved",
            ],
            *([row_no, *[text] * 6] for row_no, text in enumerate(EDGE_CASE_TEXTS)),
        ],
        "sample_groups": [
            ["system_id", "sample_group_id", "site_id"],
            *([text, None, "12"] for text in EDGE_CASE_TEXTS),
        ],
        "sites": [
            ["system_id", "site_id", "latitude", "altitude"],
            *([None, text, "70", text] for text in EDGE_CASE_TEXTS),
        ],
    },
    # Empty and blank tables, a table without a key, near-miss names, and dropped columns.
    9002: {
        "taxa": [["system_id", "taxon_id", "species"]],
        "sample_types": [["sample_type_id", "type_name"], [4, "core"]],
        "abund_elements": [["system_id", "abundance_element_id"], [1, 1], [1, 2]],
        "dataset_contacts": [
            ["system_id", "contact_id", "site_uuid", "DATE_UPDATED"],
            [None] * 4,
            [2, "NULL", "u", 1],
        ],
        "abundances": [
            ["system_id", "taxon_id", "abundance_element_id"],
            [1, 5, 1],
            [2, 2**31, 3],
        ],
        "physical_samples": [["system_id", "sample_type_id"], [1, 9]],
        "updates_log": [["system_id", "changed_table"], [1, "sites"]],
        "Sites": [["system_id"], [1]],
        "abundance_elements": [["system_id"], [1]],
    },
    9003: {"Read me": [["note"], ["no known sheet"]]},
    # More invalid values than the sample limit allows, plus helper columns.
    9004: {
        "dendro": [
            ["system_id", "ring_count"],
            *([n // 2, chr(0x100 + n)] for n in range(300)),
        ],
        "taxa": [
            ["system_id", "(system_id, species ,species) ", "(other)"],
            [1, "(41, 'Tor''s, (red)', NULL),", "(1)"],
            [2, " (41.0,'NULL',  bare text ) ", None],
            [3, "(x, '', 'a\nb')", None],
            *(
                [4, text, None]
                for text in (
                    "(1, 2)",
                    "(1, , 3)",
                    "(1, 'a, 3)",
                    "1, 2, 3",
                    "(1, a'b, 3)",
                    "(1,2,3),,",
                )
            ),
        ],
    },
    # A valid submission with a long reference chain and a cycle linked to its single Arctic site.
    9005: {
        "sites": [
            ["system_id", "site_name", "latitude"],
            [1, 'a,"b"\r\n\\', "66.5"],
            [2, "NULL", "66.4999"],
        ],
        "sample_groups": [
            ["system_id", "site_id", "method_id", "group_name"],
            [1, 1, 3, ""],
            [2, 2, 3, " NA "],
        ],
        "physical_samples": [
            ["system_id", "sample_group_id", "sample_type_id", "sample_name"],
            [1, 1, 1, "s"],
        ],
        "analysis_entities": [
            ["system_id", "physical_sample_id", "dataset_id"],
            [1, 1, 40],
            [2, 77, 40],
        ],
        "datasets": [
            ["system_id", "updated_dataset_id", "dataset_name", "submission_id"],
            *([n, n - 1 if n > 1 else 3, "d", "extra"] for n in range(1, 46)),
        ],
    },
}

_MARKUP = """<?xml version="1.0" encoding="ISO-8859-1"?><!-- before --><x:root>
<Sites length="1.0"><!-- no record --><r id="1" clonedId="NULL"><siteName>ruled out</siteName></r>
<r id="2.0"><siteName class="java.lang.String"> a<!-- c -->&amp;<![CDATA[<b>]]>&#13;\r\n\t"\\å </siteName>
<latitude class="java.lang.Integer">-0.75</latitude><regionId class="org.example.db.Regions" id="nan" clonedId="8"/>
<clonedId>12.0</clonedId><clonedId>13</clonedId></r><r/></Sites>
<Empty length="x"/><Sites><r/><r id="2"><a>NA</a></r></Sites>
</x:root>"""

_DOCUMENTS = [
    (9001, 9001, 1, _MARKUP),
    (9001, 9001, 1, _MARKUP),
    (9002, 9001, 2, "<data-upload><Sites>"),
    (9003, 9002, 5, build_site_document("newer")),
    (9004, 9002, 4, build_site_document("older", "longer", more="<Taxa/>")),
    (
        9005,
        9003,
        1,
        build_site_document("tie", more='<Taxa><r id="1" clonedId="1"/></Taxa>'),
    ),
    (9006, 9003, 1, "<data-upload/>"),
    (9007, 9004, 1, None),
    (9008, 9004, 2, ""),
    (9009, 9004, 3, "<a/><b/>"),
]

_FIELDS = [
    ("sampleName", "java.lang.String"),
    ("dateSampled", "java.sql.Date"),
    ("depthCm", "java.lang.Short"),
    ("weightG", "java.math.BigDecimal"),
    ("isSieved", None),
    ("ShelfMark", "java.lang.Long"),
]
_DATASET_LINK = ("updatedDatasetId", "org.example.db.Datasets")
_VALUES = [
    *(
        (9001, "PhysicalSamples", n, *field, None, None, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for field in _FIELDS
    ),
    (9001, "PhysicalSamples", 0, "sampleName", "java.lang.String", None, None, None),
    (9001, "PhysicalSamples", 0, "shelfMark", "java.lang.String", None, None, "NULL"),
    (
        9001,
        "PhysicalSamples",
        1,
        "submissionId",
        None,
        None,
        None,
        "clashes with a column of the store",
    ),
    (9001, "PhysicalSamples", None, "unseen", None, None, None, "no record"),
    (9001, "Datasets", 1, *_DATASET_LINK, 1, None, None),
    (9001, "Datasets", 2, *_DATASET_LINK, 1, None, None),
    (9001, "Datasets", 3, *_DATASET_LINK, 99, None, None),
    (9002, "PhysicalSamples", 1, "depthCm", "java.lang.Integer", None, None, "12.9"),
    (9002, "PhysicalSamples", 2, "weightG", "java.math.BigDecimal", None, None, "12"),
    (9002, "Datasets", 2, "updatedDatasetId", "org.example.db.Projects", 4, 4, None),
    (9003, "Unknown", 1, "field", None, None, None, "values but no records"),
]
_RECORDS = [
    *(
        (9001, "Datasets", 1, None),
        (9001, "Datasets", 1, 5),
        (9001, "datasets", None, 5),
        (9001, "ÅBc", 2, None),
    ),
    *((9002, "Datasets", 2, 6), (9002, "Projects", 4, None)),
]

_NOON = datetime(2024, 3, 1, 12)
_EVENING = datetime(2024, 3, 1, 18)
_EVENTS = [
    ("claim", _NOON, _NOON, 5, 9001),
    ("claim", _NOON, _NOON, None, 9001),
    ("register", _EVENING, _NOON, 1, 9001, "second name", None, None, 9001),
    ("register", _NOON, _EVENING, None, 9001, "shared", "", None),
    ("register", _NOON, _NOON, 2, 9002, "shared", "b.xlsx", "pollen", 9001),
    ("register", _NOON, _NOON, 2, None, "nobody"),
    ("pending", _NOON, _NOON, 2, 9003),
    *(
        ("remove", _NOON, _NOON, 3, *[None] * 5, key, header, exploded)
        for key, header, exploded in [
            ("shared", None, False),
            ("second name", True, False),
            ("09003", False, None),
            *((key, True, True) for key in ("nobody", "9002\n", "9" * 20, "", None)),
        ]
    ),
]

_LARGE_ID = 2**60
_PUBLIC_ROWS = [
    ("datasets", _LARGE_ID + 1, _LARGE_ID, _LARGE_ID + 1),
    ("datasets", _LARGE_ID + 2, _LARGE_ID + 1, _LARGE_ID + 1),
    ("datasets", _LARGE_ID + 3, _LARGE_ID + 2, _LARGE_ID + 99),
    ("analysis_entities", _LARGE_ID + 1, None, None, _LARGE_ID + 1, _LARGE_ID + 7),
    ("analysis_entities", _LARGE_ID + 2, None, None, _LARGE_ID + 2, None),
    ("not_in_catalog", 1),
]


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(_LARGE_ID + index, *row) for index, row in enumerate(rows)]


ADDED_ROWS = {
    "sheet_cells": cell_rows(_SHEETS),
    "exchange_documents": document_rows(_DOCUMENTS),
    "staged_values": _add_row_ids(_VALUES),
    "staged_records": _add_row_ids(_RECORDS),
    "submission_log": 2 * _add_row_ids(_EVENTS),
    "public_rows": _PUBLIC_ROWS,
    "public_lookups": [
        ("dataset_masters", _LARGE_ID + n, name)
        for n, name in enumerate([None, None, "No analyses"])
    ],
}


def write_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy a directory of input tables, appending the edge-case rows."""
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        extra_rows = [
            dict(zip(table.column_names, row)) for row in ADDED_ROWS.get(name, [])
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
