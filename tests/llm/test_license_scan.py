"""Test license detection across formatting variants. The copyright holders are fictional."""

import textwrap
from importlib.resources import files
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_text,
    table,
)
from tickerloom.llm import license_scan
from tickerloom.llm.license_scan import scan_licenses

# Location of the full license texts on Debian-based systems.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def read_license_text(license_id):
    return (
        files("tickerloom.llm")
        .joinpath("license_texts", f"{license_id}.txt")
        .read_text()
    )


def test_ignores_formatting_and_spelling_but_rejects_modified_terms(spark):
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    expected = {
        f"The MIT Licence\r\n\r\nCopyright (c) 2031 Nobody Ltd\r\n\r\n{mit}": ["MIT"],
        textwrap.indent(f"© Nobody\n{mit.upper()}", " * "): ["MIT"],
        mit.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): ["MIT"],
        "\n".join(mit.split()): ["MIT"],
        bsd.replace("HOLDER", "OWNER")
        .replace("1.", "*")
        .replace("2.", "(b)"): ["BSD-3-Clause"],
        read_license_text("BSD-2-Clause"): ["BSD-2-Clause"],
        mit.replace("free of charge", "for a fee"): [],
        mit + "Not for use in weapons.": [],
        "Not released under the MIT License.": [],
        "// SPDX-License-Identifier: GPL-2.0-only\nint x;": ["GPL-2.0-only"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
    }
    scanned_df = scan_licenses(
        create_documents_df(spark, enumerate(expected)), keep=["text"]
    )
    assert dict(scanned_df.select("text", "licenses").collect()) == expected


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="This system has no licence files."
)
def test_detects_long_licenses_with_and_without_appendix(spark):
    names = ("Apache-2.0", "GPL-3", "MPL-2.0")
    apache, gpl, mpl = (SYSTEM_LICENSES.joinpath(name).read_text() for name in names)
    expected = {
        apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody Ltd"): [
            "Apache-2.0"
        ],
        apache.split("APPENDIX")[0]: ["Apache-2.0"],
        textwrap.indent(gpl.replace("License", "Licence"), "# "): ["GPL-3.0"],
        mpl.upper(): ["MPL-2.0"],
        apache.replace("royalty-free", "royalty-bearing"): [],
    }
    scanned_df = scan_licenses(
        create_documents_df(spark, enumerate(expected)), keep=["text"]
    )
    full_match_expr = "filter(matches, hit -> hit.scope = 'text').license_id"
    assert dict(scanned_df.selectExpr("text", full_match_expr).collect()) == expected


def test_identifies_license_by_digest_from_previous_scan(spark):
    (first_scan,) = scan_licenses(
        create_documents_df(spark, [(1, "Share it, but credit us.")])
    ).collect()
    catalog_rows = [
        ("Own", None, first_scan.digest),
        ("Broken", None, "no digest"),
        ("Blank", None, None),
    ]
    catalog_df = table(
        spark,
        catalog_rows,
        license_id=pa.string(),
        text=pa.string(),
        digest=pa.string(),
    )
    scanned_df = scan_licenses(
        create_documents_df(spark, [(2, "SHARE IT\nBUT CREDIT US"), (3, "")]),
        catalog_df,
    )
    assert dict(scanned_df.select("doc_id", "licenses").collect()) == {
        2: ["Own"],
        3: [],
    }


def test_reports_notice_offsets_throughout_long_text(spark):
    notice, last_line = (
        "# Released under\n# the MIT License.",
        "Licensed under CC BY-NC 4.0.",
    )
    text = f"🙂 title\n\n{notice}\n\n{generate_text(60_000, seed=1)}\n{last_line}"
    (row,) = scan_licenses(create_documents_df(spark, [(1, text)])).collect()
    assert [
        (text[match.start : match.end], match.scope, match.license_id)
        for match in row.matches
    ] == [
        (notice, "paragraph", "MIT"),
        (last_line, "line", "CC-BY-NC-4.0"),
    ]


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_handles_edge_case_documents_and_catalog_rows(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(license_scan, "_MAX_BROADCAST_DIGESTS", broadcast_limit)
    catalog_rows = [
        ("A", "Two words"),
        ("A", "two words"),
        ("B", "two-words"),
        (None, "one"),
    ]
    catalog_rows += [("C", None), ("C", "***")]
    catalog_df = table(spark, catalog_rows, license_id=pa.string(), text=pa.string())
    rows = [*EDGE_CASE_DOCUMENTS, *[(7, "two words")] * 3]

    scanned_df = scan_licenses(create_documents_df(spark, rows), catalog_df).select(
        "doc_id", "licenses"
    )

    licensed_texts = ("Two  WORDS ", "two words")
    assert to_multiset(scanned_df) == to_multiset(
        (id, ["A", "B"] if text in licensed_texts else []) for id, text in rows
    )
