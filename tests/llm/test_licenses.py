"""Tests for license scanning. All copyright holders are fictional."""

import hashlib
import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rulegauge.llm.license_catalog import ALL_RIGHTS_RESERVED, build_license_catalog
from rulegauge.llm.licenses import scan_licenses
from tests.llm import made_up

MIT, ISC, BSD = (
    files("rulegauge.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")
    for name in ("MIT", "ISC", "BSD-3-Clause")
)
BULLETED_BSD = (
    re.sub(r"(?m)^\d\.", "*", BSD).replace("HOLDER", "OWNER").replace(" and ", " & ")
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")

# Each case is (text, license matching the full text, licenses contained in the text).
CASES = [
    (f"MIT Licence\n\nCopyright (c) 2021 Ann Example\n\n{MIT.upper()}", "MIT", ["MIT"]),
    (textwrap.indent(textwrap.fill(MIT.replace('"', "“"), 40), " * "), "MIT", ["MIT"]),
    (ISC.replace("above copyright", "above\r\ncopyright"), "ISC", ["ISC"]),
    (
        f"© Example\nAll rights reserved.\n{BULLETED_BSD}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (
        MIT.replace("NONINF", "NON-INF").replace("sublicense", "sub-licence"),
        "MIT",
        ["MIT"],
    ),
    ("Released under a GPLv3.", "GPL-3.0-only", ["GPL-3.0-only"]),
    (MIT.replace("free of charge", "for a fee"), None, []),
    (f"{MIT}It shall be used for good.", None, []),
    ("news\nLicensed under CC BY-NC 4.0.\nmore", None, ["CC-BY-NC-4.0"]),
    (
        "x\n\nLicensed under the Apache\nLicense, Version 2.0.\n\ny",
        None,
        ["Apache-2.0"],
    ),
    (
        "// SPDX-License-Identifier: GPL-3.0-or-later\nint x;",
        None,
        ["GPL-3.0-or-later"],
    ),
    ("It was never released under the MIT License.", None, []),
    ("filler " * 100_000 + "\nAll rights reserved.", None, [ALL_RIGHTS_RESERVED]),
]


@pytest.fixture(scope="module")
def scanned(spark):
    texts = {doc_id: case[0] for doc_id, case in enumerate(CASES)}
    docs = made_up.with_conflicting_columns(
        made_up.corpus(spark, texts), "license", "digest"
    )
    return scan_licenses(docs).collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_only_immaterial_differences_are_ignored(scanned, number):
    assert [row[2:] for row in scanned if row.doc_id == number] == [CASES[number][1:]]


def test_edge_case_rows_have_digests_and_no_licenses(scanned):
    edge_case_rows = [row for row in scanned if row.doc_id not in range(len(CASES))]
    canonical = {
        (doc_id, " ".join([*(text or "").split(), ""]))
        for doc_id, text in made_up.EDGE_CASE_ROWS
    }
    digests = {
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in canonical
    }
    assert (
        len(edge_case_rows) == len(digests)
        and {row[:2] for row in edge_case_rows} == digests
    )
    assert not any(row.licenses for row in edge_case_rows)


def test_built_in_license_texts_are_unambiguous(spark):
    license_texts = (
        build_license_catalog(spark)
        .dropna(subset="text")
        .withColumnRenamed("license", "doc_id")
    )
    assert (
        scan_licenses(license_texts)
        .where(~F.col("doc_id").eqNullSafe(F.col("license")))
        .isEmpty()
    )


def test_custom_catalog_and_empty_input(spark):
    entries = [("B", "Use it!"), ("A", "use it"), ("blank", None)]
    catalog = made_up.frame(spark, entries, "license string, text string")
    result_df = scan_licenses(made_up.corpus(spark, {1: "USE IT", 2: ""}, []), catalog)
    assert sorted(result_df.select("doc_id", "license").collect()) == [
        (1, "A"),
        (2, None),
    ]
    assert scan_licenses(made_up.empty_corpus(spark), catalog).collect() == []


def test_scan_digests_can_be_reused_as_catalog(spark):
    first_scan = scan_licenses(
        made_up.corpus(spark, {1: "Do as you please.", 2: ""}, [])
    )
    catalog = first_scan.select(F.lit("own").alias("license"), "digest")
    texts = {1: "DO AS YOU\nPLEASE", 2: "Do as we please.", 3: None}
    result_df = scan_licenses(made_up.corpus(spark, texts, []), catalog)
    assert dict(result_df.select("doc_id", "license").collect()) == {
        1: "own",
        2: None,
        3: None,
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="This system ships no licence texts."
)
def test_long_licenses_are_matched_by_digest(spark):
    cases = []
    for name in ("Apache-2.0", "CC0-1.0", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0"):
        text = (SYSTEM_LICENSES / name.removesuffix(".0-only")).read_text("utf-8")
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented = textwrap.indent(text.replace("icense", "icence").upper(), "# ")
        cases += [
            (text, name),
            (terms, name),
            (f"© 2020 Ann Example\n{commented}", name),
        ]
        cases.append((text.replace(" any ", " no ", 1), None))
    texts = {doc_id: text for doc_id, (text, _) in enumerate(cases)}
    rows = sorted(scan_licenses(made_up.corpus(spark, texts, [])).collect())
    assert [row.license for row in rows] == [name for _, name in cases]
    assert all(row.licenses == [row.license] for row in rows if row.license)
