"""The built-in licence catalog: short licence texts, file headers and one-line notices.

The files in `license_texts` are reference data for matching. They are not this library's licence.

Long licences are stored only as digests. `license_digests.txt` lists the `scan_licenses` digests of
the texts that Debian ships in `/usr/share/common-licenses`, with and without their appendix. These
digests must be recomputed whenever the text normalisation changes.
"""

import csv
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# SPDX identifiers mapped to common aliases.
_LICENSE_ALIASES = {
    "0BSD": ["BSD Zero Clause License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "Unlicense": [],
    "Zlib": [],
}
_GNU_FAMILIES = {
    "GPL": ("General Public License", ["2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
}
_VERSION_PREFIXES = [" ", "v", " v", " version "]
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# A notice combines a subject, a verb and an article, followed by a licence name.
_SUBJECTS = [
    "",
    *(f"This {noun} is" for noun in ("code", "file", "project", "software", "work")),
]
_VERBS = ["available under", "distributed under", "licensed under", "released under"]
_ARTICLES = ["", "the", "a"]

# The first paragraph of the header that GNU licences recommend.
_GNU_HEADER = (
    "This {noun} is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU {title} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version."
)


def _iter_license_names() -> Iterator[tuple[str, str]]:
    names = dict(_LICENSE_ALIASES)
    for family, (title, versions) in _GNU_FAMILIES.items():
        for version in versions:
            stems = [family, f"GNU {family}", f"GNU {title}"]
            spellings = product(
                stems, _VERSION_PREFIXES, {version, version.removesuffix(".0")}
            )
            names[f"{family}-{version}-only"] = list(map("".join, spellings))
            names[f"{family}-{version}-or-later"] = []
    for terms, title in _CREATIVE_COMMONS_TERMS.items():
        names[f"CC-{terms}-3.0"] = [f"Creative Commons {title} 3.0 Unported License"]
        names[f"CC-{terms}-4.0"] = [
            f"Creative Commons {title} 4.0 International License"
        ]
    for identifier, aliases in names.items():
        yield from (
            (identifier, name)
            for name in (identifier, f"{identifier} License", *aliases)
        )


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    folder = files(__package__).joinpath("license_texts")
    texts = {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in folder.iterdir()
    }
    yield from texts.items()
    yield "Apache-2.0", texts["Apache-2.0"].partition("\n\n")[0]
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for identifier, name in _iter_license_names():
        yield identifier, f"SPDX-License-Identifier: {name}"
        for words in product(_SUBJECTS, _VERBS, _ARTICLES, [name]):
            yield identifier, " ".join(words)
        if identifier in texts:
            for title in (name, f"The {name}"):
                yield identifier, f"{title}\n\n{texts[identifier]}"
    for family, (title, versions) in _GNU_FAMILIES.items():
        for noun, version in product(["program", "library"], versions):
            header = _GNU_HEADER.format(
                noun=noun, title=title, version=version.removesuffix(".0")
            )
            yield f"{family}-{version}-or-later", header


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Return one row per built-in licence variant, with `license` and either `text` or `digest`.

    Add custom entries with `unionByName(custom_df, allowMissingColumns=True)`.
    """
    csv_lines = (
        files(__package__)
        .joinpath("license_digests.txt")
        .read_text("utf-8")
        .splitlines()
    )
    rows = [(identifier, text, None) for identifier, text in _iter_license_texts()]
    rows += [(row["license"], None, row["digest"]) for row in csv.DictReader(csv_lines)]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["license", "text", "digest"])
    )
