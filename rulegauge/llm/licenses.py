"""Detect licences by the digest of their normalised text.

Following the SPDX matching guidelines, two texts are the same licence if they differ only in case,
whitespace, punctuation, comment markers, list numbers, copyright lines and equivalent spellings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegauge.llm.license_catalog import build_license_catalog
from rulegauge.llm.tables import counted
from rulegauge.session import materialize

# Spelling variants found in licences, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licencee": "licensee",
    "licencees": "licensees",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "sublicences": "sublicenses",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright notice, but not a wrapped line that happens to start with "copyright".
_COPYRIGHT_PATTERN = (
    r"(?:copyright\h*+(?:\(c\)|[©<\[{:\d])|©|\(c\)\h*+\d{4}).*+"
    r"(?:\n[^\p{L}\n]*+all rights reserved)?"
)
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}\.|\(?(?:\d{1,2}|[a-z])\))\h"
_IGNORED_PREFIX_PATTERN = (
    rf"(?md)^[\h#*/;%!-]*+(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})"
)

# Matches a space at the start of a line or in optionally hyphenated words like "non-commercial".
_REDUNDANT_SPACE_PATTERN = r" (?<=\n | non | sub )"


def _normalize_lines(text_col: str) -> Column:
    """Normalise text to significant words and numbers, each followed by a space, plus newlines."""
    stripped = F.regexp_replace(
        F.lower(F.ifnull(text_col, F.lit(""))), _IGNORED_PREFIX_PATTERN, ""
    )
    words = F.regexp_extract_all(stripped, F.lit(r"\p{L}+|\p{N}+|[&\n]"), 0)
    spelling_map = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_SPELLINGS.items() for word in pair)
    )

    def normalize_spelling(word: Column) -> Column:
        return F.when(word.isin(*EQUIVALENT_SPELLINGS), spelling_map[word]).otherwise(
            word
        )

    joined = F.concat_ws(" ", F.transform(words, normalize_spelling), F.lit(""))
    return F.regexp_replace(joined, _REDUNDANT_SPACE_PATTERN, "")


def _digest(lines: Column) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n")), 256)


def _known_digests(catalog: DataFrame) -> DataFrame:
    """Build a `part_digest` to `license` lookup table from the catalog's texts and digests."""
    missing_columns = {"text", "digest"}.difference(catalog.columns)
    catalog = catalog.withColumns(
        {name: F.lit(None).cast("string") for name in missing_columns}
    )
    digest = F.when(F.isnull("text"), F.col("digest")).otherwise(
        _digest(_normalize_lines("text"))
    )
    return (
        catalog.groupBy(digest.alias("part_digest"))
        .agg(F.min("license").alias("license"))
        .where(F.col("part_digest") != _digest(F.lit("")))
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document, and each of its paragraphs and lines, against a licence catalog.

    `catalog` has a `license` column and its `text` or, where that is null or missing, its `digest`
    from an earlier scan. It defaults to the output of `build_license_catalog`.

    Returns `doc_id`, the SHA-256 `digest` of the full normalised text, the `license` matching the
    full text, if any, and the sorted `licenses` matching the full text or any complete paragraph or
    line. Sample notices inside a licence are ignored. Changing or adding a word changes the digest,
    so a mention inside a sentence never matches.

    Null and empty texts have the digest of the empty string and match nothing. Long texts are not
    truncated. If catalog entries share a digest, the name that sorts first is used. Rows with the
    same id, including null, produce one result per digest. Other columns are ignored, and empty
    input produces an empty result.
    """
    catalog = build_license_catalog(docs.sparkSession) if catalog is None else catalog
    license_lookup = materialize(_known_digests(catalog))
    lines = F.col("lines")
    parts = F.array_distinct(
        F.concat(F.array(lines), F.split(lines, "\n\n"), F.split(lines, "\n"))
    )
    digests = (
        docs.select("doc_id", _normalize_lines("text").alias("lines"))
        .select("doc_id", F.transform(parts, _digest).alias("digests"))
        .withColumn("digest", F.col("digests")[0])
        .select("doc_id", "digest", F.explode_outer("digests").alias("part_digest"))
    )
    is_full_text = F.col("part_digest") == F.col("digest")
    full_match = F.min(F.when(is_full_text, F.col("license")))
    matches = F.when(
        full_match.isNull(), F.sort_array(F.collect_set("license"))
    ).otherwise(F.array(full_match))
    return (
        digests.join(counted(license_lookup), "part_digest", "left")
        .where(is_full_text | F.col("license").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(full_match.alias("license"), matches.alias("licenses"))
    )
