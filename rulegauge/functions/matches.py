"""Parse the `id|version|body|default_decision` match strings that record which filters fired."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulegauge.vocabulary import MATCH_FIELDS, ROUTES


def pieces(match: Column) -> Column:
    """Split a match on every pipe, including pipes in the body, which are not escaped."""
    return F.split(match, r"\|")


def extract_match_fields(match_parts: Column) -> dict[str, Column]:
    """Extract the four match fields. Missing parts are null and extra parts are dropped."""
    return {name: F.get(match_parts, index) for index, name in enumerate(MATCH_FIELDS)}


def filter_id(match: Column) -> Column:
    """Extract the filter id (the first field) without splitting the whole string."""
    return F.substring_index(match, "|", 1)


def full_body(match_parts: Column) -> Column:
    """Return the text between the second and last pipes, or null for fewer than four parts."""
    size = F.array_size(match_parts)
    return F.when(size >= 4, F.array_join(F.slice(match_parts, 3, size - 3), "|"))


def distinct_filter_ids(matches: Column) -> Column:
    """Return the distinct filter ids in ascending order, or an empty array for null input."""
    ids = F.array_distinct(F.array_compact(F.transform(matches, filter_id)))
    return F.coalesce(F.sort_array(ids), F.array())


def distinct_filter_versions(matches: Column) -> Column:
    """Return the distinct (`filter_id`, `filter_version`) pairs where both are non-null."""
    versioned = F.filter(
        F.transform(matches, pieces), lambda parts: F.array_size(parts) >= 2
    )
    return F.array_distinct(
        F.transform(
            versioned,
            lambda parts: F.struct(
                parts[0].alias("filter_id"), parts[1].alias("filter_version")
            ),
        )
    )


def strictness(match: Column) -> Column:
    """Return the `ROUTES` index of the match's default decision, or 0 (least strict) if unknown."""
    decision = extract_match_fields(pieces(match))["filter_default_decision"]
    return F.coalesce(
        F.array_position(F.lit(list(ROUTES[1:])), decision), F.lit(0)
    ).cast("int")


def route(level: Column) -> Column:
    """Map a `strictness` level to its route. A null level maps to the least strict route."""
    return F.get(F.lit(list(ROUTES)), F.coalesce(level, F.lit(0)))
