"""Parse JSON event payloads.

Spark's JSON readers stop after the first value, so they would accept `["a"] junk` as an array. Each
payload is therefore parsed as the first element of an envelope array, and is valid only if it is
directly followed by the envelope's second element, a checksum of the payload. All arrays go through
this parser, which accepts duplicate keys and does not depend on session settings.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulegauge.vocabulary import MATCHES_KEY, MISSPELT_MATCHES_KEY

Slot = tuple[int, str]

# (position, key) pairs to look up a match list in the embedded verdicts, in priority order.
_LATER_SLOTS = ((1, MATCHES_KEY), (2, MATCHES_KEY), (3, MATCHES_KEY))
SLOTS = ((0, MISSPELT_MATCHES_KEY), *_LATER_SLOTS)
CORRECTED_SLOTS = ((0, MISSPELT_MATCHES_KEY), (0, MATCHES_KEY), *_LATER_SLOTS)

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _apply_to_json_array(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to a parsed JSON array or JSON null. Return null for any other input."""
    checksum = F.xxhash64(text).cast("string")
    envelope = F.concat(F.lit("["), text, F.lit(',["'), checksum, F.lit('"]]'))
    return _evaluate_once(
        F.from_json(envelope, "array<array<string>>", _STRICT_JSON_OPTIONS),
        lambda parsed: F.when(
            F.get(F.get(parsed, 1), 0) == checksum, func(F.get(parsed, 0))
        ),
    )


def _prefix_json_strings(text: Column) -> Column:
    """Prefix every JSON string with a tilde so its contents cannot be mistaken for JSON."""
    return F.regexp_replace(text, _JSON_STRING_PATTERN, '"~$1"')


def decode_list(text: Column) -> Column:
    """Parse a JSON array into an array of strings. Return null if `text` is not a valid array."""
    return _apply_to_json_array(text, lambda elements: elements)


def is_bad_list(text: Column) -> Column:
    """Check whether `text` is non-null but neither a valid JSON array nor JSON null."""
    return (
        text.isNotNull()
        & _apply_to_json_array(text, lambda elements: F.lit(True)).isNull()
    )


def text_elements(text: Column) -> Column:
    """Return only the string elements of a JSON array."""
    strings = F.filter(
        decode_list(_prefix_json_strings(text)), lambda item: item.startswith("~")
    )
    return F.transform(strings, lambda item: F.substr(item, F.lit(2)))


def embedded_list_lengths(text: Column, keys: Sequence[str]) -> Column:
    """Return a map from `keys` to list lengths for each embedded verdict, omitting missing keys."""

    def get_verdict_lengths(verdict: Column) -> Column:
        extra = F.from_json(
            F.get_json_object(verdict, "$['~extra']"), "map<string,string>"
        )
        return _evaluate_once(extra, build_length_map)

    def build_length_map(extra: Column) -> Column:
        lengths = (F.zeroifnull(F.json_array_length(extra[f"~{key}"])) for key in keys)
        length_by_key = F.map_from_arrays(F.lit(list(keys)), F.array(*lengths))
        present_keys = F.transform(
            F.map_keys(extra), lambda key: F.substr(key, F.lit(2))
        )
        return F.map_filter(
            length_by_key, lambda key, _: F.array_contains(present_keys, key)
        )

    return F.transform(decode_list(_prefix_json_strings(text)), get_verdict_lengths)


def embedded_list(text: Column, slots: Sequence[Slot] = SLOTS) -> Column:
    """Return the match list from the first slot whose key exists in its embedded verdict.

    An empty list or JSON null counts as present and takes precedence over later slots.
    """
    # JSON path lookups treat null as missing and unquote strings, so replace both with 0 first.
    pattern = rf'("(?:{MATCHES_KEY}|{MISSPELT_MATCHES_KEY})"\s*:\s*)(?:null|{_JSON_STRING_PATTERN})'
    paths = [f"$[{position}].extra.{key}" for position, key in slots]
    first_present = _evaluate_once(
        F.regexp_replace(text, pattern, "$1 0"),
        lambda normalized: F.coalesce(
            *(F.get_json_object(normalized, path) for path in paths)
        ),
    )
    return _evaluate_once(
        first_present,
        lambda value: F.when(
            value.isNotNull() & ~is_bad_list(text), decode_list(value)
        ),
    )
