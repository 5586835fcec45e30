"""Test column expressions on edge-case input. The malformed strings are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rulegauge import DateRange
from rulegauge.functions import matches, payloads, statistics, times
from rulegauge.functions.days import day_texts
from rulegauge.vocabulary import DAY_PARTITION_COLUMNS, SITE_ZONES
from tests.made_up import at


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each key of a dict to its value."""

    def assert_expression(
        expression, expected: dict, schema: str = "text string"
    ) -> None:
        rows = [key if isinstance(key, tuple) else (key,) for key in expected]
        input_df = spark.createDataFrame(rows, schema)
        actual = input_df.select(expression(*map(F.col, input_df.columns))).collect()
        assert {key: row[0] for key, row in zip(expected, actual)} == expected

    return assert_expression


INVALID_JSON_ARRAYS = ["", " ", "[", '["a"', '["a",]', "['a']", "{}", '"a"']
INVALID_JSON_ARRAYS += ['["a"] x', '["a"]]', '["a"],["b"]', '["a"],["0"]] x']


def test_decodes_only_well_formed_arrays(check):
    valid_arrays = {
        ' ["a", "\\u0416"]\n': ["a", "Ж"],
        "[]": [],
        '[null, 7, true, {"k": [1, 2]}]': [None, "7", "true", '{"k":[1,2]}'],
    }
    check(
        payloads.decode_list,
        {
            **valid_arrays,
            **dict.fromkeys([*INVALID_JSON_ARRAYS, "[NaN]", "null", None]),
        },
    )


def test_json_null_and_sql_null_are_not_flagged_as_malformed(check):
    valid_cases = dict.fromkeys([None, "null", " null ", "[ ]"], False)
    check(
        payloads.is_bad_list,
        {**valid_cases, **dict.fromkeys(INVALID_JSON_ARRAYS, True)},
    )


def test_embedded_list_returns_first_present_value(check):
    def make_verdict_json(value: str, key: str = "matchesCompressed") -> str:
        return f'{{"extra":{{"{key}":{value}}}}}'

    standard = make_verdict_json('["a"]')
    misspelled = make_verdict_json('["b"]', "matchesComressed")
    expected = {
        f"[{misspelled},{standard}]": ["b"],
        f"[{standard}]": None,
        f"[null,{misspelled},7,{standard}]": ["a"],
        f"[{{}},{make_verdict_json('[]')},{standard}]": [],
        f"[{{}},{make_verdict_json('null')},{standard}]": None,
        f"[1,2,3,4,{standard}]": None,
        f"[{{}},{standard}": None,
        f"[{{}},{standard}] x": None,
    }
    check(payloads.embedded_list, expected)


def test_embedded_lists_decode_like_top_level_lists(check):
    array_json = '[1.0, {"b": 1, "a": 2}, "😀", null]'
    matches = ["1.0", '{"b":1,"a":2}', "😀", None]
    with_duplicate_key = (
        f'[{{"s":1,"s":2}},{{"extra":{{"matchesCompressed":{array_json}}}}}]'
    )
    with_string_value = (
        '[{"extra":{"matchesComressed":"[1]"}},{"extra":{"matchesCompressed":[2]}}]'
    )
    check(payloads.decode_list, {array_json: matches})
    check(
        payloads.embedded_list, {with_duplicate_key: matches, with_string_value: None}
    )
    check(payloads.is_bad_list, {with_duplicate_key: False})
    check(
        lambda text: payloads.embedded_list_lengths(
            text, ["matchesCompressed", "matchesComressed"]
        ),
        {
            with_duplicate_key: [{}, {"matchesCompressed": 4}],
            with_string_value: [{"matchesComressed": 0}, {"matchesCompressed": 1}],
        },
    )
    check(
        payloads.text_elements, {'[{"s":1,"s":2}, "a\\"", "[]", ""]': ['a"', "[]", ""]}
    )


def test_text_elements_excludes_non_string_values(check):
    check(
        payloads.text_elements,
        {'["a", 1, null, ["b"], "1"]': ["a", "1"], "[ ]": [], "": None},
    )


def test_match_fields_pad_with_nulls_and_drop_extras(check):
    expected = {
        "f7|1|cheap|free|reject": ["f7", "1", "cheap", "free"],
        "f6|1": ["f6", "1", None, None],
        "||": ["", "", "", None],
        None: [None] * 4,
    }
    check(
        lambda text: F.array(
            *matches.extract_match_fields(matches.pieces(text)).values()
        ),
        expected,
    )


def test_filter_ids_are_deduplicated_and_sorted_lexicographically(check):
    expected = {'["2|1", "10|1", "2|3", null, ""]': ["", "10", "2"], "oops": []}
    check(
        lambda text: matches.distinct_filter_ids(payloads.decode_list(text)), expected
    )


def test_parses_timestamps_as_utc_truncated_to_seconds(check):
    valid_cases = {
        "2024-03-31T02:30:59.999+02:00": at("03-31 02:30:59"),
        "2024-02-29 23:59:59": at("02-29 23:59:59"),
    }
    invalid_inputs = [
        "2024-02-30T10:00:00Z",
        "2024-04-01T24:00:00",
        "2024-04-01T10:00:60",
    ]
    invalid_inputs += [
        "0000-00-00T00:00:00Z",
        "2024-4-1T10:00:00.00",
        "01.04.2024 10:00:00",
    ]
    invalid_inputs += ["2024-04-01", "", None]
    check(times.parse_time, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_local_time_handles_utc_offset_changes_per_time_zone(check):
    expected = {
        ("pl", at("03-31 00:59:59")): at("03-31 01:59:59"),
        ("pl", at("03-31 01:00:00")): at("03-31 03:00:00"),
        ("pt", at("03-31 01:30:00")): at("03-31 02:30:00"),
        ("kz", at("01-15 00:00:00")): at("01-15 06:00:00"),
        ("kz", at("07-15 00:00:00")): at("07-15 05:00:00"),
        ("PL", at("07-15 00:00:00")): None,
    }
    schema = "site_code string, utc timestamp_ntz"
    check(lambda site, utc: times.local_time(utc, SITE_ZONES), expected, schema)


def test_elapsed_rounds_down_and_ignores_session_time_zone_dst(check):
    expected = {
        (at("03-31 01:50:00"), at("03-31 02:10:00")): 20,
        (at("01-15 10:00:50"), at("01-15 10:02:10")): 1,
        (at("01-15 10:00:00"), at("01-15 10:00:59.999999")): 0,
        (datetime(1970, 1, 1), datetime(1969, 12, 31, 23, 59, 59)): -1,
    }
    schema = "start timestamp_ntz, end timestamp_ntz"
    check(lambda start, end: times.elapsed(start, end, times.MINUTE), expected, schema)


@pytest.mark.parametrize(
    "days",
    [
        DateRange(date(2023, 12, 30), date(2024, 2, 2)),
        DateRange(first=date(2024, 1, 31)),
        DateRange(last=date(2024, 1, 1)),
        DateRange.of(date(2024, 2, 29)),
    ],
)
def test_partition_predicate_matches_date_range(check, days):
    dates = [date(2023, 11, 20) + timedelta(n) for n in range(120)]
    expected = {tuple(day_texts(day)): day in days for day in dates}
    check(
        lambda *partition_cols: days.partitions(),
        expected,
        ", ".join(f"{p} string" for p in DAY_PARTITION_COLUMNS),
    )


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        DateRange(date(2024, 1, 2), date(2024, 1, 1))


def test_kappa_is_exact_for_large_counts(check):
    scale = 10**13
    expected = {
        (scale, 2 * scale, 3 * scale, 6 * scale): 0.0,
        (scale, 0, 0, 1): 1.0,
        (5, 0, 0, 0): None,
    }
    schema = "a long, b long, c long, d long"
    check(lambda *counts: statistics.cohen_kappa(*"abcd"), expected, schema)
