"""Builders for small test event logs. All rows, including the malformed ones, are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rulegauge.sources import schemas
from rulegauge.vocabulary import DAY_PARTITION_COLUMNS, SITE_ZONES

SPAM_MATCH = "f1|1|spam|premoderate"
SCAM_MATCH = "f2|3|scam|reject"
TRUNCATED_MATCH = "f6|1"


def at(text: str) -> datetime:
    """A time in 2024, written as in `01-15 08:00:00`."""
    return datetime.fromisoformat(f"2024-{text}")


def _arrival_partition(day: str | date) -> dict[str, str]:
    iso_date = f"2024-{day[:5]}" if isinstance(day, str) else day.isoformat()
    return dict(zip(DAY_PARTITION_COLUMNS, iso_date.split("-")))


def _json(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def trigger(
    ad,
    time,
    decision="premoderate",
    matches=(SPAM_MATCH,),
    site="pl",
    arrived=None,
    **overrides,
):
    return {
        "ad_id": ad if ad is None else str(ad),
        "site_code": site,
        "source": "ad-filters",
        "decision": decision,
        "moderation_category": "default",
        "matches_json": _json(matches),
        "received": f"2024-{time.replace(' ', 'T')}Z",
        **_arrival_partition(arrived or time),
        **overrides,
    }


def action(ad, time, name="accept", site="pl", arrived=None, **overrides):
    row = {"ad_id": ad, "site_code": site, "action": name, "received_at": at(time)}
    return {**row, **_arrival_partition(arrived or time), **overrides}


def verdict(ad, day, source="ad-filters", verdict_type="reject", site="ro", **payloads):
    return {
        "ad_id": ad if ad is None else str(ad),
        "site_code": site,
        "source": source,
        "verdict_type": f"ad.verdict.{verdict_type}",
        **{f"{name}_json": _json(value) for name, value in payloads.items()},
        **_arrival_partition(day),
    }


def make_embedded_verdicts(
    index: int, matches: object, key: str = "matchesCompressed"
) -> list:
    """Build a list of embedded verdicts with `matches` in the element at `index`."""
    return [{}] * index + [{"extra": {key: matches}}]


def write_log(path: Path, name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.LOG_SCHEMAS[name])),
        path,
    )


def write_logs(folder: Path, decisions=(), actions=(), verdicts=()) -> str:
    """Write the three logs and the site time zone lookup to `folder` and return its path."""
    for name, rows in zip(schemas.LOG_SCHEMAS, (decisions, actions, verdicts)):
        write_log(folder / f"{name}.parquet", name, rows)
    zones = pa.table(
        {"site_code": list(SITE_ZONES), "time_zone": list(SITE_ZONES.values())}
    )
    pq.write_table(zones, folder / "site_zones.parquet")
    return str(folder)


_EDGE_CASE_MATCHES = [
    None,
    "",
    "|",
    "7",
    TRUNCATED_MATCH,
    "9|2|cheap|free|reject",
    "é|1| Żółć\t x|REJECT",
    5,
    [1],
]
_EDGE_CASE_MATCHES += [
    "😀|1|żółć x|reject",
    "～|10||postmoderate",
    "10|2|body 1|",
    {"a": 1},
]
_EDGE_CASE_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    "[ ]",
    "[null]",
    "[",
    '["1|1',
    '{"error":"x"}',
]
_EDGE_CASE_JSON += [
    "7",
    '"a"',
    '["1|1|a|reject"] junk',
    '["1|1|a|reject"],["2"]',
    "['1|1|a|reject']",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024-04-01",
    "2024-02-30T10:00:00Z",
    "2024-04-01T24:00:00Z",
]
_EDGE_CASE_TIMESTAMPS += [
    "01.04.2024 10:00:00",
    "2024-04-01t10:00:00",
    " 2024-04-01T10:00:00",
]
_EDGE_CASE_TIMESTAMPS += [
    "2024-03-31 02:30:00",
    "2024-04-01T10:00:00+02:00",
    "2023-12-31T23:59:59.999",
]
_EDGE_CASE_TIMESTAMPS += [
    "0001-01-02T00:00:00Z",
    "1969-12-31T23:59:59Z",
    "9999-12-30T00:00:00Z",
]
_WAIT_SECONDS = [0, 0.5, 59.999999, 60, 600, 3600, 3600.5, 200_000]


class _EventGenerator(random.Random):
    """Generate random events concentrated on a few ads, filters and timestamps so ties are common."""

    def mostly(
        self, default: object, alternatives: Sequence, alternative_rate: float = 0.04
    ):
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def matches(self) -> list:
        filter_ids = self.choice(
            [[1, 2, 3], [1, 2, 3], [1], [2, 10], [4, 5], [], [1, 2, 3, 4, 5, 6]]
        )
        filter_ids = filter_ids + self.sample(range(1, 30), self.choice([0, 0, 1, 2]))
        routes = ("postmoderate", "premoderate", "reject")
        valid_matches = [
            f"{n}|{self.mostly(1, [2, 10], 0.2)}|Body {n % 9}|{routes[n % 3]}"
            for n in filter_ids
        ]
        return [self.mostly(match, _EDGE_CASE_MATCHES, 0.06) for match in valid_matches]

    def arrival(self, event_time: datetime) -> date:
        return event_time.date() + timedelta(self.mostly(0, [-2, -1, 1, 2, 3], 0.1))

    def decision(self, ad: int, site: str, event_time: datetime, matches: list) -> dict:
        row = trigger(
            self.mostly(ad, [None, "", f"00{ad}"]),
            f"{event_time:%m-%d %H:%M:%S}.{self.randrange(1000):03d}",
            self.mostly(
                self.choice(["premoderate", "postmoderate"]), ["reject", "accept"], 0.35
            ),
            self.mostly(matches, _EDGE_CASE_JSON, 0.08),
            self.mostly(site, [None, "PL", "pl "]),
            self.arrival(event_time),
            source=self.mostly(
                "ad-filters", ["moderator", "moderator", "ad-scorer", None], 0.25
            ),
            moderation_category=self.mostly(
                "default", ["appeal", "appeal", "paid-ad", None], 0.2
            ),
        )
        row["decision"] = self.mostly(row["decision"], [None, "REJECT", ""])
        return {**row, "received": self.mostly(row["received"], _EDGE_CASE_TIMESTAMPS)}

    def action(self, ad: int, site: str, event_time: datetime) -> dict:
        event_time += timedelta(seconds=self.choice(_WAIT_SECONDS))
        return action(
            self.mostly(ad, [None]),
            f"{event_time:%m-%d %H:%M:%S}",
            self.mostly(
                self.choice(["accept", "accept", "edit", "reject"]), ["skip", None], 0.1
            ),
            self.mostly(site, [None, "PL"]),
            self.arrival(event_time),
            received_at=self.mostly(event_time, [None]),
        )

    def verdict(self, ad: int, site: str, event_time: datetime, matches: list) -> dict:
        keys = [
            "matchesCompressed",
            "matchesCompressed",
            "matchesComressed",
            "matchescompressed",
        ]
        embedded_verdicts = [
            self.mostly(
                {
                    "extra": {
                        self.choice(keys): self.mostly(
                            matches, [[], None, "text", {}], 0.3
                        )
                    }
                },
                [
                    {},
                    None,
                    3,
                    {"extra": []},
                    {"extra": dict.fromkeys(keys, [SCAM_MATCH])},
                ],
                0.4,
            )
            for _ in range(self.randrange(7))
        ]
        rules = [
            '["ad-filters"]',
            '["ad-scorer","ad-filters"]',
            '["ad-filters",1,"image-check"]',
        ]
        return verdict(
            self.mostly(ad, [None, ""]),
            self.arrival(event_time),
            self.mostly(
                self.choice(["ad-filters", "ad-scorer", "image-check"]), [None]
            ),
            self.choice(["accept", "premoderate", "postmoderate", "reject"]),
            self.mostly(site, [None]),
            matches=self.mostly(matches, _EDGE_CASE_JSON, 0.1),
            rules=self.mostly(self.choice(rules), _EDGE_CASE_JSON, 0.3),
            other_verdicts=self.mostly(embedded_verdicts, _EDGE_CASE_JSON, 0.1),
        )


def generate_dirty_events(
    seed: int, num_submissions: int = 900
) -> tuple[list, list, list]:
    """Generate decisions, actions and verdicts with null, malformed, late and duplicate records.

    The data is skewed: one ad accounts for about a third of the events.
    """
    rng = _EventGenerator(seed)
    decisions, actions, verdicts = logs = [], [], []
    for _ in range(num_submissions):
        ad = rng.mostly(rng.randrange(2, 120), [1], 1 / 3)
        site = "pl" if ad == 1 else rng.choice(["pl", "pl", "pl", "kz", "pt", "xx"])
        day_offset = (
            rng.randrange(14) if ad == 1 else rng.mostly(ad % 14, [6, 7, 8], 0.3)
        )
        event_time = at("03-25 00:00:00") + timedelta(
            days=day_offset,
            hours=rng.choice([0, 1, 2, 11, 11, 11, 22, 23]),
            seconds=rng.choice([0, 0, 1, 600, 601, 1200, 1800, 1801, 3000]),
        )
        matches = rng.matches()
        decisions += [
            rng.decision(ad, site, event_time, matches)
            for _ in range(rng.choice([1, 2]))
        ]
        actions += [
            rng.action(ad, site, event_time) for _ in range(rng.choice([0, 1, 1, 2]))
        ]
        verdicts += [rng.verdict(ad, site, event_time, matches) for _ in range(2)]
    for rows in logs:
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return logs
