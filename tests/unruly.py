"""Generate synthetic edge-case landing tables that satisfy only their guaranteed constraints.

The data includes frequent nulls in nullable columns, duplicate keys, one skewed account and one
skewed match, tied timestamps, values at numeric type limits, and malformed or mistyped JSON.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from matchlog import schemas
from matchlog.functions.game import SLOTS
from tests.rows import make_arrow_table, at

SCHEMAS = {
    "player_events": schemas.PLAYER_EVENTS,
    "event_log": schemas.EVENT_LOG,
    "match_documents": schemas.MATCH_DOCUMENTS,
    "match_listings": schemas.MATCH_LISTINGS,
    "match_responses": schemas.MATCH_RESPONSES,
    "match_drafts": schemas.MATCH_DRAFTS,
    "hero_snapshots": schemas.HERO_SNAPSHOTS,
    "hero_catalog": schemas.HERO_LIST,
    "hero_fallback": schemas.HERO_LIST,
}
NAMES = [
    "ann",
    "Ann",
    " ann",
    "",
    "Anonymous",
    'a|"b"\\',
    "é",
    "é",
    "～",
    "\U0001f600",
]
EXTREME_INTS = [0, -1, -7, 2**31 - 1, -(2**31)]
MISTYPED_VALUES = [
    "12",
    "-3.7",
    "n/a",
    "",
    "true",
    4.5,
    True,
    [1],
    {"v": 3},
    2**31,
    None,
]
INVALID_PAYLOADS = [
    "",
    "null",
    "[]",
    "17",
    "ping",
    '{"kills": 1',
    '{"match_id": 1} x',
    "{}",
    " { } ",
    None,
]
SKEWED_MATCH_ID = 7


class _EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def either(self, default, alternatives: list, probability: float = 0.05):
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def gappy(self, row: dict) -> dict:
        return {name: self.either(value, [None], 0.04) for name, value in row.items()}

    def instant(self) -> datetime:
        day = self.random.choice([0, 1, 6, 7, 8, 13, 28, 29, 41, 42, 43])
        jitter = self.either(0, [-1, 1, 500_000], 0.3)
        return at(days=day, minutes=45 * self.random.randrange(16), microseconds=jitter)

    def match_id(self) -> int:
        return self.either(self.random.randrange(1, 60), [-5, 0, 2**62, 3 << 20], 0.08)

    def header(self) -> dict:
        return {
            "match_id": self.match_id(),
            "duration": self.either(
                900 * self.random.randrange(5), [*EXTREME_INTS, 1799, 86_400], 0.2
            ),
            "game_mode": self.random.choice([1, 1, 7]),
            "radiant_score": self.either(self.random.randrange(50), EXTREME_INTS),
            "dire_score": self.random.randrange(50),
            "radiant_win": self.random.random() < 0.6,
        }

    def player(self, slot: int, metric_columns: list[str]) -> dict:
        row = {
            name: self.either(self.random.randrange(12), EXTREME_INTS, 0.02)
            for name in metric_columns
        }
        return row | {
            "account_id": self.either(self.random.randrange(-2, 40) << 33, [9], 0.3),
            "player_slot": self.either(slot, [-1, 5, 127, 200]),
            "hero_id": self.either(self.random.randrange(13), [-3, 2**31 - 1], 0.02),
        }

    def events(self, num_fetches: int) -> list[dict]:
        metric_columns = [name for name in schemas.EVENT_COLUMNS[15:] if name != "kda"]
        kda_edge_cases = [
            float("nan"),
            float("inf"),
            float("-inf"),
            -1.5,
            50.0,
            123456789.25,
        ]
        events = []
        for fetch_index in range(num_fetches):
            header = self.header() | {
                "timestamp": self.instant(),
                "event_type": "MATCH_END",
            }
            if fetch_index == 0:
                header["match_id"] = SKEWED_MATCH_ID
            for slot in (
                range(90, 170)
                if fetch_index == 0
                else SLOTS[: self.either(10, [1, 4, 7], 0.2)]
            ):
                row = header | self.player(slot, metric_columns)
                result = "WIN" if (slot < 128) == header["radiant_win"] else "LOSS"
                derived_fields = {
                    "player_name": self.either("bo", NAMES, 0.4),
                    "team": self.either(
                        "Radiant" if slot < 128 else "Dire", ["dire", ""]
                    ),
                    "result": self.either(result, ["UNKNOWN", "win", "WIN", ""], 0.1),
                    "hero_name": self.either(f"Hero {row['hero_id'] % 9}", NAMES),
                    "kda": self.either(
                        self.random.randrange(900) / 100, kda_edge_cases
                    ),
                }
                events.append(self.gappy(row | derived_fields))
        return events

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def mistyped(self, row: dict) -> dict:
        sampled_fields = {
            name: value for name, value in row.items() if self.random.random() > 0.01
        }
        return {
            name: self.either(value, MISTYPED_VALUES, 0.02)
            for name, value in sampled_fields.items()
        }

    def player_events(self) -> list[dict]:
        rows = [
            event | {"event_id": 3 * index - 50, "run_id": index // 300}
            for index, event in enumerate(self.events(130))
        ]
        return self.with_copies(rows)

    def event_log(self) -> list[dict]:
        offsets, rows = {0: -3, 1: 65_530, 5: 0}, []
        for event in self.events(50):
            event["timestamp"] = event["timestamp"] and event["timestamp"].isoformat()
            event["kda"] = self.random.randrange(900) / 100
            payload = self.either(json.dumps(self.mistyped(event)), INVALID_PAYLOADS)
            for _ in range(self.either(1, [2, 3], 0.1)):
                partition = self.random.choice(list(offsets))
                offsets[partition] += self.either(1, [2, 9, 200_000])
                position = {
                    "log_partition": partition,
                    "log_offset": offsets[partition],
                }
                value = self.either(
                    payload and payload.encode(), [b'{"team": "\xff"}'], 0.01
                )
                rows.append(position | {"appended_at": self.instant(), "value": value})
        return rows

    def document(self) -> dict:
        players = [
            self.either(self.gappy(self.player(slot, schemas.PLAYER.names[4:])), [None])
            for slot in SLOTS
        ]
        for player in filter(None, players):
            player["personaname"] = self.random.choice(NAMES)
        start_time = self.either(
            int(self.instant().timestamp()), [0, -5, 1, 2**40], 0.1
        )
        match_details = {
            "start_time": start_time,
            "players": self.either(players, [[]]),
        }
        return self.gappy(self.header() | match_details)

    def match_documents(self) -> list[dict]:
        fetch_records = [
            {"fetch_id": n, "run_id": 1, "fetched_at": self.instant()}
            for n in range(90)
        ]
        return self.with_copies([record | self.document() for record in fetch_records])

    def listings_and_responses(self) -> tuple[list[dict], list[dict]]:
        listings, responses = [], []
        for run_id, num_listings in {-1: 3, 2: 70, 3: 1, 2**40: 20}.items():
            listed_at = self.instant()
            for pos in self.random.sample(range(80), num_listings):
                match_id = self.match_id()
                listing = {"run_id": run_id, "pos": pos, "listed_at": listed_at}
                listings.append(listing | {"match_id": self.either(match_id, [None])})
                for _ in range(self.random.randrange(3)):
                    delay = timedelta(
                        seconds=self.random.choice([-1, 0, 60, 300, 300.000001])
                    )
                    request = {
                        "run_id": self.either(run_id, [99]),
                        "requested_id": match_id,
                    }
                    responses.append(
                        request | {"fetched_at": listed_at + delay} | self.answer()
                    )
        self.random.shuffle(responses)
        return listings, [row | {"response_id": n} for n, row in enumerate(responses)]

    def answer(self) -> dict:
        document = self.document() | {self.random.choice(["Duration", "a:b", "a.b"]): 1}
        document["players"] = [
            self.either(player and self.mistyped(player), MISTYPED_VALUES, 0.02)
            for player in document["players"] or []
        ]
        body = json.dumps(self.mistyped(document), indent=self.either(None, [2], 0.3))
        status = self.either(200, [404, 500, None], 0.15)
        return {
            "http_status": status,
            "body": self.either(body, INVALID_PAYLOADS, 0.15),
        }

    def match_drafts(self) -> list[dict]:
        def generate_action() -> dict | None:
            flags = {
                name: self.random.random() < 0.5 for name in ("is_pick", "radiant")
            }
            return self.either(
                self.gappy(flags | {"hero_id": self.random.randrange(-1, 25)}), [None]
            )

        return [
            self.gappy(
                self.header()
                | {"actions": [generate_action() for _ in range(draft_id % 19)]}
            )
            | {"draft_id": draft_id}
            for draft_id in range(120)
        ]

    def hero_snapshots(self) -> list[dict]:
        def generate_hero_stats() -> object:
            row = {
                name: self.random.randrange(900) / 4
                for name in schemas.HERO_RUN_STATS.names
            }
            row |= {
                "timestamp": self.instant().isoformat(),
                "hero_name": self.random.choice(NAMES),
            }
            row |= {
                "hero_id": self.random.randrange(40),
                "total_picks": 3,
                "total_wins": 1,
            }
            return self.either(self.mistyped(self.gappy(row)), MISTYPED_VALUES)

        bodies = [
            json.dumps([generate_hero_stats() for _ in range(12)], indent=2)
            for _ in range(10)
        ]
        return [
            {
                "snapshot_id": index,
                "saved_at": at(days=self.random.randrange(4)),
                "body": body,
            }
            for index, body in enumerate(
                [*bodies, *INVALID_PAYLOADS[:-1], bodies[0][:-1]]
            )
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    generator = _EdgeCaseTableGenerator(seed)
    listings, responses = generator.listings_and_responses()
    catalog_entries = [
        (0, "Nobody"),
        (1, "Old"),
        (2, "Hero 2"),
        (3, "Hero 2"),
        (1, "Hero 1"),
        (77, ""),
    ]
    rows_by_table = {
        "player_events": generator.player_events(),
        "event_log": generator.event_log(),
        "match_documents": generator.match_documents(),
        "match_listings": listings,
        "match_responses": responses,
        "hero_snapshots": generator.hero_snapshots(),
        "match_drafts": generator.match_drafts(),
        "hero_catalog": [
            {"pos": pos, "id": hero_id, "localized_name": name}
            for pos, (hero_id, name) in enumerate(catalog_entries)
        ],
        "hero_fallback": [{"pos": 0, "id": 4, "localized_name": "Spare"}],
    }
    write_tables(output_dir, rows_by_table)


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> None:
    """Write every landing table as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
