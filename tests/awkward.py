"""Generate small random tables with many ties, nulls, boundary values and malformed inputs.

All data is synthetic, including the corrupted response bodies and messages.
"""

import json
import random
from decimal import Decimal

from tests.support import NOW, ago, make_data_dir, make_message, make_page

ABSENT = object()

SERIES = ["S1", "S2", "S3", "S4", "s1", "", "Sé", "S😀", "S￮", "S9"]
MARKETS = [
    "HOT",
    "M1",
    "M2",
    "M3",
    "M4",
    "m1",
    " M1",
    "",
    "Mé",
    *(f"N{n}" for n in range(30)),
]
CATEGORIES = ["Sports", "sports", " Sports", "", None, "(uncategorized)", "Économie"]
STATUSES = ["active", "active", "active", "closed", "Active", "paused", "", None]
TAG_LISTS = [None, [], [None], ["a"], ["a", "a", None, "b"], ["", "é"], ["b", "a, b"]]
PRICES = [
    None,
    "0",
    "1",
    "0.35",
    "0.65",
    "0.64",
    "0.6399",
    "0.05",
    "-0.25",
    "0.9999",
    "99.5",
]
SIZES = [None, "0", "1", "2.25", "10", "-3", "123456.78"]
TIMES = [
    *(ago(hours=hours) for hours in (-2, 0, 1, 2, 12, 24, 25, 48, 30 * 24)),
    *(
        ago(hours=hours, microseconds=step)
        for hours in (1, 12, 24, 30 * 24)
        for step in (-1, 1)
    ),
    *(ago(days=22, hours=hours, minutes=30) for hours in (-15, 9, 33)),
]

VALID_NUMBERS = [
    *("0.5", " 0.12345 ", 0.4, 1, "-0.00005", "+.25", "7.", 1e-7, "2.5", -2.5),
    *(None, ABSENT),
]
INVALID_NUMBERS = [
    "",
    "n/a",
    "1,200.00",
    "1.0d",
    "NaN",
    "Infinity",
    "0x1",
    "1\n",
    True,
    [1],
    "1e19",
]
VALID_TIMESTAMPS = [
    "2025-03-31T09:00:00Z",
    "2025-03-09T02:30:00.123456-03:30",
    "2025-03-01T23:59:59.5+14:00",
    "2025-03-31T10:15Z",
]
INVALID_TIMESTAMPS = [
    "2025-02-30T00:00:00Z",
    "2025-03-31T09:00:00",
    "2025-03-31",
    "now",
    "",
    1743411600,
]
NON_STRING_VALUES = [7, False, ["x"], {"ticker": "inner"}]
INVALID_JSON_OBJECTS = [
    "",
    "null",
    "[1, 2]",
    '"ok"',
    "{bad",
    "{} {}",
    "{},{}",
    "{}]",
    "{}}",
    "{'a': 1}",
]


def make_edge_case_data_dir(folder, seed):
    generator = EdgeCaseGenerator(seed)
    return make_data_dir(
        folder,
        api_pages=generator.pages(),
        topic_records=generator.messages(),
        store_series=[generator.series_row(ticker) for ticker in SERIES[:-1]],
        store_markets=[
            generator.market_row(ticker, Decimal) for ticker in MARKETS[:-4]
        ],
        store_trades=[generator.trade_row(f"T{n}", Decimal) for n in range(200)],
        store_category_tags=[
            {"category": category, "tag": "a", "ingested_at": ago(days=9)}
            for category in ("Sports", "")
        ],
        store_sports_filters=[
            {
                "filter_id": 7,
                "sport": "Golf",
                "scope": "a",
                "competition": "",
                "ingested_at": NOW,
            }
        ],
        ingestion_log=[generator.log_row(3 * n) for n in range(90)],
        lake_series=generator.in_lake(
            {**generator.series_row(generator.choice(SERIES)), "tags": "[]"}
            for _ in range(30)
        ),
        lake_markets=generator.in_lake(
            generator.market_row(generator.ticker(), float) for _ in range(250)
        ),
        lake_trades=generator.in_lake(
            generator.trade_row(
                generator.choice(["", f"T{generator.randrange(100, 260)}"]), float
            )
            for _ in range(500)
        ),
    )


class EdgeCaseGenerator(random.Random):
    def ticker(self):
        return "HOT" if self.random() < 1 / 3 else self.choice(MARKETS)

    def number(self, candidates, number_type):
        text = self.choice(candidates)
        return None if text is None else number_type(text)

    def series_row(self, ticker):
        sources = [
            {"url": self.choice(["a", "b", "c", "d", "e", "", None, 5])}
            for _ in range(2)
        ]
        return {
            "ticker": ticker,
            "title": self.choice(["", "Rain\nin Zürich", "Cup final"]),
            "category": self.choice(CATEGORIES),
            "frequency": self.choice(["daily", None]),
            "tags": self.choice(TAG_LISTS),
            "settlement_sources": self.choice(
                [
                    *[json.dumps(sources)] * 6,
                    None,
                    "null",
                    '{"url": "a"}',
                    '["a"]',
                    "[{",
                ]
            ),
            "last_updated_ts": self.choice([*TIMES, None]),
            "ingested_at": self.choice(TIMES),
        }

    def market_row(self, ticker, number_type):
        prices = PRICES + (["0.12345", "1e9"] if number_type is float else [])
        price_fields = (
            "last_price",
            "yes_bid",
            "yes_ask",
            "no_bid",
            "no_ask",
            "liquidity",
        )
        return {
            "ticker": ticker,
            "event_ticker": self.choice([*SERIES, *["S1"] * 8, None]),
            "title": self.choice(["Will it?", None]),
            "status": self.choice(STATUSES),
            "market_type": self.choice(["binary", "scalar", None]),
            "result": self.choice(["yes", "no", "yes", "no", "YES", "void", "", None]),
            **{
                f"{name}_dollars": self.number(prices, number_type)
                for name in price_fields
            },
            "volume_fp": self.number(SIZES, number_type),
            "volume_24h_fp": self.number(SIZES, number_type),
            "open_interest_fp": self.number(SIZES, number_type),
            **{f"{n}_time": self.choice([*TIMES, None]) for n in ("open", "close")},
            "updated_time": self.choice([*TIMES[:2], None]),
            "ingested_at": self.choice(TIMES),
        }

    def trade_row(self, trade_id, number_type):
        prices = PRICES + (
            ["0.34995", "0.35005", "1e9"] if number_type is float else []
        )
        return {
            "trade_id": trade_id,
            "ticker": self.ticker(),
            "taker_side": self.choice(["yes", "no", "yes", "no", "YES", "", None]),
            "yes_price_dollars": self.number(prices, number_type),
            "no_price_dollars": self.number(prices, number_type),
            "count_fp": self.number(SIZES, number_type),
            "created_time": self.choice(TIMES),
            "ingested_at": self.choice(TIMES),
        }

    def log_row(self, log_id):
        return {
            "log_id": log_id,
            "endpoint": self.choice(["trades", "trades", "markets", "TOTAL", ""]),
            "records_fetched": self.choice([0, 2**31 - 1, None]),
            "records_upserted": self.choice([0, 5, None]),
            "started_at": self.choice(TIMES),
            "completed_at": self.choice([*TIMES, None]),
            "status": self.choice(["success", "error", "error", "running", "Running"]),
            "error_message": self.choice(["", "timed out", None]),
            "duration_ms": self.choice([0, 250, None]),
        }

    def in_lake(self, rows):
        """Add a unique raw record to each row, null some ingestion times and duplicate some rows."""
        lake_rows = []
        for index, row in enumerate(rows):
            extra_fields = self.present(
                floor_strike=self.choice(VALID_NUMBERS + INVALID_NUMBERS),
                cap_strike=self.choice(VALID_NUMBERS),
                Ticker=self.choice([None, {"floor_strike": 1}, ABSENT]),
                ticker=index,
            )
            raw_record = self.choice(
                [*[json.dumps(extra_fields)] * 8, f"[{index}]", f"{{cut {index}"]
            )
            overrides = {"ingested_at": None} if self.random() < 0.15 else {}
            lake_rows += [
                {**row, **overrides, "record_metadata": raw_record}
            ] * self.choice([1, 1, 2])
        self.shuffle(lake_rows)
        return lake_rows

    def present(self, **fields):
        return {name: value for name, value in fields.items() if value is not ABSENT}

    def record(self, endpoint, error_rate):
        def sample_value(valid_values, invalid_values):
            return self.choice(
                invalid_values if self.random() < error_rate else valid_values
            )

        invalid_keys = [None, ABSENT, *NON_STRING_VALUES]
        if endpoint == "tags":
            return self.present(
                category=sample_value(["Sports"], invalid_keys),
                tag=sample_value(["a", ""], invalid_keys),
            )
        if endpoint == "sports":
            return self.present(
                sport=sample_value(["Golf"], invalid_keys),
                scope=sample_value(["a", "b"], invalid_keys),
                competition=sample_value(["", "Open", None, ABSENT], NON_STRING_VALUES),
            )
        if endpoint == "series":
            return self.present(
                ticker=sample_value(SERIES, invalid_keys),
                title=sample_value(["", 'A "title"\n😀', ABSENT], [None, 7]),
                tags=sample_value([*TAG_LISTS, ABSENT], ["a", ["a", 1], [["a"]], {}]),
                fee_multiplier=sample_value(VALID_NUMBERS, [*INVALID_NUMBERS, 2**31]),
                settlement_sources=self.choice(
                    [[{"url": "a"}], [], {}, "", "x", 0, None, ABSENT]
                ),
                last_updated_ts=sample_value(
                    [*VALID_TIMESTAMPS, None, ABSENT], INVALID_TIMESTAMPS
                ),
            )
        if endpoint == "markets":
            return self.present(
                ticker=sample_value([self.ticker()], invalid_keys),
                status=sample_value([*STATUSES, ABSENT], NON_STRING_VALUES),
                last_price_dollars=sample_value(
                    VALID_NUMBERS, [*INVALID_NUMBERS, "999999.99995"]
                ),
                volume_fp=sample_value(VALID_NUMBERS, INVALID_NUMBERS),
                can_close_early=sample_value([True, False, None, ABSENT], ["true", 1]),
                close_time=sample_value(
                    [*VALID_TIMESTAMPS, None, ABSENT], INVALID_TIMESTAMPS
                ),
                Title=self.choice(["wrong case", {"nested": [1.50, None]}, ABSENT]),
            )
        return self.present(
            trade_id=sample_value(["", f"T{self.randrange(180, 240)}"], invalid_keys),
            ticker=sample_value([self.ticker()], invalid_keys),
            yes_price_dollars=sample_value(VALID_NUMBERS, INVALID_NUMBERS),
            no_price_dollars=sample_value(
                ["0.5", "0.49", "0.48995", "0.48994", None], INVALID_NUMBERS
            ),
            count_fp=sample_value(VALID_NUMBERS, INVALID_NUMBERS),
            created_time=sample_value(
                VALID_TIMESTAMPS, [*INVALID_TIMESTAMPS, None, ABSENT]
            ),
        )

    def document(self, endpoint, error_rate):
        def sample_names():
            invalid_values = [["a", None], ["b", 3], "a", {"a": 1}]
            valid_values = [
                ["a", "b", "a"],
                ["", "é"],
                [f"x{self.randrange(9)}"],
                [],
                None,
            ]
            return self.choice(
                invalid_values if self.random() < 2 * error_rate else valid_values
            )

        def sample_scopes():
            return self.choice([self.present(scopes=sample_names())] * 9 + [{}, None])

        if endpoint == "tags":
            tags = {"Sports": sample_names(), "": sample_names(), "a.b": sample_names()}
            return self.present(
                tags_by_categories=self.choice([tags] * 9 + [None, ABSENT, []])
            )
        if endpoint == "sports":
            competitions = self.choice(
                [{"Open": sample_scopes(), "": sample_scopes()}] * 9
                + [None, [], {"Cup": 1}]
            )
            sports = {
                "Golf": {"scopes": sample_names(), "competitions": competitions},
                "Pétanque": sample_scopes(),
            }
            return {"filters_by_sports": sports}
        records = [
            self.record(endpoint, error_rate)
            for _ in range(self.choice([0, 1, 2, 2, 2, 3]))
        ]
        fields = {
            endpoint: self.choice(
                [records] * 30 + [None, ABSENT, {}, [*records, None], [1]]
            ),
            "cursor": self.choice(["a", "b", "c", "d"] * 4 + ["", "", None, ABSENT, 5]),
        }
        return self.present(**fields)

    def pages(self):
        pages = []
        for run_id in range(1, 41):
            for endpoint in ("series", "markets", "trades", "tags", "sports", "Trades"):
                error_rate = self.choice([0, 0, 0.15])
                page_numbers = self.choice(
                    [[0, 1, 2, 3, 4]] * 6 + [[0, 0, 1, 1, 2], [0, 2], [-1, 77]]
                )
                for page_no in page_numbers:
                    body = self.document(endpoint.lower(), error_rate)
                    if self.random() < 0.05:
                        body = self.choice(
                            [*INVALID_JSON_OBJECTS, None, json.dumps(body)[:-1]]
                        )
                    metadata = {
                        "page_id": len(pages),
                        "page_limit": self.choice([2] * 9 + [None]),
                        "request_cursor": self.choice(
                            [None, "", "a", "b", "c", "d", "5"]
                        ),
                        "http_status": self.choice([200] * 30 + [429, None]),
                    }
                    pages.append(make_page(run_id, endpoint, body, page_no, **metadata))
        return pages

    def messages(self):
        corrupted_payloads = [
            None,
            b'{"ticker": "\xff"}',
            *(text.encode() for text in INVALID_JSON_OBJECTS),
        ]
        return [
            make_message(
                endpoint,
                offset_no,
                (
                    self.choice(corrupted_payloads)
                    if self.random() < 0.1
                    else self.record(endpoint, 0.08)
                ),
                partition_no,
                produced_at=self.choice(TIMES),
            )
            for endpoint in (
                "series",
                "markets",
                "trades",
                "tags",
                "sports",
                "heartbeat",
            )
            for offset_no in range(0, 120, 2)
            for partition_no in range(3)
        ]
