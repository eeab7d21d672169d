"""A small synthetic dataset covering every data quality problem that the feeds allow.

Keys and timestamps are sampled from tiny ranges to produce many versions, ties and orphans. One order,
one line and one shipment are hot keys, and each feed has one heavily duplicated row.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from lanewise.schema import FEEDS
from tests.support import InputRow, event, leg, line, order, promise, shipment

DROP_DAYS = [date(2025, 1, day) for day in (2, 3, 4, 5, 7, 8, 12, 13, 14, 15)]
EDGE_DAYS = [
    date(1970, 1, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2026, 12, 31),
    date(2027, 1, 1),
]
TIMES = [
    time(0),
    time(0, 0, 0, 400_000),
    time(10, 30),
    time(12),
    time(23, 59, 59, 999_999),
]

ORDER_IDS = [*range(-2, 28), 2**62, *[7] * 10]
LINE_NUMBERS = [1, 1, 1, 1, 2, -3, 101]
SHIPMENT_IDS = [*range(-16, -3), *range(80, 100), 2**62, *[95] * 12]
QUANTITIES = [5, 5, 5, 10, 10, 1, 0, -4, 2**31 - 1, -(2**31)]
CITIES = [
    "Aport",
    "Aport",
    "Bville",
    "Bville",
    "bville ",
    "Cöln",
    "Cöln",
    "𝔘mea",
    "Ｚed",
    "",
    "x" * 81,
]
EVENT_TYPES = [
    "PICKED_UP",
    "IN_TRANSIT",
    "AT_HUB",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
    "delivered",
    "SHIPPED",
]


def generate_edge_case_rows(seed: int = 1) -> list[InputRow]:
    """Generate rows for all six feeds. Rows with the same record key and run date are exact duplicates."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date(run_date: date, offsets: list[int]) -> date:
        return (
            choice(EDGE_DAYS)
            if rng.random() < 0.06
            else run_date + timedelta(choice(offsets))
        )

    def random_timestamp(run_date: date) -> datetime:
        return datetime.combine(
            random_date(run_date, [0, 0, 0, 0, -1, -1, -2, -3, -13, -14, 1]),
            choice(TIMES),
        )

    def generate_rows(run_date: date) -> list[InputRow]:
        order_codes = choice(["C1", "C1", "C2", " c1", "C3", "C" * 21]), choice(
            ["STANDARD"] * 5 + ["EXPRESS", "express"]
        )
        line_values = (
            choice(["P1", "P2", "p1 ", "P9"]),
            choice(QUANTITIES),
            choice(["OPEN", "OPEN", "CANCELLED", "HELD"]),
        )
        promised_dates = random_date(run_date, [-1, 0, 1]), random_date(
            run_date, [-2, 0, 1, 2, 6]
        )
        shipment_codes = choice(["ACME", "ACME", "ACME2", "acme", "NEW"]), choice(
            ["W1", "W2", "W3", "W4"]
        )
        locations = [
            (choice(["Norland", "Sudland"]), choice(["Coast", None]), choice(CITIES))
            for _ in range(2)
        ]
        distance = choice(["0.00", "99.99", "-5.00", None])
        departure = choice([random_timestamp(run_date)] * 4 + [None])
        return [
            order(
                choice(ORDER_IDS),
                *order_codes,
                random_timestamp(run_date),
                choice(["CREATED", "CLOSED", "LOST"]),
                run_date,
            ),
            line(
                choice(ORDER_IDS),
                choice(LINE_NUMBERS),
                *line_values,
                random_timestamp(run_date),
                run_date,
            ),
            promise(
                choice(ORDER_IDS),
                choice(LINE_NUMBERS),
                *promised_dates,
                random_timestamp(run_date),
                run_date,
            ),
            shipment(
                choice(SHIPMENT_IDS),
                *shipment_codes,
                *locations[0],
                *locations[1],
                distance,
                random_timestamp(run_date),
                departure,
                run_date,
            ),
            leg(
                choice([*SHIPMENT_IDS, 404]),
                choice([*ORDER_IDS, 404]),
                choice(LINE_NUMBERS),
                choice(QUANTITIES),
                run_date,
            ),
            *(
                event(
                    choice([*SHIPMENT_IDS, 404]),
                    choice(EVENT_TYPES),
                    random_timestamp(run_date),
                    event_city=choice([*CITIES, None, 'at the "back"\ndoor']),
                    ingested_at=random_timestamp(run_date),
                    run_date=run_date,
                )
                for _ in range(3)
            ),
        ]

    rows = [
        row
        for run_date in DROP_DAYS * 11 + DROP_DAYS[:1] * 20 + EDGE_DAYS[1:3]
        for row in generate_rows(run_date)
    ]
    resent_rows = [
        (feed, row | {"run_date": choice(DROP_DAYS)})
        for feed, row in rng.sample(rows, len(rows) // 4)
    ]
    rows_by_key = {
        (feed, row["run_date"], *(row[name] for name in feed.key)): (feed, row)
        for feed, row in rows + resent_rows
    }
    rows = list(rows_by_key.values())
    hot_duplicates = [
        choice([row for row in rows if row[0] is feed]) for feed in FEEDS
    ] * 60
    rows += rng.sample(rows, 40) + hot_duplicates
    rng.shuffle(rows)
    return rows
