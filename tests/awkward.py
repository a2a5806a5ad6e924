"""Generate a small synthetic data folder covering edge cases that sample data rarely contains.

The data is skewed, with one hot key each for passport, aircraft, booking and airport. Timestamps use coarse
intervals, so ties and boundary values are common. Every parent relationship has orphan rows, text contains
delimiters, quotes and line breaks, and feed lines are deliberately corrupted in many ways.
"""

import random
from datetime import date, timedelta, timezone
from decimal import Decimal
from itertools import permutations
from pathlib import Path

from skyledger.model import OPERATIONAL
from skyledger.model import operational as model
from tests.building import (
    FeedLine,
    parse_utc,
    make_csv_line,
    make_row,
    write_data_folder,
)

_NAMES = [
    "Ann",
    " ann ",
    "ANN",
    "Žofia",
    'Jo "Jo"',
    "Lee, Jr.",
    "",
    "007",
    "#1",
    "two\nlines",
    "back\\slash",
    "🛫" * 80,
]
_DAYS = [
    date(2024, 2, 29),
    date(2025, 2, 28),
    date(2025, 3, 30),
    date(2025, 12, 31),
    date(2026, 3, 1),
    date(2026, 6, 9),
]
_ZONES = [
    "Europe/Berlin",
    "Asia/Kolkata",
    "Etc/GMT-3",
    "local time",
    "+02:00",
    "europe/berlin",
    "PST",
    "UTC",
]
_AIRPORTS = ["HUB", "BBB", "CCC", "DDD", "EEE", "1E5", "ORF", "NOC"]
_PASSPORTS = [f"P{index}" for index in range(40)]
_SERVICES = ["BAG", "MEAL", "SEAT", "bag", "É", "A|B"]
_BAD_FIELDS = [
    *(
        "",
        '""',
        " ",
        "x" * 200,
        'a"b',
        '"open',
        '"a"b',
        "a,b",
        "-1",
        "0",
        "+7",
        "1.5",
        "1e3",
        " 1",
        "32768",
        "١٢",
    ),
    *(
        "99999999.995",
        "-0.004",
        ".5",
        "T",
        "yes",
        "paid",
        "2026-02-30",
        "2026-6-9",
        "0000-01-01",
        "0001-01-01",
    ),
    *(
        "2026-06-09 07:05:00",
        "2026-06-09 24:00:00+00",
        "2026-06-09 07:05:00+16",
        "2026-06-09T07:05:00+02",
    ),
]


class _DataGenerator(random.Random):
    def hot(self, values: list):
        return values[0] if self.random() < 0.4 else self.choice(values)

    def sometimes(self, edge_case, default):
        return edge_case if self.random() < 0.06 else default

    def money(self) -> Decimal:
        return Decimal(self.choice([0, 1, 1999, 5000, 10000, 10001])) / 100

    def flight(self, index: int, routes: list[str]) -> dict:
        day = _DAYS[index % len(_DAYS)]
        departure = parse_utc(str(day)) + timedelta(
            minutes=15 * self.randrange(-4, 80), seconds=self.sometimes(30, 0)
        )
        return {
            "flight_number": f"F{index // len(_DAYS)}",
            "scheduled_date": day,
            "airline_code": self.sometimes(
                self.choice(["ZZ", "NC"]), self.hot(["A1", "07", "a1"])
            ),
            "route_code": self.sometimes("NONE", self.choice(routes)),
            "tail_number": self.sometimes("GONE", self.hot(["T0", "T1", "T2", "T3"])),
            "departure_time": departure,
            "arrival_time": departure + timedelta(minutes=15 * self.randrange(1, 8)),
            "status": self.choice(model.FLIGHT_STATUSES),
            "delay_minutes": self.sometimes(32767, self.choice([0, 0, 15, 30, 90])),
        }

    def passenger(self, passport: str, email: str) -> dict:
        return make_row(
            "passenger",
            passport_number=passport,
            first_name=self.choice(_NAMES),
            last_name=self.choice(_NAMES[:4]),
            date_of_birth=self.choice(
                [date(1, 1, 1), date(1990, 1, 1), date(2000, 2, 29)]
            ),
            nationality=self.sometimes("??", "XA"),
            email=email,
            phone=self.choice([None, "", f"+0{self.randrange(8)}"]),
        )

    def booking(self, index: int, flights: list[dict]) -> dict:
        flight = self.choice(flights)
        lead_time = timedelta(
            days=self.choice([-2, 0, 1, 7, 21, 30, 180, 365]),
            minutes=15 * self.randrange(-4, 5),
        )
        return {
            "booking_ref": f"B{index}",
            "passenger_passport": self.sometimes(
                self.choice(["p0", "NEW1", "NEW5"]), self.hot(_PASSPORTS)
            ),
            "flight_number": self.sometimes(
                self.choice(["LOST", "F41"]), flight["flight_number"]
            ),
            "scheduled_date": flight["scheduled_date"],
            "booked_at": (
                parse_utc(str(flight["scheduled_date"])) - lead_time
            ).astimezone(timezone(timedelta(hours=-3.5))),
            "total_amount": self.money(),
            "currency": self.hot(["EUR", "eur", "X"]),
            "payment_status": self.hot(["PAID", *model.PAYMENT_STATUSES]),
            "payment_method": self.choice([None, *model.PAYMENT_METHODS]),
        }

    def ticket(self, index: int, booking_indexes: list[int]) -> dict:
        return {
            "ticket_number": f"{index:04d}",
            "booking_ref": f"B{self.hot(booking_indexes)}",
            "seat_number": self.hot(["1A", "1a", "2B", "3C"]),
            "cabin_class": self.choice(model.CABINS),
            "fare_basis": self.choice([None, "", "YSAV"]),
            "price": self.sometimes(Decimal("99999999.99"), self.money()),
            "baggage_kg": self.choice([0, 23]),
            "ticket_status": self.choice(model.TICKET_STATUSES),
        }

    def purchases(self, ticket_indexes: list[int]) -> list[dict]:
        return [
            make_row(
                "ticket_service",
                ticket_number=f"{index:04d}",
                service_code=code,
                price_paid=self.money(),
            )
            for index in ticket_indexes
            for code in self.sample([*_SERVICES, "LATE"], self.randrange(5))
        ]


def _generate_stored_rows(gen: _DataGenerator) -> dict[str, list[dict]]:
    pairs = [
        pair
        for pair in permutations(_AIRPORTS[:6], 2)
        if "HUB" in pair or gen.random() < 0.3
    ]
    pairs += [("HUB", "ORF"), ("NOC", "HUB"), ("EEE", "???")]
    routes = [f"{origin}-{destination}" for origin, destination in pairs]
    flights = [gen.flight(index, routes) for index in range(240)]
    cities = {"AAA": "XA", "BBB": "X", "LOS": "XZ", "NUL": None}
    return {
        "country": [
            make_row("country"),
            make_row("country", country_code="X", country_name='The "X", Isles'),
        ],
        "city": [
            make_row("city", city_code=code, country_code=country)
            for code, country in cities.items()
        ],
        "airport": [
            make_row("airport", iata_code=code, city_code=city, timezone=zone)
            for code, city, zone in zip(
                _AIRPORTS, ["AAA", "BBB"] * 3 + ["LOS", "NUL"], _ZONES, strict=True
            )
        ],
        "airline": [
            make_row(
                "airline",
                iata_code=code,
                airline_name=f"Air {code}",
                country_code=country,
            )
            for code, country in {"A1": "XA", "07": "X", "a1": "XA", "NC": "XZ"}.items()
        ],
        "aircraft": [
            make_row("aircraft", tail_number=f"T{index}", first_seats=8 * (index % 2))
            for index in range(4)
        ],
        "route": [
            dict(
                zip(
                    OPERATIONAL["route"].columns,
                    (code, *pair, gen.choice([1, 100, 900, 32767])),
                    strict=True,
                )
            )
            for code, pair in zip(routes, pairs, strict=True)
        ],
        "service": [
            make_row(
                "service",
                service_code=code,
                service_name=f"{code} service",
                category=gen.choice(["MEAL", "SEAT"]),
            )
            for code in _SERVICES
        ],
        "flight": flights,
        "passenger": [
            gen.passenger(
                passport,
                f"{'mM'[index % 2]}{index if index > 9 else index // 2}@mail.example",
            )
            for index, passport in enumerate(_PASSPORTS)
        ],
        "booking": [gen.booking(index, flights) for index in range(500)],
        "ticket": [gen.ticket(index, list(range(530))) for index in range(900)],
        "ticket_service": gen.purchases(list(range(0, 930, 2))),
    }


def _generate_valid_lines(
    gen: _DataGenerator, stored: dict[str, list[dict]], delivery_index: int
) -> list[tuple[str, str]]:
    """Generate one delivery of well-formed lines that update existing rows and insert new ones."""
    routes = [route["route_code"] for route in stored["route"]]
    passports = [*gen.sample(_PASSPORTS[:8], 5), f"NEW{delivery_index}"]
    rows_by_table = {
        "flight": [
            gen.flight(index, routes) for index in gen.sample(range(225, 255), 12)
        ],
        "passenger": [
            gen.passenger(passport, f"{gen.choice('aAb')}.{passport}@mail.example")
            for passport in passports
        ],
        "booking": [
            gen.booking(index, stored["flight"])
            for index in gen.sample(range(480, 540), 20)
        ],
        "ticket": [
            gen.ticket(index, list(range(490, 550)))
            for index in gen.sample(range(870, 960), 25)
        ],
        "ticket_service": gen.purchases(gen.sample(range(860, 970), 12)),
    }
    rows_by_table["flight"].append(stored["flight"][delivery_index])
    return [
        (name, make_csv_line(name, **row))
        for name, rows in rows_by_table.items()
        for row in rows
    ]


def _generate_corrupted_lines(
    gen: _DataGenerator, stored: dict[str, list[dict]]
) -> list[tuple[str, str]]:
    lines = [("no_such_table", "a,b")]
    for name, table in OPERATIONAL.items():
        fields = make_csv_line(name).split(",")
        lines += [
            (name, raw_line)
            for raw_line in (
                "",
                " ",
                ",".join(table.delivered_columns),
                ",".join(fields[1:]),
            )
        ]
        lines += [(name, make_csv_line(name, **stored[name][0]))] * 2
        for position in range(len(fields)):
            for bad_value in gen.sample(_BAD_FIELDS, 6):
                lines.append(
                    (
                        name,
                        ",".join(
                            [*fields[:position], bad_value, *fields[position + 1 :]]
                        ),
                    )
                )
    return lines


def _generate_feed(
    gen: _DataGenerator, stored: dict[str, list[dict]]
) -> list[FeedLine]:
    def make_line(name: str, **overrides) -> tuple[str, str]:
        return name, make_csv_line(name, **overrides)

    # Edge-case lines for each delivery, keyed by day offset from the stored snapshot date.
    edge_cases_by_day = {
        1: _generate_corrupted_lines(gen, stored),
        3: [
            make_line("passenger", passport_number="P20", email="m21@mail.example"),
            make_line("passenger", passport_number="P21", email="m20@mail.example"),
            make_line("country", country_code="XZ ", country_name="Zedland"),
            make_line("city", city_code="AAA", country_code="QQ"),
        ],
        8: [
            make_line("aircraft", tail_number="T1", total_seats=90),
            make_line("passenger", passport_number="P30"),
        ],
        10: [
            make_line("passenger", passport_number="P31", email="m30@mail.example"),
            make_line("route", route_code="TWIN"),
        ],
        11: [
            make_line("aircraft", tail_number="GONE"),
            make_line("service", service_code="LATE"),
        ],
        19: [
            make_line("airline", iata_code="ZZ", airline_name="Air A1"),
            make_line("route", route_code="TWIN2"),
        ],
    }
    return [
        (date(2026, 6, 1) + timedelta(days=day_offset), name, raw_line)
        for delivery_index, (day_offset, edge_cases) in enumerate(
            edge_cases_by_day.items()
        )
        for name, raw_line in [
            *_generate_valid_lines(gen, stored, delivery_index),
            *edge_cases,
        ]
    ]


def write_edge_case_folder(folder: Path, seed: int) -> str:
    gen = _DataGenerator(seed)
    stored = _generate_stored_rows(gen)
    return write_data_folder(folder, stored, _generate_feed(gen, stored))
