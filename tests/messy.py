"""Generate a small random extract with frequent edge cases and data quality issues.

Keys are drawn from small pools to produce collisions and foreign key matches. All names,
addresses, numbers and malformed payloads are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TODAY = date(2024, 3, 15)
LONG_ID = "x" * 51

STOPS = [f"S{n}" for n in range(14)] + ["s1", "S1 ", "～", "\U0001f68b"]
ROUTES = [f"R{n}" for n in range(5)]
SHAPES = [f"H{n}" for n in range(5)]
VEHICLES = [f"V{n}" for n in range(9)]
TRIPS = [f"T{n}" for n in range(90)]
TICKETS = [f"K{n}" for n in range(700)]
PEOPLE = {
    "PASSENGER": [f"P{n}" for n in range(12)] + [""],
    "DRIVER": [f"D{n}" for n in range(5)],
    "CONDUCTOR": ["C0", "C1"],
    "OFFICER": ["O0", "O1"],
    "driver": ["d0"],
}
# These keys have no references that would block a delete.
SPARE_STOPS = [f"Z{n}" for n in range(5)]
SPARE_TRIPS = [f"U{n}" for n in range(8)]
SPARE_VEHICLES = ["W0", "W1", "W2"]

TEXTS = [
    "rain",
    "Rain",
    " rain ",
    "",
    "NULL",
    'say "hi", then\\',
    "two\nlines",
    "dos\r\nline\r",
    "#\t;",
    "\U0001f68b лед",
    "～",
    "y" * 101,
]


def generate_messy_tables(seed):
    """Generate rows for all twelve tables, keyed by table name."""
    return MessyDataGenerator(seed).tables()


class MessyDataGenerator(random.Random):
    def maybe(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def any_of(self, *values):
        return self.maybe(self.choice(values))

    def id_in(self, pool, stranger="?"):
        return stranger if self.random() < 0.06 else self.choice(pool)

    def person(self, role):
        return self.id_in(PEOPLE[role], stranger=self.choice(["?", "C0", "d0"]))

    def code(self):
        return self.maybe(self.id_in([1, 2, 3, 4], stranger=9))

    def day(self):
        offset_days = self.choice([0, 0, 0, 0, 1, -1, -2, -5, -6, -30, -31, -366])
        return self.maybe(TODAY + timedelta(offset_days))

    def second(self):
        hour = self.choice([-1, 0, 6, 7, 7, 7, 9, 10, 12, 12, 12, 16, 19, 22, 23, 24])
        return self.maybe(hour * 3600 + self.choice([0, 0, 30, 600, 3599]))

    def moment(self):
        start = datetime(
            2024, 3, self.choice([10, 10, 11, 13, 14, 15]), self.choice([0, 0, 2])
        )
        return start + timedelta(
            minutes=self.randint(-4, 4) * 5, microseconds=self.choice([0, 0, 1])
        )

    def money(self):
        return self.any_of(
            *map(Decimal, ["4.50", "4.50", "2.25", "0.05", "0.00", "-1.99", "310.10"])
        )

    def degrees(self, center):
        return Decimal(center) + Decimal(self.randint(-40, 40)) / 10000

    def stop(self, prefix, pool=STOPS + SPARE_STOPS):
        return {
            f"{prefix}_id": self.maybe(self.id_in(pool)),
            f"{prefix}_vt": self.any_of(1, 1, 1, 2, 3),
        }

    def entries(self, max_items, factory):
        items = [self.maybe(factory()) for _ in range(self.randint(0, max_items))]
        all_null_items = [dict.fromkeys(factory())] if self.random() < 0.15 else []
        return self.maybe(items + items[: self.randint(0, 1)] + all_null_items)

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows

    def tables(self):
        trip_ids = TRIPS + SPARE_TRIPS
        return {
            "code_list": self.codes(),
            "stops": [
                self.platform(stop_id, vehicle_type)
                for stop_id in [*STOPS, *SPARE_STOPS, LONG_ID]
                for vehicle_type in self.choice([[1], [1], [1, 2], [1, 2, 3], [2, 9]])
            ],
            "route": [self.route(route_id) for route_id in ROUTES],
            "vehicle": [
                self.vehicle(vehicle_id) for vehicle_id in VEHICLES + SPARE_VEHICLES
            ],
            "person": [
                self.someone(i, role) for role, ids in PEOPLE.items() for i in ids
            ],
            "trip": [self.trip(trip_id) for trip_id in trip_ids],
            "stop_time": [self.call(n, self.id_in(trip_ids)) for n in range(700)],
            "ticket": [self.ticket(ticket_id) for ticket_id in TICKETS],
            "delay_log": [self.delay(n, self.id_in(trip_ids)) for n in range(260)],
            "capacity_log": [self.count(n, self.id_in(trip_ids)) for n in range(400)],
            "vehicle_log": self.with_copies(
                [self.fix(n, self.id_in(trip_ids[-16:])) for n in range(900)]
            ),
            "request_log": self.with_copies(
                [self.request(n * 3 - 50) for n in range(1500)] + self.rare_requests()
            ),
        }

    def codes(self):
        kinds = [
            "agency",
            "zone",
            "vehicle_type",
            "ticket_type",
            "discount",
            "fare_rule",
            "shift",
        ]
        return [
            {
                "code_id": code_id,
                "kind": kind,
                "code_name": self.maybe(f"{kind} {code_id}"),
                "price": self.money(),
                "percentage": self.any_of(
                    *map(Decimal, ["15", "33.33", "100", "120", "-5"])
                ),
                "valid_from": self.day(),
                "valid_to": self.day(),
                "start_time": self.second(),
                "end_time": self.second(),
            }
            for kind in kinds
            for code_id in (1, 2, 3, 4)
        ]

    def platform(self, stop_id, vehicle_type):
        transfers = self.entries(2, lambda: self.stop("to_stop", STOPS))
        return {
            "stop_id": stop_id,
            "vehicle_type_id": vehicle_type,
            "stop_name": self.choice(
                ["Market", "market", f"At {stop_id}", f"At {stop_id}", TEXTS[-1]]
            ),
            "latitude": self.degrees(60),
            "longitude": self.degrees(10),
            "zone_id": self.code(),
            "transfers": (
                self.choice([None, [], [None]]) if stop_id in SPARE_STOPS else transfers
            ),
        }

    def route(self, route_id):
        return {
            "route_id": route_id,
            "agency_id": self.code() or 1,
            **self.stop("start_stop"),
            **self.stop("end_stop"),
            "route_name": self.choice(["Ring", "Ring", "ring", "Quay"]),
            "vehicle_type_id": self.code(),
            "shape_points": self.entries(
                70,
                lambda: {
                    "shape_id": self.any_of(*SHAPES, f"only {self.random():.1f}"),
                    "shape_pt_sequence": self.maybe(self.randint(0, 20)),
                    "shape_pt_lat": self.maybe(self.degrees(60)),
                    "shape_pt_lon": self.maybe(self.degrees(10)),
                },
            ),
        }

    def vehicle(self, vehicle_id):
        def generate_fuel_log():
            return {
                "fuel_log_id": self.maybe(self.randint(1, 60)),
                "fuel_amount": self.money(),
                "fuel_cost": self.money(),
                "fuel_date": self.day(),
                "mileage": self.any_of(-5, 100, 100, 350, 900, 5100, 5101),
            }

        date_only_fuel_logs = [{"fuel_date": TODAY}]
        return {
            "vehicle_id": vehicle_id,
            "vehicle_type_id": self.code() or 1,
            "registration_number": self.choice(
                ["AB-12", "AB\x0b12", "ab-12", "A", "AB 12"]
            ),
            "model": self.any_of(*TEXTS),
            "capacity": {"V0": 0, "V1": -7, "V2": None}.get(
                vehicle_id, self.choice([30, 60, 70])
            ),
            "status": self.any_of(
                "ACTIVE", "ACTIVE", "ACTIVE", "ACTIVE", "active", "MAINTENANCE"
            ),
            "fuel_logs": {"W0": [None], "W1": date_only_fuel_logs}.get(
                vehicle_id, self.entries(14, generate_fuel_log)
            ),
        }

    def someone(self, person_id, role):
        def with_trip_id(trip_ids, **fields):
            return {"trip_id": self.maybe(self.id_in(trip_ids)), **fields}

        return {
            "person_id": person_id,
            "person_role": role,
            "first_name": self.choice(TEXTS),
            "last_name": self.choice(["Orb", "\U0001f68b" * 50, LONG_ID]),
            "email": self.email(),
            "phone": self.phone(),
            "date_of_birth": self.day(),
            "registration_date": self.day(),
            "passenger_type": self.any_of("REGULAR", "CHILD", "child"),
            "status": self.any_of("ACTIVE", "ON_LEAVE", "GONE"),
            "license_number": self.any_of("LIC-1", "L1", "lic-1", None),
            "passes": self.entries(
                6,
                lambda: {
                    "pass_id": self.maybe(f"A{self.randint(0, 90)}"),
                    "zone_id": self.code(),
                    "pass_type": self.any_of("DAILY", "ANNUAL", "daily"),
                    "start_date": self.day(),
                    "end_date": self.day(),
                    "price": self.money(),
                    "status": self.any_of("ACTIVE", "ACTIVE", "EXPIRED", "ACTIVE "),
                },
            ),
            "discounts": self.entries(
                5,
                lambda: {
                    "passenger_discount_id": self.maybe(self.randint(1, 90)),
                    "discount_id": self.code(),
                    "officer_id": self.maybe(self.person("OFFICER")),
                    "assigned_date": self.day(),
                    "expiry_date": self.day(),
                    "status": self.any_of("ACTIVE", "EXPIRED", "REVOKED", "active"),
                },
            ),
            "complaints": self.entries(
                3,
                lambda: with_trip_id(
                    TRIPS + SPARE_TRIPS[:1] * 9,
                    complaint_id=self.maybe(self.randint(1, 40)),
                    complaint_text=self.any_of(*TEXTS),
                    complaint_date=self.day(),
                    status=self.any_of("OPEN", "SHUT"),
                ),
            ),
            "notifications": self.entries(
                12,
                lambda: with_trip_id(
                    TRIPS[:8] + SPARE_TRIPS,
                    notification_id=self.maybe(self.randint(1, 300)),
                    delay_log_id=self.maybe(self.randint(0, 280)),
                    message=self.any_of(*TEXTS),
                    notification_type=self.any_of("DELAY", "CANCELLATION", "NEWS"),
                    sent_time=self.maybe(self.moment()),
                    status=self.any_of("SENT", "LOST"),
                ),
            ),
            "schedules": self.entries(
                6,
                lambda: with_trip_id(
                    TRIPS[:8] + SPARE_TRIPS,
                    schedule_id=self.maybe(self.randint(1, 9)),
                    shift_id=self.code(),
                    shift_start=self.maybe(self.moment()),
                    shift_end=self.maybe(self.moment()),
                    schedule_date=self.day(),
                ),
            ),
        }

    def email(self):
        valid_emails = ["a.b@example.org", "A+B@EXAMPLE.ORG"] * 5
        return self.any_of(
            *valid_emails,
            "a@example.org\n",
            "é@example.org",
            "",
            "a" * 95 + "@x.example",
        )

    def phone(self):
        return self.any_of(
            *["+999 555-0100", "(999)\t5550100"] * 5, "555", "٥" * 8, "999+5550100"
        )

    def trip(self, trip_id):
        statuses = ["SCHEDULED", "IN_PROGRESS"] * 3
        statuses += ["COMPLETED", "CANCELLED", "DELAYED", "CANCELED"]
        return {
            "trip_id": trip_id,
            "route_id": self.id_in(ROUTES[:2] * 3 + ROUTES),
            "vehicle_id": self.id_in(VEHICLES),
            "driver_id": self.person("DRIVER"),
            "shape_id": self.maybe(self.id_in([*SHAPES[1:], "only 0.5"])),
            "trip_headsign": self.any_of(*TEXTS),
            "start_time": self.second(),
            "end_time": self.second(),
            "direction_id": self.any_of(0, 1),
            "trip_date": self.day(),
            "status": self.any_of(*statuses),
            "vehicle_type_id": self.code(),
        }

    def call(self, index, trip_id):
        arrival = self.second()
        return self.stop("stop") | {
            "stop_time_id": f"X{index}",
            "trip_id": trip_id,
            "stop_id": self.id_in(STOPS[:4] * 3 + STOPS),
            "arrival_time": arrival,
            "departure_time": self.choice([arrival, arrival, self.second()]),
            "stop_sequence": self.maybe(self.randint(-1, 6)),
            "vehicle_type_id": self.code(),
        }

    def ticket(self, ticket_id):
        stop_ids = STOPS[:4] * 5 + STOPS + SPARE_STOPS
        return {
            "ticket_id": ticket_id,
            "passenger_id": self.person("PASSENGER"),
            "trip_id": self.id_in(TRIPS[:4] * 12 + TRIPS[:80]),
            "ticket_type_id": self.code() or 1,
            "fare_rule_id": self.code(),
            "discount_id": self.code(),
            **self.stop("start_stop", stop_ids),
            **self.stop("end_stop", stop_ids),
            "purchase_date": self.day(),
            "price": self.money(),
            "status": self.any_of(
                *["VALID"] * 4, "USED", "CANCELLED", "REFUNDED", "valid"
            ),
            "payments": self.entries(
                2,
                lambda: {
                    "payment_id": self.maybe(f"Y{self.randint(0, 900)}"),
                    "amount": self.money(),
                    "payment_method": self.any_of("CASH", "CARD", "SHELLS"),
                    "payment_date": self.maybe(self.moment()),
                    "payment_status": self.any_of(
                        "COMPLETED", "COMPLETED", "FAILED", "completed"
                    ),
                },
            ),
        }

    def delay(self, delay_id, trip_id):
        return self.stop("stop") | {
            "delay_id": delay_id,
            "trip_id": trip_id,
            "delay_minutes": self.any_of(-3, 0, 5, 9, 10, 10, 11, 15, 31),
            "delay_reason": self.any_of(*TEXTS),
            "reported_time": self.maybe(self.moment()),
        }

    def count(self, capacity_log_id, trip_id):
        return self.stop("stop", STOPS[:4] * 5 + STOPS + SPARE_STOPS) | {
            "capacity_log_id": capacity_log_id,
            "trip_id": trip_id,
            "vehicle_id": self.id_in(VEHICLES),
            "passenger_count": self.any_of(-2, 0, 18, 27, 40, 45, 51, 54, 80),
            "recorded_time": self.maybe(self.moment()),
        }

    def fix(self, vehicle_log_id, trip_id):
        nearby_coords = (self.degrees(60), self.degrees(10))
        latitude, longitude = self.choice(
            [nearby_coords] * 8 + [(0, 0), (0, 10), (61, nearby_coords[1])]
        )
        return {
            "vehicle_log_id": vehicle_log_id,
            "vehicle_id": self.id_in(VEHICLES[3:5] * 9 + VEHICLES[1:] + ["W2"]),
            "trip_id": trip_id,
            "latitude": latitude,
            "longitude": longitude,
            "speed_kmh": self.money(),
            "recorded_at": self.moment(),
            "occupancy_status": self.any_of("FULL", "EMPTY", "full"),
            "congestion_level": self.any_of(
                "CONGESTION", "SEVERE_CONGESTION", "STOP_AND_GO", ""
            ),
            **self.stop("current_stop", STOPS[:4] * 3 + STOPS + SPARE_STOPS),
            **self.stop("next_stop"),
        }

    def request(self, request_id):
        weights = {
            "add_trip": 4,
            "buy_ticket": 12,
            "report_delay": 3,
            "assign_discount": 4,
            "complete_trip": 6,
            "refund_ticket": 9,
            "schedule_driver": 4,
            "cancel_trip": 2,
            "delete_trip": 2,
            "delete_vehicle": 2,
            "delete_stop": 4,
            "rename_stop": 3,
            "find_departures": 1,
            "check_pass": 1,
            "quote_price": 3,
            "import_passenger": 6,
            "import_pass": 7,
            "import_fuel": 5,
        }
        request_type = self.choices(list(weights), list(weights.values()))[0]
        new_ids = [f"N{n}" for n in range(20)] + [LONG_ID]
        trip_ids_by_type = {
            "add_trip": new_ids + TRIPS[:3],
            "delete_trip": SPARE_TRIPS + TRIPS[-12:],
        }
        return self.stop("stop") | {
            "request_id": request_id,
            "request_type": request_type,
            "trip_id": self.maybe(
                self.choice(
                    trip_ids_by_type.get(request_type, TRIPS[:50] + new_ids[:9])
                ),
                0.04,
            ),
            "route_id": self.maybe(self.id_in(ROUTES)),
            "vehicle_id": self.maybe(self.id_in(VEHICLES + SPARE_VEHICLES)),
            "driver_id": self.maybe(self.person("DRIVER")),
            "officer_id": self.maybe(self.person("OFFICER")),
            "passenger_id": self.maybe(self.person("PASSENGER")),
            "ticket_id": self.maybe(
                self.id_in(TICKETS[:40] + [f"B{n}" for n in range(90)], LONG_ID)
            ),
            "new_stop_id": self.any_of(*new_ids[-9:], "S1"),
            "ticket_type_id": self.code(),
            "fare_rule_id": self.code(),
            "discount_id": self.code(),
            "shift_id": self.code(),
            "trip_date": self.day(),
            "schedule_date": self.day(),
            "expiry_date": self.day(),
            "start_time": self.second(),
            "end_time": self.second(),
            "delay_minutes": self.any_of(-1, 0, 7, 25, 40),
            "shift_start": self.maybe(self.moment()),
            "shift_end": self.maybe(self.moment()),
            "headsign": self.any_of(*TEXTS),
            "reason": self.any_of(*TEXTS),
            "payload": self.payload(request_type),
        }

    def rare_requests(self):
        requests = [
            {"request_type": "delete_vehicle", "vehicle_id": v}
            for v in [*SPARE_VEHICLES, "?"]
        ]
        requests.append({"request_type": "delete_trip", "trip_id": "?"})
        return [row | {"request_id": 10**12 + n} for n, row in enumerate(requests)]

    def payload(self, request_type):
        def generate_date_string():
            valid_dates = ["2024-03-14", "2024-03-15", "2024-02-29", "0987-06-05"] * 8
            invalid_dates = [
                "2023-02-29",
                "2024-3-1",
                "2024-03-01 ",
                "0000-01-01",
                "2024-03-01T00:00",
                "",
            ]
            return self.choice(
                [*valid_dates, "2024-03-16", "2024-03-16", *invalid_dates]
            )

        def generate_numeric_string():
            valid_numbers = [
                "12",
                "419.995",
                "007.004999",
                "1." + "9" * 60,
                "0" * 50 + "3",
            ] * 6
            edge_cases = [
                "0",
                "0.004",
                "0.005",
                "-0.004",
                "-3",
                "999999.994",
                "999999.995",
                "9" * 45,
            ]
            return self.choice(
                [*valid_numbers, *edge_cases, "1e3", " 5", "5.", "+5", "5\n", "٥"]
            )

        record = {
            "passenger_id": self.person("PASSENGER"),
            "first_name": self.choice(TEXTS),
            "last_name": self.choice(["Orb", "\U0001f68b" * 50]),
            "email": self.email(),
            "phone": self.phone(),
            "passenger_type": self.id_in(["REGULAR", "CHILD"]),
            "pass_id": self.id_in([f"A{n}" for n in range(85, 110)], LONG_ID),
            "pass_type": self.id_in(["DAILY", "SENIOR"]),
            "status": self.id_in(["ACTIVE", "ACTIVE", "SUSPENDED"]),
            "vehicle_id": self.id_in(VEHICLES),
            "Status": "not a known key",
        }
        if request_type == "import_passenger":
            record["passenger_id"] = self.choice(
                [f"Q{n}" for n in range(20)] + ["P1", "D1", LONG_ID]
            )
        for key in (
            "date_of_birth",
            "registration_date",
            "start_date",
            "end_date",
            "fuel_date",
        ):
            record[key] = generate_date_string()
        for key in ("price", "fuel_amount", "fuel_cost", "mileage"):
            record[key] = generate_numeric_string()
        sampled_fields = {
            key: self.maybe(value, 0.05)
            for key, value in record.items()
            if self.random() > 0.1
        }
        text = json.dumps(sampled_fields, ensure_ascii=self.random() < 0.5)
        invalid_payloads = [None, "", "null", "42", text[:-9], f"[{text}]"]
        invalid_payloads += [text + "x", text + text, "{'a': 'b'}"]
        return self.choice(
            [text] * 60 + [f" \n{text}\n", "{}", f"{text},{text}", *invalid_payloads]
        )
