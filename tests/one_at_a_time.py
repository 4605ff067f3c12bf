"""Reference implementation for the bulk changes: apply requests sequentially to plain dicts."""

import json
import re
from copy import deepcopy
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from tests.extracts import read_rows

NOW = datetime(2024, 3, 15, 12)
TODAY = NOW.date()


def read_requests(data_dir, *request_types):
    """Return requests of the given types, deduplicated and ordered by request ID."""
    by_id = {row["request_id"]: row for row in read_rows(data_dir, "request_log")}
    return [
        by_id[key]
        for key in sorted(by_id)
        if by_id[key]["request_type"] in request_types
    ]


def entries(parent_rows, array_column, *key_columns):
    """Explode an array column into rows that include the parent key, skipping null elements."""
    return [
        {column: parent[column] for column in key_columns} | entry
        for parent in parent_rows
        for entry in parent[array_column] or []
        if entry is not None
    ]


def select_columns(row, *columns):
    return {column: row[column] for column in columns}


def next_id(rows, column):
    return max((row[column] for row in rows if row[column] is not None), default=0) + 1


def is_invalid_id(value):
    return value is None or len(value) > 50


class Dispatcher:
    """Apply requests to in-memory tables. Each type's handler returns a rejection code or None."""

    def __init__(self, data_dir):
        people = read_rows(data_dir, "person")
        self.roles = {person["person_id"]: person["person_role"] for person in people}
        self.codes = {
            (code["kind"], code["code_id"]) for code in read_rows(data_dir, "code_list")
        }
        self.stops = {
            (s["stop_id"], s["vehicle_type_id"]) for s in read_rows(data_dir, "stops")
        }
        self.routes = {route["route_id"] for route in read_rows(data_dir, "route")}
        self.vehicles = {
            v["vehicle_id"]: v["status"] for v in read_rows(data_dir, "vehicle")
        }
        self.trips = {trip["trip_id"]: trip for trip in read_rows(data_dir, "trip")}
        self.tickets = {
            ticket["ticket_id"]: ticket for ticket in read_rows(data_dir, "ticket")
        }
        self.delays = read_rows(data_dir, "delay_log")
        self.discounts = entries(people, "discounts", "person_id")
        self.schedules = entries(people, "schedules", "person_id")
        self.notifications = [
            entry | {"request_id": None}
            for entry in entries(people, "notifications", "person_id")
        ]
        self.refunds = []

    def apply(self, requests):
        return {
            r["request_id"]: getattr(self, r["request_type"])(r) or "ACCEPTED"
            for r in requests
        }

    def tables(self):
        return {
            "trip": list(self.trips.values()),
            "ticket": list(self.tickets.values()),
            "delay_log": self.delays,
            "discounts": self.discounts,
            "schedules": self.schedules,
            "notifications": self.notifications,
            "refunds": self.refunds,
        }

    def add_trip(self, request):
        if request["trip_id"] in self.trips:
            return "ID_TAKEN"
        if request["route_id"] not in self.routes:
            return "UNKNOWN_ROUTE"
        if request["vehicle_id"] not in self.vehicles:
            return "UNKNOWN_VEHICLE"
        if self.roles.get(request["driver_id"]) != "DRIVER":
            return "UNKNOWN_DRIVER"
        if self.vehicles[request["vehicle_id"]] not in (None, "ACTIVE"):
            return "VEHICLE_NOT_ACTIVE"
        if is_invalid_id(request["trip_id"]) or len(request["headsign"] or "") > 100:
            return "BAD_VALUE"
        self._insert(
            self.trips,
            "trip_id",
            request,
            trip_headsign=request["headsign"],
            status="SCHEDULED",
        )

    def buy_ticket(self, request):
        if request["ticket_id"] in self.tickets:
            return "ID_TAKEN"
        if self.roles.get(request["passenger_id"]) != "PASSENGER":
            return "UNKNOWN_PASSENGER"
        if request["trip_id"] not in self.trips:
            return "UNKNOWN_TRIP"
        if is_invalid_id(request["ticket_id"]):
            return "BAD_VALUE"
        for kind in ("ticket_type", "fare_rule", "discount"):
            code = request[f"{kind}_id"]
            if (kind, code) not in self.codes and (
                code is not None or kind == "ticket_type"
            ):
                return f"UNKNOWN_{kind.upper()}"
        self._insert(
            self.tickets, "ticket_id", request, purchase_date=TODAY, status="VALID"
        )

    def report_delay(self, request):
        minutes = request["delay_minutes"]
        reason = request["reason"]
        if request["trip_id"] not in self.trips:
            return "UNKNOWN_TRIP"
        if request["stop_id"] not in {stop_id for stop_id, _ in self.stops}:
            return "UNKNOWN_STOP"
        if (minutes or 0) < 0:
            return "NEGATIVE_MINUTES"
        if (
            request["stop_vt"] is not None
            and (
                request["stop_id"],
                request["stop_vt"],
            )
            not in self.stops
        ):
            return "UNKNOWN_STOP_KEY"
        delay_id = next_id(self.delays, "delay_id")
        self.delays.append(
            select_columns(request, "trip_id", "stop_id", "stop_vt", "delay_minutes")
            | {"delay_id": delay_id, "delay_reason": reason, "reported_time": NOW}
        )
        self.trips[request["trip_id"]]["status"] = "DELAYED"
        for prefix in (
            f"The trip is {minutes} min. late.",
            f"Your trip is delayed by {minutes} min.",
        ):
            message = (
                None if None in (minutes, reason) else f"{prefix} Reason: {reason}"
            )
            self._notify(request, "DELAY", message, delay_id)

    def assign_discount(self, request):
        discount = {
            "person_id": request["passenger_id"],
            "discount_id": request["discount_id"],
            "status": "ACTIVE",
        }
        if self.roles.get(request["passenger_id"]) != "PASSENGER":
            return "UNKNOWN_PASSENGER"
        if ("discount", request["discount_id"]) not in self.codes:
            return "UNKNOWN_DISCOUNT"
        if self.roles.get(request["officer_id"]) != "OFFICER":
            return "UNKNOWN_OFFICER"
        if any(
            select_columns(existing, *discount) == discount
            for existing in self.discounts
        ):
            return "ALREADY_ACTIVE"
        if (request["expiry_date"] or TODAY) < TODAY:
            return "BAD_EXPIRY"
        discount["passenger_discount_id"] = next_id(
            self.discounts, "passenger_discount_id"
        )
        self.discounts.append(
            discount
            | select_columns(request, "officer_id", "expiry_date")
            | {"assigned_date": TODAY}
        )

    def complete_trip(self, request):
        trip = self.trips.get(request["trip_id"])
        if trip is None:
            return "UNKNOWN_TRIP"
        if trip["status"] != "IN_PROGRESS":
            return "NOT_IN_PROGRESS"
        trip.update(status="COMPLETED", end_time=43200)
        for ticket in self._valid_tickets(request):
            ticket["status"] = "USED"

    def refund_ticket(self, request):
        ticket = self.tickets.get(request["ticket_id"])
        if ticket is None or ticket["status"] != "VALID":
            return "NOT_VALID"
        ticket["status"] = "REFUNDED"
        for payment in filter(None, ticket["payments"] or []):
            payment["payment_status"] = "REFUNDED"
        refund = select_columns(request, "request_id") | select_columns(
            ticket, "ticket_id", "passenger_id"
        )
        self.refunds.append(refund | {"amount": ticket["price"]})

    def schedule_driver(self, request):
        schedule = {
            "person_id": request["driver_id"],
            "schedule_date": request["schedule_date"],
        }
        start = request["shift_start"]
        end = request["shift_end"]
        if self.roles.get(request["driver_id"]) != "DRIVER":
            return "UNKNOWN_DRIVER"
        if request["trip_id"] not in self.trips:
            return "UNKNOWN_TRIP"
        if ("shift", request["shift_id"]) not in self.codes:
            return "UNKNOWN_SHIFT"
        if schedule["schedule_date"] and any(
            select_columns(existing, *schedule) == schedule
            for existing in self.schedules
        ):
            return "ALREADY_SCHEDULED"
        if start and end and start > end:
            return "BAD_PERIOD"
        schedule["schedule_id"] = next_id(self.schedules, "schedule_id")
        self.schedules.append(
            schedule
            | select_columns(request, "trip_id", "shift_id", "shift_start", "shift_end")
        )

    def cancel_trip(self, request):
        if request["trip_id"] in self.trips:
            self.trips[request["trip_id"]]["status"] = "CANCELLED"
            reason = request["reason"]
            message = (
                None
                if reason is None
                else f"Your trip has been cancelled. Reason: {reason}"
            )
            self._notify(request, "CANCELLATION", message)

    @staticmethod
    def _insert(table, key_column, request, **overrides):
        columns = next(iter(table.values()))
        table[request[key_column]] = deepcopy(
            {column: request.get(column) for column in columns} | overrides
        )

    def _valid_tickets(self, request):
        match_key = (request["trip_id"], "VALID")
        return [
            t for t in self.tickets.values() if (t["trip_id"], t["status"]) == match_key
        ]

    def _notify(self, request, notification_type, message, delay_id=None):
        first_id = next_id(self.notifications, "notification_id")
        passenger_ids = sorted(
            {ticket["passenger_id"] for ticket in self._valid_tickets(request)}
        )
        self.notifications += [
            select_columns(request, "request_id", "trip_id")
            | {
                "person_id": passenger_id,
                "notification_id": notification_id,
                "delay_log_id": delay_id,
                "message": message,
                "notification_type": notification_type,
                "sent_time": NOW,
                "status": "PENDING",
            }
            for notification_id, passenger_id in enumerate(passenger_ids, first_id)
        ]


class ImportRejectedError(Exception):
    """Raised when an imported record is rejected. The message is the outcome code."""


def require(condition, outcome):
    if not condition:
        raise ImportRejectedError(outcome)


def is_null_or_match(pattern, text):
    return text is None or re.fullmatch(pattern, text, re.ASCII)


def to_date(text, outcome):
    require(is_null_or_match(r"\d{4}-\d\d-\d\d", text), outcome)
    try:
        return text and date.fromisoformat(text)
    except ValueError:
        raise ImportRejectedError(outcome) from None


def to_cents(text, max_integer_digits, sign="-?"):
    if text is None:
        return None
    require(is_null_or_match(sign + r"\d+(\.\d+)?", text), "BAD_VALUE")
    with localcontext(prec=200):
        value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    require(abs(value) < 10**max_integer_digits, "BAD_VALUE")
    return value


def run_import(data_dir, request_type, defaults, process_record):
    """Import each payload and return the outcome rows. `process_record` may mutate the record."""
    rows = []
    for request in read_requests(data_dir, request_type):
        row = {"request_id": request["request_id"], **dict.fromkeys(defaults)}
        try:
            try:
                payload = json.loads(request["payload"])
            except (TypeError, ValueError):
                payload = None
            require(isinstance(payload, dict), "BAD_JSON")
            record = select_columns(defaults | payload, *defaults)
            process_record(record)
            rows.append(row | record | {"outcome": "ACCEPTED"})
        except ImportRejectedError as exc:
            rows.append(row | {"outcome": str(exc)})
    return rows


def import_passengers(data_dir):
    existing_ids = {person["person_id"] for person in read_rows(data_dir, "person")}

    def process_record(record):
        required_values = select_columns(
            record, "passenger_id", "first_name", "last_name"
        ).values()
        require(None not in required_values, "MISSING")
        require(
            max(map(len, required_values)) <= 50 and len(record["email"] or "") <= 100,
            "TOO_LONG",
        )
        for column in ("date_of_birth", "registration_date"):
            record[column] = to_date(record[column], "BAD_DATE")
            require((record[column] or TODAY) <= TODAY, "BAD_DATE")
        require(
            is_null_or_match(r"[\w.%+-]+@[A-Za-z\d.-]+\.[A-Za-z]{2,}", record["email"]),
            "BAD_EMAIL",
        )
        require(is_null_or_match(r"\+?[\d\s()-]{7,20}", record["phone"]), "BAD_PHONE")
        require(
            is_null_or_match(
                "REGULAR|STUDENT|SENIOR|DISABLED|CHILD", record["passenger_type"]
            ),
            "BAD_TYPE",
        )
        require(record["passenger_id"] not in existing_ids, "ID_TAKEN")
        existing_ids.add(record["passenger_id"])

    defaults = dict.fromkeys(["passenger_id", "email", "phone", "date_of_birth"]) | {
        "first_name": "Unknown",
        "last_name": "Unknown",
        "registration_date": str(TODAY),
        "passenger_type": "REGULAR",
    }
    return run_import(data_dir, "import_passenger", defaults, process_record)


def import_fuel_logs(data_dir):
    vehicles = read_rows(data_dir, "vehicle")
    fuel_logs = entries(vehicles, "fuel_logs")

    def process_record(record):
        record["fuel_date"] = to_date(record["fuel_date"], "BAD_VALUE")
        for column, max_integer_digits in {
            "fuel_amount": 6,
            "fuel_cost": 8,
            "mileage": 8,
        }.items():
            record[column] = to_cents(record[column], max_integer_digits)
        for column in ("fuel_amount", "fuel_cost"):
            require(record[column] is None or record[column] > 0, "OUT_OF_RANGE")
        require((record["mileage"] or 0) >= 0, "OUT_OF_RANGE")
        require(
            record["vehicle_id"] in {v["vehicle_id"] for v in vehicles},
            "UNKNOWN_VEHICLE",
        )
        record["fuel_log_id"] = next_id(fuel_logs, "fuel_log_id")
        fuel_logs.append(record)

    defaults = dict.fromkeys(
        ["fuel_log_id", "vehicle_id", "fuel_amount", "fuel_cost", "mileage"]
    )
    return run_import(
        data_dir, "import_fuel", defaults | {"fuel_date": str(TODAY)}, process_record
    )


def import_passes(data_dir):
    people = read_rows(data_dir, "person")
    passenger_ids = {
        person["person_id"] for person in people if person["person_role"] == "PASSENGER"
    }
    existing_ids = {entry["pass_id"] for entry in entries(people, "passes")}

    def process_record(record):
        start, end = (
            to_date(record[column], "BAD_VALUE")
            for column in ("start_date", "end_date")
        )
        record.update(
            start_date=start, end_date=end, price=to_cents(record["price"], 6, sign="")
        )
        if record["status"] == "ACTIVE" and (end or TODAY) < TODAY:
            record["status"] = "EXPIRED"
        require(
            not is_invalid_id(record["pass_id"])
            and not (start and end and start > end),
            "BAD_VALUE",
        )
        require(
            is_null_or_match(
                "DAILY|WEEKLY|MONTHLY|ANNUAL|STUDENT|SENIOR", record["pass_type"]
            ),
            "BAD_VALUE",
        )
        require(
            is_null_or_match("ACTIVE|EXPIRED|SUSPENDED|CANCELLED", record["status"]),
            "BAD_VALUE",
        )
        require(record["passenger_id"] in passenger_ids, "UNKNOWN_PASSENGER")
        require(record["pass_id"] not in existing_ids, "ID_TAKEN")
        existing_ids.add(record["pass_id"])

    defaults = dict.fromkeys(["pass_id", "passenger_id", "end_date", "price"])
    defaults |= {"pass_type": "MONTHLY", "start_date": str(TODAY), "status": "ACTIVE"}
    return run_import(data_dir, "import_pass", defaults, process_record)
