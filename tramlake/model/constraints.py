"""Column constraints and default values.

Parquet does not enforce constraints, so audits, imports and bulk changes all use these mappings.
Each is keyed by table or nested list, then by column. Nulls pass every check except `REQUIRED`.
"""

from enum import Enum

from tramlake.model.references import CODE_KINDS

# Maximum string lengths, in characters.
MAX_LENGTHS = {
    "stops": {"stop_id": 50, "stop_name": 100},
    "route": {"route_id": 50, "route_name": 100},
    "vehicle": {
        "vehicle_id": 50,
        "registration_number": 30,
        "model": 100,
        "manufacturer": 100,
    },
    "person": {
        "person_id": 50,
        "first_name": 50,
        "last_name": 50,
        "email": 100,
        "phone": 30,
        "license_number": 50,
    },
    "trip": {"trip_id": 50, "trip_headsign": 100},
    "stop_time": {"stop_time_id": 50},
    "ticket": {"ticket_id": 50},
}
MAX_ID_LENGTH = 50

# NOT NULL constraints that an extract may violate. Each applies always, or if other columns match.
UNCONDITIONAL: dict[str, str] = {}
REQUIRED = {
    "person": {"license_number": {"person_role": "DRIVER"}},
    "passes": {"pass_id": UNCONDITIONAL},
    "complaints": {"trip_id": UNCONDITIONAL},
    "schedules": {"trip_id": UNCONDITIONAL, "shift_id": UNCONDITIONAL},
    "payments": {"payment_id": UNCONDITIONAL, "amount": UNCONDITIONAL},
}

# Regular expressions that must match the entire value.
PATTERNS = {
    "person": {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
        "phone": r"\+?[0-9\s()-]{7,20}",
        "license_number": r"[A-Z0-9-]{3,30}",
    },
    "vehicle": {"registration_number": r"[A-Z0-9\s-]{2,20}"},
}

# Allowed values for status and type columns.
ALLOWED_VALUES = {
    "vehicle": {"status": ("ACTIVE", "INACTIVE", "MAINTENANCE", "DECOMMISSIONED")},
    "person": {
        "status": ("ACTIVE", "INACTIVE", "ON_LEAVE", "TERMINATED"),
        "passenger_type": ("REGULAR", "STUDENT", "SENIOR", "DISABLED", "CHILD"),
    },
    "passes": {
        "status": ("ACTIVE", "EXPIRED", "SUSPENDED", "CANCELLED"),
        "pass_type": ("DAILY", "WEEKLY", "MONTHLY", "ANNUAL", "STUDENT", "SENIOR"),
    },
    "discounts": {"status": ("ACTIVE", "EXPIRED", "REVOKED", "PENDING")},
    "complaints": {"status": ("OPEN", "IN_PROGRESS", "RESOLVED", "CLOSED", "REJECTED")},
    "notifications": {
        "status": ("PENDING", "SENT", "FAILED", "READ"),
        "notification_type": (
            "GENERAL",
            "DELAY",
            "CANCELLATION",
            "PROMO",
            "REMINDER",
            "ALERT",
        ),
    },
    "trip": {
        "status": ("SCHEDULED", "IN_PROGRESS", "COMPLETED", "CANCELLED", "DELAYED")
    },
    "ticket": {"status": ("VALID", "USED", "EXPIRED", "CANCELLED", "REFUNDED")},
    "payments": {
        "payment_method": (
            "CASH",
            "CARD",
            "CONTACTLESS",
            "MOBILE",
            "ONLINE",
            "VOUCHER",
        ),
        "payment_status": ("PENDING", "COMPLETED", "FAILED", "REFUNDED", "CANCELLED"),
    },
    "vehicle_log": {
        "occupancy_status": (
            "EMPTY",
            "MANY_SEATS_AVAILABLE",
            "FEW_SEATS_AVAILABLE",
            "STANDING_ROOM_ONLY",
            "CRUSHED_STANDING_ONLY",
            "FULL",
            "NOT_ACCEPTING_PASSENGERS",
        ),
        "congestion_level": (
            "RUNNING_SMOOTHLY",
            "STOP_AND_GO",
            "CONGESTION",
            "SEVERE_CONGESTION",
        ),
    },
}

# Valid numeric ranges, as SQL predicates with the column name omitted.
RANGES = {
    "code_list": {"price": ">= 0", "percentage": "BETWEEN 0 AND 100"},
    "vehicle": {"capacity": "> 0"},
    "fuel_logs": {"fuel_amount": "> 0", "fuel_cost": "> 0", "mileage": ">= 0"},
    "passes": {"price": ">= 0"},
    "stop_time": {"stop_sequence": ">= 0"},
    "ticket": {"price": ">= 0"},
    "payments": {"amount": "> 0"},
    "delay_log": {"delay_minutes": ">= 0"},
    "capacity_log": {"passenger_count": ">= 0"},
}

# Maps each period's start column to its end column. The start must not be after the end.
PERIODS = {
    "code_list": {"valid_from": "valid_to"},
    "passes": {"start_date": "end_date"},
    "discounts": {"assigned_date": "expiry_date"},
    "schedules": {"shift_start": "shift_end"},
}

# Dates that must not be in the future.
PAST_DATES = {"person": ("date_of_birth", "registration_date")}


class AsOfDefault(Enum):
    """A default value derived from a job's `as_of`."""

    TODAY = "today"
    NOW = "now"


# Tables that hold several record kinds, with the SQL predicate that identifies each kind.
RECORD_KINDS = {
    "code_list": {kind: f"kind = '{kind}'" for kind in CODE_KINDS},
    "person": {
        "passenger": "person_role = 'PASSENGER'",
        "staff": "person_role != 'PASSENGER'",
    },
}

# Default values for columns omitted on insert, keyed by table, nested list or record kind.
DEFAULTS = {
    "agency": {"code_name": "Unknown Agency"},
    "zone": {"code_name": "Unnamed Zone"},
    "vehicle_type": {"code_name": "Unknown Type"},
    "ticket_type": {"code_name": "Standard Ticket"},
    "discount": {
        "code_name": "General Discount",
        "percentage": 0,
        "valid_from": AsOfDefault.TODAY,
    },
    "fare_rule": {"price": 0, "valid_from": AsOfDefault.TODAY},
    "shift": {"code_name": "Regular Shift"},
    "stops": {"stop_name": "Unnamed Stop"},
    "route": {"route_name": "Unnamed Route"},
    "vehicle": {
        "model": "Unknown Model",
        "manufacturer": "Unknown Manufacturer",
        "status": "ACTIVE",
    },
    "fuel_logs": {"fuel_date": AsOfDefault.TODAY},
    "staff": {
        "first_name": "Unknown",
        "last_name": "Unknown",
        "registration_date": AsOfDefault.TODAY,
        "status": "ACTIVE",
    },
    "passenger": {
        "first_name": "Unknown",
        "last_name": "Unknown",
        "registration_date": AsOfDefault.TODAY,
        "passenger_type": "REGULAR",
    },
    "passes": {
        "pass_type": "MONTHLY",
        "start_date": AsOfDefault.TODAY,
        "status": "ACTIVE",
    },
    "discounts": {"assigned_date": AsOfDefault.TODAY, "status": "ACTIVE"},
    "complaints": {"complaint_date": AsOfDefault.TODAY, "status": "OPEN"},
    "notifications": {
        "notification_type": "GENERAL",
        "sent_time": AsOfDefault.NOW,
        "status": "PENDING",
    },
    "schedules": {"schedule_date": AsOfDefault.TODAY},
    "trip": {"trip_date": AsOfDefault.TODAY, "status": "SCHEDULED"},
    "ticket": {"purchase_date": AsOfDefault.TODAY, "status": "VALID"},
    "payments": {
        "payment_method": "CASH",
        "payment_date": AsOfDefault.NOW,
        "payment_status": "PENDING",
    },
    "delay_log": {"reported_time": AsOfDefault.NOW},
    "capacity_log": {"recorded_time": AsOfDefault.NOW},
    "vehicle_log": {"recorded_at": AsOfDefault.NOW},
}
