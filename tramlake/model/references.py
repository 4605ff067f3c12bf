"""Foreign key definitions and their ON DELETE actions.

Key updates always cascade to the referencing rows.
"""

from dataclasses import dataclass, replace

from tramlake.model.schema import LISTS, get_table_key

RESTRICT = "restrict"
CASCADE = "cascade"
SET_NULL = "set null"

CODE_KINDS = (
    "agency",
    "zone",
    "vehicle_type",
    "ticket_type",
    "discount",
    "fare_rule",
    "shift",
)
ROLES = ("passenger", "driver", "conductor", "officer")


@dataclass(frozen=True)
class Entity:
    """A keyed entity: the rows of a table or child list that match the `where` predicate."""

    table: str
    key: tuple[str, ...]
    where: str = "true"


@dataclass(frozen=True)
class Reference:
    """A foreign key from a table or child list to `target`. Not enforced if any column is null."""

    table: str
    columns: tuple[str, ...]
    target: str
    on_delete: str

    @property
    def names_owner(self) -> bool:
        """Whether this is a child list's foreign key to its parent row."""
        return self.table in LISTS and self.columns == get_table_key(self.table)


ENTITIES = {
    **{
        kind: Entity("code_list", ("code_id",), f"kind = '{kind}'")
        for kind in CODE_KINDS
    },
    **{
        role: Entity("person", ("person_id",), f"person_role = '{role.upper()}'")
        for role in ROLES
    },
    "person": Entity("person", ("person_id",)),
    "stop": Entity("stops", ("stop_id", "vehicle_type_id")),
    "transfer": Entity("transfers", LISTS["transfers"].key),
    "route": Entity("route", ("route_id",)),
    "shape": Entity("shape_points", ("shape_id",)),
    "vehicle": Entity("vehicle", ("vehicle_id",)),
    "refuelling": Entity("fuel_logs", ("fuel_log_id",)),
    "pass": Entity("passes", ("pass_id",)),
    "grant": Entity("discounts", ("passenger_discount_id",)),
    "complaint": Entity("complaints", ("complaint_id",)),
    "notification": Entity("notifications", ("notification_id",)),
    "roster_entry": Entity("schedules", ("schedule_id",)),
    "trip": Entity("trip", ("trip_id",)),
    "call": Entity("stop_time", ("stop_time_id",)),
    "ticket": Entity("ticket", ("ticket_id",)),
    "payment": Entity("payments", ("payment_id",)),
    "delay": Entity("delay_log", ("delay_id",)),
    "passenger_count": Entity("capacity_log", ("capacity_log_id",)),
    "position": Entity("vehicle_log", ("vehicle_log_id",)),
}

# Foreign keys used as join keys by views and reports. The routine audit checks these.
MAIN_REFERENCES = (
    Reference("transfers", ("to_stop_id", "to_stop_vt"), "stop", RESTRICT),
    Reference("route", ("agency_id",), "agency", RESTRICT),
    Reference("route", ("start_stop_id", "start_stop_vt"), "stop", SET_NULL),
    Reference("route", ("end_stop_id", "end_stop_vt"), "stop", SET_NULL),
    Reference("discounts", ("officer_id",), "officer", SET_NULL),
    Reference("complaints", ("trip_id",), "trip", RESTRICT),
    Reference("notifications", ("trip_id",), "trip", SET_NULL),
    Reference("schedules", ("trip_id",), "trip", CASCADE),
    Reference("trip", ("route_id",), "route", RESTRICT),
    Reference("trip", ("vehicle_id",), "vehicle", RESTRICT),
    Reference("trip", ("driver_id",), "driver", RESTRICT),
    Reference("trip", ("shape_id",), "shape", SET_NULL),
    Reference("trip", ("vehicle_type_id",), "vehicle_type", SET_NULL),
    Reference("stop_time", ("trip_id",), "trip", CASCADE),
    Reference("stop_time", ("stop_id", "stop_vt"), "stop", RESTRICT),
    Reference("ticket", ("passenger_id",), "passenger", RESTRICT),
    Reference("ticket", ("trip_id",), "trip", RESTRICT),
    Reference("ticket", ("ticket_type_id",), "ticket_type", RESTRICT),
    Reference("ticket", ("fare_rule_id",), "fare_rule", SET_NULL),
    Reference("ticket", ("discount_id",), "discount", SET_NULL),
    Reference("ticket", ("start_stop_id", "start_stop_vt"), "stop", SET_NULL),
    Reference("ticket", ("end_stop_id", "end_stop_vt"), "stop", SET_NULL),
    Reference("delay_log", ("trip_id",), "trip", CASCADE),
    Reference("delay_log", ("stop_id", "stop_vt"), "stop", SET_NULL),
    Reference("capacity_log", ("trip_id",), "trip", CASCADE),
    Reference("capacity_log", ("vehicle_id",), "vehicle", RESTRICT),
    Reference("capacity_log", ("stop_id", "stop_vt"), "stop", SET_NULL),
    Reference("vehicle_log", ("vehicle_id",), "vehicle", RESTRICT),
    Reference("vehicle_log", ("trip_id",), "trip", CASCADE),
    Reference("vehicle_log", ("current_stop_id", "current_stop_vt"), "stop", SET_NULL),
    Reference("vehicle_log", ("next_stop_id", "next_stop_vt"), "stop", SET_NULL),
)

OTHER_REFERENCES = (
    Reference("stops", ("zone_id",), "zone", SET_NULL),
    Reference("stops", ("vehicle_type_id",), "vehicle_type", RESTRICT),
    Reference("route", ("vehicle_type_id",), "vehicle_type", SET_NULL),
    Reference("vehicle", ("vehicle_type_id",), "vehicle_type", RESTRICT),
    Reference("passes", ("zone_id",), "zone", SET_NULL),
    Reference("discounts", ("discount_id",), "discount", RESTRICT),
    Reference("notifications", ("delay_log_id",), "delay", SET_NULL),
    Reference("schedules", ("shift_id",), "shift", RESTRICT),
    Reference("stop_time", ("vehicle_type_id",), "vehicle_type", SET_NULL),
)

# Foreign keys from each child list to its parent. A shape is kept when its route is deleted.
OWNER_REFERENCES = (
    Reference("transfers", ("stop_id", "vehicle_type_id"), "stop", RESTRICT),
    Reference("shape_points", ("route_id",), "route", SET_NULL),
    Reference("fuel_logs", ("vehicle_id",), "vehicle", RESTRICT),
    Reference("payments", ("ticket_id",), "ticket", RESTRICT),
    *[
        Reference(name, ("person_id",), role, RESTRICT)
        for name, child in LISTS.items()
        if child.owner == "person"
        for role in ROLES
    ],
)

REFERENCES = MAIN_REFERENCES + OTHER_REFERENCES + OWNER_REFERENCES


def references_to(entity: str) -> list[Reference]:
    """Return all foreign keys to an entity. For "person", include those to every role."""
    targets = ROLES if entity == "person" else (entity,)
    return list(
        dict.fromkeys(
            replace(r, target=entity) for r in REFERENCES if r.target in targets
        )
    )
