"""A normalised database export loads into the same tables as its extract."""

import pytest

from tests.extracts import connect_duckdb
from tramlake import Store
from tramlake.definitions import load_sql_definition
from tramlake.model.schema import LISTS
from tramlake.sources.jobs import load_tables
from tramlake.sources.tables import SchemaMismatchError

ZONE_ID_SQL = "if(zone_id = 1, '1', 'Z' || zone_id) AS zone_id"


def seconds_to_time_sql(*columns):
    return ", ".join(
        f"TIME '00:00' + to_seconds({column}) AS {column}" for column in columns
    )


def codes(kind, columns):
    return (
        f"SELECT code_id AS {kind}_id, {columns} FROM code_list WHERE kind = '{kind}'"
    )


def staff_sql(role, columns=""):
    return f"""SELECT person_id AS {role}_id, 'E' || person_id AS employee_id, {columns}
        FROM person WHERE person_role = upper('{role}')"""


def roster_sql(role):
    return f"""SELECT * RENAME (person_id AS {role}_id, schedule_id AS {role}_schedule_id)
        FROM schedules
        SEMI JOIN (FROM person WHERE person_role = upper('{role}')) USING (person_id)"""


def passenger_entries_sql(relation):
    return f"SELECT * RENAME (person_id AS passenger_id) FROM {relation}"


DATABASE_QUERIES = {
    "agency": codes("agency", "code_name AS agency_name"),
    "zone": f"SELECT * REPLACE ({ZONE_ID_SQL}) FROM ({codes('zone', 'code_name AS zone_name')})",
    "vehicle_type": codes("vehicle_type", "code_name AS type_name"),
    "ticket_type": codes("ticket_type", "code_name AS name, price AS base_price"),
    "discount": codes(
        "discount",
        "code_name AS discount_name, percentage AS discount_percentage, valid_from, valid_to",
    ),
    "fare_rule": codes("fare_rule", "price, valid_from, valid_to"),
    "shift": codes(
        "shift",
        f"code_name AS shift_name, {seconds_to_time_sql('start_time', 'end_time')}",
    ),
    "passenger": """SELECT person_id AS passenger_id, first_name, last_name, email, phone,
        date_of_birth, registration_date, passenger_type
        FROM person WHERE person_role = 'PASSENGER'""",
    "employee": """SELECT 'E' || person_id AS EMPLOYEE_ID, first_name, last_name, phone, email,
        registration_date AS hire_date, status
        FROM person WHERE person_role != 'PASSENGER'""",
    "driver": staff_sql("driver", "license_number"),
    "conductor": staff_sql("conductor"),
    "discount_officer": staff_sql("officer"),
    "stops": f"SELECT * EXCLUDE (transfers) REPLACE ({ZONE_ID_SQL}) FROM stops",
    "route": "SELECT * EXCLUDE (shape_points) FROM route",
    "vehicle": "SELECT * EXCLUDE (fuel_logs) FROM vehicle",
    "trip": f"SELECT * REPLACE ({seconds_to_time_sql('start_time', 'end_time')}) FROM trip",
    "stop_time": f"SELECT * REPLACE ({seconds_to_time_sql('arrival_time', 'departure_time')}) FROM stop_time",
    "ticket": "SELECT * EXCLUDE (payments) FROM ticket",
    "delay_log": "FROM delay_log",
    "capacity_log": "FROM capacity_log",
    "vehicle_log": "FROM vehicle_log",
    "transfer": """SELECT stop_id AS from_stop_id, vehicle_type_id AS from_stop_vt, to_stop_id,
        to_stop_vt, NULL AS vehicle_type_id FROM transfers""",
    "shape_point": "SELECT * EXCLUDE (route_id) FROM shape_points",
    "fuel_log": "FROM fuel_logs",
    "subscription_pass": passenger_entries_sql(
        f"(SELECT * REPLACE ({ZONE_ID_SQL}) FROM passes)"
    ),
    "passenger_discount": passenger_entries_sql("discounts"),
    "complaint": passenger_entries_sql("complaints"),
    "notification": passenger_entries_sql("notifications"),
    "driver_schedule": roster_sql("driver"),
    "conductor_schedule": roster_sql("conductor"),
    "payment": "FROM payments",
}


@pytest.fixture
def export(sample_dir, tmp_path):
    """Return a function that exports the sample as database CSVs, with optional query overrides."""

    def write_export(**overrides):
        with connect_duckdb(sample_dir) as connection:
            for name in LISTS:
                connection.execute(f"CREATE VIEW {name} AS {load_sql_definition(name)}")
            for table, sql in (DATABASE_QUERIES | overrides).items():
                connection.execute(f"COPY ({sql}) TO '{tmp_path}/{table}.csv'")
        return str(tmp_path)

    return write_export


def test_schema_error_names_missing_column(spark, export, output_dir):
    input_dir = export(fuel_log="SELECT * EXCLUDE (mileage) FROM fuel_logs")
    with pytest.raises(SchemaMismatchError, match="fuel_log lacks mileage"):
        load_tables(spark, input_dir, output_dir, normalised=True)


def test_duplicate_id_across_roles_prevents_publishing(spark, export, output_dir):
    duplicate_ids_sql = (
        f"SELECT driver_id AS conductor_id, employee_id FROM ({staff_sql('driver')})"
    )
    with pytest.raises(ValueError, match="share an id"):
        load_tables(
            spark, export(conductor=duplicate_ids_sql), output_dir, normalised=True
        )
    assert Store(spark, output_dir).version == 0
