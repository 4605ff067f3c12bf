"""Column defaults and surrogate key generation for new rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tramlake.functions.clock import moment, today
from tramlake.functions.statuses import is_accepted
from tramlake.model.constraints import DEFAULTS, RECORD_KINDS, AsOfDefault
from tramlake.plans.ordering import number_rows
from tramlake.sources.tables import Tables


def get_column_default(record_kind: str, column: str, as_of: datetime) -> Column:
    """Return a column's default value for the record kind, or null if none is declared."""
    value = DEFAULTS[record_kind].get(column)
    if value is AsOfDefault.TODAY:
        return today(as_of)
    return moment(as_of) if value is AsOfDefault.NOW else lit(value)


def apply_defaults(df: DataFrame, table_name: str, as_of: datetime) -> DataFrame:
    """Add defaults for missing columns of a table or nested array. Existing nulls are preserved."""
    kinds = RECORD_KINDS.get(table_name, {table_name: "true"})
    input_columns = df.columns
    missing_columns = dict.fromkeys(
        c for kind in kinds for c in DEFAULTS.get(kind, ()) if c not in input_columns
    )

    def build_default(column: str) -> Column:
        by_kind = [
            when(expr(kinds[kind]), get_column_default(kind, column, as_of))
            for kind in kinds
        ]
        return coalesce(*by_kind).alias(column)

    return df.select("*", *map(build_default, missing_columns))


def next_id(tables: Tables, table_name: str, id_column: str) -> int:
    """Return the maximum id in a table or nested array plus one, or 1 if there are no ids."""
    max_id = tables.fields(table_name, id_column).agg(F.max(id_column)).first()[0]
    return 1 if max_id is None else max_id + 1


def assign_surrogate_keys(
    validated: DataFrame, tables: Tables, table_name: str, id_column: str
) -> DataFrame:
    """Assign the target's next consecutive ids to accepted requests, in request order."""
    return number_accepted_rows(
        validated, "request_id", id_column, next_id(tables, table_name, id_column)
    )


def number_accepted_rows(
    validated: DataFrame, order: str, column: str, start: int
) -> DataFrame:
    """Number the accepted rows from `start`, leaving `column` null for all other rows."""
    numbered = number_rows(validated, [is_accepted().desc(), col(order)], column, start)
    return numbered.withColumn(column, when(is_accepted(), col(column)))
