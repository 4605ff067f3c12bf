"""Revenue protection: payment reconciliation and discount entitlement checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc, when

from tramlake.functions.labels import first_match
from tramlake.functions.numbers import MONEY_TYPE, zero_if_null
from tramlake.functions.statuses import is_counted_ticket
from tramlake.operators.views.passengers import get_passenger_entries
from tramlake.operators.views.payments import get_tickets_with_payment_totals
from tramlake.plans.joins import union_all
from tramlake.sources.tables import Tables


def payment_reconciliation(tables: Tables) -> DataFrame:
    """Return tickets whose completed payments differ from the amount due (0 if cancelled)."""
    due, paid = col("due"), col("paid")
    finding_rules = {
        "UNPRICED": due.isNull(),
        "OVERPAID": paid > due,
        "UNPAID": paid == 0,
    }
    return (
        get_tickets_with_payment_totals(tables)
        .filter("status IS NOT NULL")
        .select(
            "ticket_id",
            "trip_id",
            when(is_counted_ticket(), col("price"))
            .otherwise(0)
            .cast(MONEY_TYPE)
            .alias("due"),
            paid,
        )
        .filter(~due.eqNullSafe(paid))
        .join(tables["trip"].select("trip_id", "route_id"), "trip_id", "left")
        .select(
            "ticket_id",
            "route_id",
            due,
            paid,
            (paid - due).cast(MONEY_TYPE).alias("difference"),
            first_match(finding_rules, "UNDERPAID").alias("finding"),
        )
    )


def discount_entitlement_check(tables: Tables) -> DataFrame:
    """Aggregate tickets sold without an entitlement on the purchase date, by discount and month.

    Sales and entitlements are unioned and aggregated by passenger, discount and day. A day is
    covered if it falls within an entitlement's validity period. This avoids a range join, and the
    daily grain bounds the window partition size however many tickets a passenger buys.
    """
    holder_keys = ["passenger_id", "discount_id"]
    sales = (
        tables["ticket"]
        .filter(is_counted_ticket())
        .selectExpr(*holder_keys, "purchase_date AS day", "true AS sold", "price")
    )
    entitlement_columns = ["discount_id", "assigned_date", "expiry_date", "status"]
    entitlements = (
        get_passenger_entries(tables, "discounts", *entitlement_columns)
        .filter("status IN ('ACTIVE', 'EXPIRED')")
        .selectExpr(
            *holder_keys,
            "coalesce(assigned_date, DATE '0001-01-01') AS day",
            "coalesce(expiry_date, DATE '9999-12-31') AS until",
        )
    )
    entitled_until = F.max("until").over(
        Window.partitionBy(*holder_keys).orderBy("day")
    )
    daily_sales = (
        union_all([sales, entitlements])
        .filter("discount_id IS NOT NULL AND day IS NOT NULL")
        .groupBy(*holder_keys, "day")
        .agg(
            count("sold").alias("sold"),
            F.sum("price").alias("price"),
            F.max("until").alias("until"),
        )
        .withColumn(
            "uncovered", entitled_until.isNull() | (entitled_until < col("day"))
        )
        .filter("sold > 0")
    )
    per_holder = daily_sales.groupBy(
        *holder_keys, trunc("day", "month").alias("month_start")
    ).agg(
        expr("sum(sold) AS sold"),
        expr("sum(sold) FILTER (WHERE uncovered) AS uncovered"),
        expr("sum(price) FILTER (WHERE uncovered) AS price"),
    )
    monthly_totals = per_holder.groupBy("discount_id", "month_start").agg(
        F.sum("sold").alias("tickets"),
        zero_if_null(F.sum("uncovered")).alias("uncovered_tickets"),
        count("uncovered").alias("uncovered_passengers"),
        zero_if_null(F.sum("price")).cast(MONEY_TYPE).alias("uncovered_revenue"),
    )
    discount_names = tables.codes("discount", discount_name="code_name")
    return monthly_totals.join(discount_names, "discount_id", "left").select(
        "discount_id", "month_start", "discount_name", *monthly_totals.columns[2:]
    )
