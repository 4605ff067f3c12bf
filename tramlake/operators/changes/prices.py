"""Backfill missing ticket prices from their fares."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from tramlake.functions import checks
from tramlake.functions.clock import today
from tramlake.functions.fares import discounted_fare_sql
from tramlake.functions.labels import first_match
from tramlake.model.schema import column_types
from tramlake.operators.enquiries.answers import get_base_fares
from tramlake.operators.rules.expiry import ticket_status
from tramlake.sources.revision import Patch
from tramlake.sources.tables import Tables

UPDATED = "UPDATED"


def with_backfilled_prices(
    tickets: DataFrame, tables: Tables, as_of: datetime
) -> DataFrame:
    """Backfill missing prices and add `outcome`, which is null for already priced tickets.

    A discount applies unless it ended before the purchase date. A ticket is left unchanged if it
    has NO_FARE or the updated row would contain a BAD_VALUE. UPDATED tickets may also expire.
    """
    discounts = tables.codes("discount", percent_off="percentage", ends="valid_to")
    discount_expired = col("ends") < coalesce("purchase_date", today(as_of))
    fare = expr(discounted_fare_sql("base_fare", "coalesce(percent_off, 0)"))
    price = fare.try_cast(column_types("ticket")["price"])
    rejection_rules = {
        "NO_FARE": isnull("base_fare"),
        "BAD_VALUE": price.isNull()
        | (price < 0)
        | checks.not_allowed("ticket", "status"),
    }
    is_updated = col("outcome") == UPDATED
    return (
        tickets.join(get_base_fares(tables), "fare_rule_id", "left")
        .join(discounts, "discount_id", "left")
        .withColumn(
            "percent_off", when(discount_expired, None).otherwise(col("percent_off"))
        )
        .withColumn(
            "outcome", when(isnull("price"), first_match(rejection_rules, UPDATED))
        )
        .withColumn("price", when(is_updated, price).otherwise(col("price")))
        .withColumn(
            "status", when(is_updated, ticket_status(as_of)).otherwise(col("status"))
        )
        .select(*tickets.columns, "outcome")
    )


def build_price_patch(tables: Tables, as_of: datetime) -> Patch:
    """Build a patch that applies the price backfill to the stored tickets."""

    def get_updated_tickets(tickets: DataFrame) -> DataFrame:
        unpriced = tickets.filter("price IS NULL")
        return with_backfilled_prices(unpriced, tables, as_of).filter(
            col("outcome") == UPDATED
        )

    return Patch(
        get_updated_tickets,
        lambda df: with_backfilled_prices(df, tables, as_of).drop("outcome"),
    )
