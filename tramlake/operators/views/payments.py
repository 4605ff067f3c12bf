"""Payment totals per ticket, from either a nested payments array or a separate table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tramlake.functions.numbers import MONEY_TYPE
from tramlake.sources.tables import Tables


def get_tickets_with_payment_totals(tables: Tables) -> DataFrame:
    """Return each ticket with its `payment_count` and `paid`, the sum of its COMPLETED payments."""
    if tables.is_nested("payments"):
        tickets = tables.owners("payments", "amount", "payment_status")
        count_sql = "array_size(array_compact(payments))"
        paid_sql = f"""aggregate(
            filter(payments, p -> p.payment_status = 'COMPLETED' AND p.amount IS NOT NULL),
            cast(0 AS {MONEY_TYPE}),
            (total, p) -> cast(total + p.amount AS {MONEY_TYPE}))"""
    else:
        count_sql, paid_sql = "payment_count", "paid"
        completed_amount = expr(
            "sum(amount) FILTER (WHERE payment_status = 'COMPLETED')"
        )
        per_ticket = tables["payments"].groupBy("ticket_id")
        totals = per_ticket.agg(
            count("*").alias(count_sql), completed_amount.alias(paid_sql)
        )
        tickets = tables["ticket"].join(totals, "ticket_id", "left")
    return tickets.withColumns(
        {
            "payment_count": expr(f"coalesce({count_sql}, 0)").cast("long"),
            "paid": expr(f"coalesce({paid_sql}, 0)").cast(MONEY_TYPE),
        }
    ).drop("payments")
