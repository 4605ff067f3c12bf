"""Batch state and outcome assignment shared by all request types."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tramlake.functions.labels import first_match
from tramlake.functions.statuses import ACCEPTED
from tramlake.operators.rules.notices import NotificationTemplates
from tramlake.plans.joins import flag_requested_keys, lookup
from tramlake.plans.lineage import materialize
from tramlake.sources.tables import Tables


@dataclass
class Batch:
    """The table state before a batch is applied, and the batch's accepted requests by type."""

    tables: Tables
    as_of: datetime
    store_prices: bool = False
    wording: NotificationTemplates = field(default_factory=NotificationTemplates)
    accepted: dict[str, DataFrame] = field(default_factory=dict)

    def with_request(
        self, df: DataFrame, request_type: str, join_key: str, alias: str
    ) -> DataFrame:
        """Add the matching accepted request's id. The type must accept at most one per key."""
        if request_type not in self.accepted:
            return df.withColumn(alias, lit(None).cast("long"))
        request_ids = self.accepted[request_type].selectExpr(
            join_key, f"request_id AS {alias}"
        )
        return df.join(request_ids, join_key, "left")

    def with_trip_known(self, requests: DataFrame, **keys: DataFrame) -> DataFrame:
        """Add `trip_known`: whether the trip predates the batch or an earlier request added it.

        Also add an existence flag for each additional lookup in `keys`.
        """
        flagged = flag_requested_keys(
            requests, trip_known=self.tables.keys("trip"), **keys
        )
        flagged = self.with_request(flagged, "add_trip", "trip_id", "added_by")
        return flagged.withColumn(
            "trip_known", col("trip_known") | is_earlier_request("added_by")
        )


def is_earlier_request(id_column: str) -> Column:
    """Return whether `id_column` is less than the row's `request_id`, or false if either is null."""
    return expr(f"coalesce({id_column} < request_id, false)")


def assign_outcome(
    requests: DataFrame, rejection_rules: Mapping[str, Column]
) -> DataFrame:
    """Add `outcome`: the first matching rejection reason, or ACCEPTED if none matches."""
    return requests.withColumn("outcome", first_match(rejection_rules, ACCEPTED))


def assign_outcome_once_per_key(
    requests: DataFrame,
    rejection_rules: Mapping[str, Column],
    key: Sequence[str],
    repeat: str,
) -> DataFrame:
    """Like `assign_outcome`, but also reject duplicates of an accepted key with reason `repeat`.

    The earliest request that passes every rule is accepted for each key, so a rejected request
    never blocks a later one. Keys containing a null are never treated as duplicates.
    """
    requests = materialize(requests)
    first_valid_requests = (
        requests.filter(first_match(rejection_rules).isNull())
        .groupBy(*key)
        .agg(F.min("request_id").alias("won_by"))
    )
    is_duplicate = rejection_rules[repeat] | is_earlier_request("won_by")
    return assign_outcome(
        lookup(requests, first_valid_requests, key),
        {**rejection_rules, repeat: is_duplicate},
    )
