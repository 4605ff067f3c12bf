"""Notify ticket holders as delay reports arrive."""

from datetime import datetime

from pyspark.sql import DataFrame

from tramlake.functions.statuses import is_valid_ticket
from tramlake.operators.rules.notices import delay_notifications
from tramlake.plans.joins import semi_join
from tramlake.plans.lineage import materialize
from tramlake.plans.ordering import number_rows
from tramlake.sources.revision import ChangeSet, Revision

DELAY_NOTICES_TABLE = "delay_notices"
VALID_TICKET_HOLDERS_TABLE = "valid_ticket_holders"


def append_delay_notices(
    delays: DataFrame, revision: Revision, as_of: datetime
) -> None:
    """Append all notices to `delay_notices`, and those for known passengers to `notifications`."""
    notices = build_delay_notices(delays, revision, as_of)
    appends = {
        DELAY_NOTICES_TABLE: notices,
        "notifications": build_notifications(notices, revision),
    }
    revision.write(ChangeSet(appended=appends))


def build_delay_notices(
    delays: DataFrame, revision: Revision, as_of: datetime
) -> DataFrame:
    """Build one notice per delay and current holder of a valid ticket for the delayed trip.

    Few tickets are valid at any time, so their holders are cached in a separate table. A batch
    scans the full ticket table only if it has changed since the previous batch.
    """
    tables = revision.tables
    ticket_fingerprint = revision.tables.fingerprint("ticket")
    if revision.store.marks.get(VALID_TICKET_HOLDERS_TABLE) != ticket_fingerprint:
        valid_tickets = tables["ticket"].filter(is_valid_ticket())
        revision.draft.replace(
            VALID_TICKET_HOLDERS_TABLE,
            valid_tickets.select("trip_id", "passenger_id", "status"),
        )
        revision.marks[VALID_TICKET_HOLDERS_TABLE] = ticket_fingerprint
    tables_with_valid_tickets = tables.replace(
        ticket=revision.read(VALID_TICKET_HOLDERS_TABLE)
    )
    return materialize(delay_notifications(delays, tables_with_valid_tickets, as_of))


def build_notifications(notices: DataFrame, revision: Revision) -> DataFrame:
    """Convert notices for known passengers into `notifications` entries with new ids."""
    entries = notices.withColumnRenamed("passenger_id", "person_id")
    matched_entries = semi_join(
        entries, semi_join(revision.tables.keys("passenger"), entries), "person_id"
    )
    first_id = revision.next_id("notifications")
    return number_rows(
        matched_entries, ["delay_log_id", "person_id"], "notification_id", first_id
    )
