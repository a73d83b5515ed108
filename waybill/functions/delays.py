"""Expressions for detecting delayed shipments.

Two definitions are in use. The event log and its window aggregates use both the reported status
and the delivery hours. Shipment state and the risk rules use only the delivery hours.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

GRACE_PERIOD_HOURS = 2


def overrun_hours() -> Column:
    """Return actual minus estimated hours: negative when early, null if either is null."""
    return expr("bigint(actual_delivery_hours) - estimated_delivery_hours")


def exceeds_grace_period(grace_hours: int = GRACE_PERIOD_HOURS) -> Column:
    """Check whether the overrun exceeds the grace period; null if the overrun is unknown."""
    return overrun_hours() > grace_hours


def is_delayed_by_status_or_hours(grace_hours: int = GRACE_PERIOD_HOURS) -> Column:
    """Check whether the status is delayed or the overrun exceeds the grace period.

    Used by the event log. Never null.
    """
    return (expr("status = 'delayed'") | exceeds_grace_period(grace_hours)).eqNullSafe(
        True
    )


def is_delayed_by_hours(grace_hours: int = GRACE_PERIOD_HOURS) -> Column:
    """Check whether the overrun exceeds the grace period, treating an estimate of 0 as missing.

    Used by shipment state and the risk rules. Never null.
    """
    return (
        expr("estimated_delivery_hours != 0") & exceeds_grace_period(grace_hours)
    ).eqNullSafe(True)
