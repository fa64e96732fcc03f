"""Availability-snapshot analytics on Spark.

A booking portal only lists the appointment slots that are still free. A crawler
that saves the listing about once an hour therefore records presence, never
bookings. This package turns those snapshots into slot status histories, final
outcomes, bookings and cancellations, occupancy rates, posting horizons and
profiles, as lazy ``DataFrame -> DataFrame`` operators, plus the ingestion jobs
that build the snapshot table from stored run files or stored pages.

Every instant is held as ``TIMESTAMP_NTZ`` in UTC; the local zone of the portal
is a parameter (default ``Europe/London``), so results never depend on the
session time zone.
"""

from slotwatch.keys import SERIES, SLOT, DEFAULT_TZ

__all__ = ["SERIES", "SLOT", "DEFAULT_TZ"]
