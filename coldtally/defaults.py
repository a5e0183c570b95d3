"""Default job parameters. Each can be overridden by the corresponding job argument."""

from datetime import UTC, date, datetime

#: Wall-clock time at which the stage and the registry were extracted.
AS_OF = datetime(2026, 7, 1)

#: ``AS_OF`` as a UTC instant, and the time zone used to display generation timestamps.
RUN_TIME = datetime(2026, 7, 1, 3, tzinfo=UTC)
TIME_ZONE = "America/Sao_Paulo"

#: Calendar days after delivery within which a logger must be registered.
DEADLINE_DAYS = 2

#: Delivery date that splits the pending reports into an old and a new backlog.
CUTOFF = date(2026, 5, 27)

#: Earliest collection date of a snapshot's stage records, and delivery date of its SLA records.
STAGE_MIN_DATE = date(2025, 12, 1)
SLA_MIN_DATE = date(2026, 1, 1)

#: Train/test split dates: models train on earlier data and are evaluated on the rest.
HOLDOUT_FROM = date(2026, 5, 1)
FORECAST_FROM = date(2026, 6, 3)

#: Source system name shown in a snapshot's header.
SOURCE_NAME = "registry"

#: First date covered by the extracts, and end time of the change feeds.
HISTORY_START = date(2025, 11, 1)
FEED_END = datetime(2026, 7, 22)
