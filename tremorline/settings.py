"""Defaults shared by the jobs. Each job takes the ones it needs as arguments."""

from datetime import date, datetime

# Start date for backfills.
SEED_DATE = date(2020, 1, 1)
# Default run date for the named queries.
RUN_DATE = date(2024, 7, 1)
# The feed rejects requests that match this many features or more.
REQUEST_LIMIT = 20_000
# Number of days of silver data that a daily run loads into gold.
LOOKBACK_DAYS = 7
# Lower bound of the report's saved time filter.
REPORT_START = datetime(2023, 1, 1)
# Models are trained on events before this date and score the rest.
TRAINING_END = date(2024, 1, 1)
# File name suffix that identifies event data in a collector's directory.
DATA_FILE_SUFFIX = "_event_data.json"
# View that exposes gold to other sessions when gold is not itself a catalog table.
GOLD_VIEW = "events_gold"
# Status the feed uses to mark an event as deleted.
DELETED_STATUS = "deleted"
