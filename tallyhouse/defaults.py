"""Shared job defaults. Each can be overridden through a parameter of the jobs that use it."""

from datetime import date

# Default as-of date for jobs called from Python. Jobs never read the system clock, so reruns are
# deterministic; the CLI passes the current date.
BUSINESS_DATE = date(2025, 4, 4)
# Date of the last full rebuild of the profiles.
LAST_FULL_RUN = date(2025, 4, 1)
# Arrival dates that mark the batch boundaries of a transaction ledger backfill.
ARRIVAL_CUTOFFS = (date(2025, 1, 1), date(2025, 4, 1))
# Dates for point-in-time lookups of the contact history.
AUDIT_DATES = (date(2024, 8, 1), date(2025, 1, 15), BUSINESS_DATE)
# The site that is being closed.
CLOSING_SITE = "Orvane"
