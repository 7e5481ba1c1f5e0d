"""Default values for parameters shared by several jobs.

No job reads the system clock or an unseeded random source, so reruns are deterministic.
Scheduled runs pass their own ``now``, ``today`` and ``horizon``.
"""

from datetime import date, datetime

DEFAULT_NOW = datetime(2026, 1, 1)
DEFAULT_TODAY = DEFAULT_NOW.date()
DEFAULT_HORIZON = date(2027, 12, 31)
DEFAULT_SEED = 42
RETURN_WINDOW_MONTHS = 6

# ID of the placeholder record shared by all unidentified patients.
UNIDENTIFIED_PATIENT_ID = "00000000-0000-4000-8000-000000000001"
