"""The processing window the bundled jobs run over.

The stored top-K snapshot was written for 2025-06-01 23:00 UTC, so the next
hourly step processes 2025-06-02 00:00, and the replay runs the two weeks of
hours from there. Scheduled runs, retention and extracts use the run times
below.
"""

from stickytop.functions.time import HOUR, to_epoch

# First hour processed after the stored snapshot.
STEP_HOUR = to_epoch("2025-06-02 00:00:00")
# Replay window: 336 hourly steps, 2025-06-02 00:00 to 2025-06-15 23:00 UTC.
REPLAY_FIRST_HOUR = STEP_HOUR
REPLAY_LAST_HOUR = to_epoch("2025-06-15 23:00:00")
REPLAY_HOURS = (REPLAY_LAST_HOUR - REPLAY_FIRST_HOUR) // HOUR + 1
# Sizes of the top-K to choose from.
COMPARED_SIZES = [1, 3, 5, 10]
# Last days of the weeks whose heaviest names are reported.
WEEKS_UNTIL = [f"2025-06-{day:02}" for day in range(8, 16)]
# A scheduled run that starts ten minutes past the hour.
RUN_TIME = "2025-06-02 05:10:00"
# The run that processes the first hour after the stored snapshot.
FIRST_RUN_TIME = "2025-06-02 01:10:00"
# Retention sweep run time: removes hours up to 2025-06-02 00:00.
RETENTION_RUN_TIME = "2025-06-03 00:10:00"
# Last archived hour, loaded into its monthly index by the hourly index job.
ARCHIVE_HOUR = to_epoch("2025-06-01 23:00:00")
# Application and month of the daily-log extract.
EXTRACT_APP = 500017
EXTRACT_MONTH = "2025-05"
# Document collection exported, reloaded and migrated.
EXPORT_INDEX = "metric-202505"
EXPORT_DOC_TYPE = "metric"
LOAD_INDEX = "metric-copy-202505"
# Application that has left the service.
DEPARTED_APP = "500017"
