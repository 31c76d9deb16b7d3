"""Operating defaults of the hourly top-K service.

These are the values the service runs with unless a caller passes others.
"""

# Metric names kept per application in each hourly snapshot.
DEFAULT_K = 3
# Raw metric names must be strictly shorter than this many UTF-16 code units.
MAX_NAME_LEN = 512
# A snapshot row is an incumbent while last_ts > now - TTL_SECONDS.
TTL_SECONDS = 86_400
# Columns of the serving table as its readers know them, by the names used here.
SERVING_NAMES = {"app_id": "appId", "content": "content", "cnt": "count", "last_time": "lastTime", "m_time": "mTime"}
# Rows per insert batch when publishing the serving table.
JDBC_BATCH = 100
# Files written per snapshot and per extract, as the downstream readers expect.
SNAPSHOT_FILES = 20
EXTRACT_FILES = 5
# Hours of retention for the raw, archive and snapshot tables.
RETENTION_HOURS = 24
# Prefix of the monthly document indexes: "<prefix>-yyyyMM".
INDEX_PREFIX = "metric"
DOC_TYPE = "metric"
