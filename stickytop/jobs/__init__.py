"""Ready-to-run jobs over a folder of the service's tables.

Each job takes ``(spark, tables)`` where ``tables`` is a folder holding
``<name>.parquet`` for every input table, reads what it needs, and returns a
DataFrame. Jobs that write outputs put them in a fresh folder under the
session's checkpoint directory and return what they read back.
"""
