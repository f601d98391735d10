"""Runnable jobs: each function takes (spark, data_dir), reads the shop's tables
from that folder and returns the job's result as a DataFrame.

SQL constants beside a job state the same result in plain SQL over the tables
(registered as views under their own names); the tests compare the two.
"""

SNAPSHOT_AS_OF = "2026-12-31 12:00:00"
