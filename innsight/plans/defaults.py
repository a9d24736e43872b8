"""Default parameters of the reports and batch jobs.

Reports are a function of their inputs and an explicit point in time, never
of the wall clock, so the same inputs always give the same answer. By default
they are evaluated at the moment the operational snapshot was taken, and
the batch jobs run for the business day of the request batch that follows it.
"""

#: Moment the operational snapshot was extracted.
SNAPSHOT_AS_OF = "2025-06-30 18:00:00"
#: Business day of the desk request batch that follows the snapshot.
BATCH_RUN_DATE = "2025-07-01"
