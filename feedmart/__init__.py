"""feedmart: monthly partner-marketing report feeds as Spark jobs.

Feeds are loaded from their latest delivery per folder, stamped with the
fiscal calendar, repaired, filtered and enriched from lookup tables, and
written to period-partitioned histories that can be rerun, backfilled and
published for dashboards and spreadsheets.
"""
