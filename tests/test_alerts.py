"""Alerts do not depend on how the input falls into batches, nor on replays."""

from pyspark.sql import functions as F

from centsible import jobs
from centsible.sources.tables import read_spend_tables
from centsible.streaming import alerts, tracker

PARTS = 4


def test_batches_and_replays_leave_the_alerts_alone(spark, odd, tmp_path):
    tables = read_spend_tables(spark, odd)
    first, last = tables.transactions.agg(F.min("seq"), F.max("seq")).first()
    handler = alerts.OverspendAlerts(str(tmp_path / "parts"), tables.directory, tables.budgets, jobs.DEFAULT_AS_OF, created_at="2025-01-01", compare=False)
    everything = tracker.tagged(tracker.TrackerInputs(tables.transactions, tables.directory_updates, tables.budget_updates, tables.directory, tables.budgets))
    seen = set()
    for part in range(PARTS):
        # Budgets and directory entries arrive with the transactions, so rows wait in one batch and are released in a later one.
        low, high = (first + (last - first) * n // PARTS for n in (part, part + 1))
        batch = everything.where((F.col("seq") > (low if part else 0)) & (F.col("seq") <= high))
        handler(batch, part)
        now = set(alerts.alert_table(spark, str(tmp_path / "parts")).collect())
        assert seen < now
        seen = now
        if part == 1:
            handler(batch, part)
            assert set(alerts.alert_table(spark, str(tmp_path / "parts")).collect()) == seen
    whole = jobs.overspend_alert_stream(spark, odd, output=str(tmp_path / "whole")).collect()
    assert len(whole) == len(set(whole)) > 0 and set(whole) == seen
