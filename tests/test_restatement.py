"""Stored history follows the directory, and only months that change are touched."""

from collections import defaultdict

from centsible import jobs
from centsible.plans import stages
from centsible.plans.store import TableStore
from centsible.schemas import MONTH_KEY


def by_key(df):
    return {tuple(r[k] for k in MONTH_KEY): tuple(r[k] for k in ("spent_amount", "budget", "actual_monthly_budget", "flag")) for r in df.collect()}


def seqs_of_months(df):
    months = defaultdict(set)
    for r in df.select("customer_id", "category", "ts", "seq").collect():
        months[r.customer_id, r.category, r.ts.month, r.ts.year].add(r.seq)
    return months


def test_history_follows_the_directory(spark, odd, tmp_path):
    got = by_key(jobs.restate_history_for_directory_changes(spark, odd, output=str(tmp_path), created_at="2025-01-01"))
    before, now = (seqs_of_months(job(spark, odd)) for job in (jobs.categorise_as_of_arrival, jobs.categorise_transactions))
    affected = {key for key in before.keys() | now.keys() if before.get(key) != now.get(key)}
    old, new = by_key(jobs.comparisons_as_of_arrival(spark, odd)), by_key(jobs.monthly_budget_comparison(spark, odd))
    want = {key: row for key, row in old.items() if key not in affected} | {key: new[key] for key in affected if key in new}
    assert affected and got == want

    store = TableStore(spark, str(tmp_path))
    rows = lambda df: sorted(map(str, df.drop("processed", "year", "month").collect()))
    assert rows(stages.read(store, stages.CATEGORISED)) == rows(jobs.categorise_transactions(spark, odd).select(*stages.CATEGORISED_SCHEMA.fieldNames()[:-2]))
    sentences = stages.read(store, stages.INSIGHTS)
    assert sentences.count() == len(want) and sentences.join(stages.read(store, stages.COMPARISONS), MONTH_KEY).count() == len(want)
    versions = {name: store.version(name) for name in stages.TABLES}
    assert by_key(jobs.restate_history_for_directory_changes(spark, odd, output=str(tmp_path))) == want
    assert {name: TableStore(spark, str(tmp_path)).version(name) for name in stages.TABLES} == versions


def test_rows_in_their_months_are_written_without_a_shuffle(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(0, 40, 1, 4).selectExpr("id", "2024 AS year", "1 AS month")
    store.publish("gathered", rows, 1)
    store.publish("as_held", rows, 1, gather=False)
    stored = {name: store.read(name, rows.schema) for name in ("gathered", "as_held")}
    assert len(stored["gathered"].inputFiles()) == 1 and len(stored["as_held"].inputFiles()) == 4
    assert sorted(r.id for r in stored["as_held"].collect()) == list(range(40))
