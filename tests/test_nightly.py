"""Nightly runs on the same tables.  All transactions and updates are made up for the tests."""

from centsible import jobs
from centsible.plans import nightly, stages
from centsible.plans.store import FANOUT, TableStore

from . import golden

NIGHTS = [(5, "2024-06-10 01:00:00"), (9, "2024-06-11 01:00:00"), (13, "2024-06-12 01:00:00")]


def contents(spark, root):
    store = TableStore(spark, root)
    return {name: sorted(map(str, stages.read(store, name).collect())) for name in stages.TABLES}


def test_each_night_takes_in_only_what_is_new(spark, tmp_path):
    tables = golden.tables(spark, directory_updates=[("food", "Listed late", "M999", 10)],
                           budget_updates=[("00000099", "food", 60.0, 9), ("00000002", "food", 60.0, 10)])
    for night in NIGHTS:
        nightly.run_night(TableStore(spark, str(tmp_path)), tables, *night)
    rows = {(r.customer_id, r.category, r.month): r
            for r in stages.read(TableStore(spark, str(tmp_path)), stages.COMPARISONS).collect()}
    assert rows["00000001", "food", 2].created_at.day == 10
    waited = rows["00000099", "food", 4]
    assert (waited.created_at.day, waited.spent_amount, waited.budget) == (12, 30.0, 18.0)
    assert rows["00000002", "food", 4].actual_monthly_budget == 600, "an edited budget alone revises nothing"
    assert ("00000001", "food", 4) not in rows, "unknown merchants are not tried again"
    assert len(rows) == len(golden.EXPECTED) + 1
    before = contents(spark, str(tmp_path))
    nightly.run_night(TableStore(spark, str(tmp_path)), tables, *NIGHTS[-1])
    assert contents(spark, str(tmp_path)) == before


def test_one_night_for_everything_equals_the_batch_comparison(spark, small, tmp_path):
    got = jobs.nightly_spend_run(spark, small, nights=[(1 << 62, "2024-12-31 02:00:00")], output=str(tmp_path))
    wanted = jobs.monthly_budget_comparison(spark, small, as_of="2024-12-31")
    assert sorted(got.select(*wanted.columns).collect()) == sorted(wanted.collect())


def test_appended_folders_are_merged(spark, tmp_path):
    rows = lambda n: spark.createDataFrame([(n, 2024, 1)], "value long, year int, month int")
    for n in range(1, 2 * FANOUT + 5):
        TableStore(spark, str(tmp_path)).publish("numbers", rows(n), n, mode="append")
    store = TableStore(spark, str(tmp_path))
    assert len(store.in_force("numbers")) <= FANOUT
    read = lambda before=None: sorted(r.value for r in store.read("numbers", rows(0).schema, before).collect())
    assert read() == list(range(1, 2 * FANOUT + 5))
    assert read(before=FANOUT + 2) == list(range(1, FANOUT + 2))


def test_a_night_categorises_once(spark, tmp_path, monkeypatch):
    runs, categorise = [], stages.cat.categorise
    monkeypatch.setattr(stages.cat, "categorise", lambda *given: runs.append(1) or categorise(*given))
    nightly.run_night(TableStore(spark, str(tmp_path)), golden.tables(spark), *NIGHTS[0])
    assert len(runs) == 1
