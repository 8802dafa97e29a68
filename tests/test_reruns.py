"""Jobs that write tables can be repeated, broken off anywhere, and run again on
grown input."""

import pytest
from pyspark.sql import functions as F

from centsible import jobs
from centsible.plans import stages
from centsible.plans.store import TableStore

from . import golden

STAGE_JOBS = [jobs.compare_budgets, jobs.generate_customer_insights, jobs.mark_processed_transactions]


def rows(df):
    return sorted(map(str, df.drop("created_at").collect()))


@pytest.mark.parametrize("job", [*STAGE_JOBS, jobs.ingest_transaction_feed, jobs.high_value_transaction_insights, jobs.nightly_spend_run])
def test_second_run_changes_nothing(spark, small, tmp_path, job):
    first = sorted(map(str, job(spark, small, output=str(tmp_path)).collect()))
    assert first and sorted(map(str, job(spark, small, output=str(tmp_path)).collect())) == first


class Stopped(Exception):
    pass


def stop_after(monkeypatch, writes: int) -> None:
    """Break off right after that many writes to tables or marks."""
    left = [writes]

    def counted(write):
        def run(*args, **kwargs):
            write(*args, **kwargs)
            left[0] -= 1
            if not left[0]:
                raise Stopped
        return run
    for name in ("publish", "write_mark"):
        monkeypatch.setattr(TableStore, name, counted(getattr(TableStore, name)))


def write_tables(tables, folder: str) -> str:
    for name, table in [("card_txns", tables.transactions), ("merchant_directory", tables.directory), ("merchant_updates", tables.directory_updates),
                        ("budget_plans", tables.budgets), ("budget_updates", tables.budget_updates)]:
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.generate_customer_insights, jobs.mark_processed_transactions])
def test_runs_broken_off_after_every_write(spark, tmp_path, monkeypatch, job):
    folder = write_tables(golden.tables(spark, golden.TRANSACTIONS[:8]), str(tmp_path / "input"))
    clean = rows(job(spark, folder, output=str(tmp_path / "clean")))
    writes = 0
    while True:
        writes += 1
        with monkeypatch.context() as patch:
            stop_after(patch, writes)
            try:
                got = job(spark, folder, output=str(tmp_path / "broken"))
                break
            except Stopped:
                pass
    assert writes > 3 and rows(got) == clean
    for name in stages.TABLES:
        tables = [stages.read(TableStore(spark, str(tmp_path / run)), name) for run in ("clean", "broken")]
        assert rows(tables[0]) == rows(tables[1]), name


@pytest.mark.parametrize("job", [jobs.generate_customer_insights, jobs.high_value_transaction_insights])
def test_later_arrivals_under_old_ids_and_first_budgets_count(spark, tmp_path, job):
    """Every transaction is sent again at twice its amount, and a customer whose
    spending waited gets a first budget (made up for the test)."""
    tables = golden.tables(spark)
    before = write_tables(tables, str(tmp_path / "before"))
    again = tables.transactions.withColumn("seq", F.col("seq") + 100).withColumn("amount", F.col("amount") * 2)
    tables.transactions = tables.transactions.unionByName(again)
    tables.budget_updates = golden.tables(spark, budget_updates=[("00000099", "food", 20.0, 50)]).budget_updates
    after = write_tables(tables, str(tmp_path / "after"))
    output = str(tmp_path / "tables")
    assert rows(job(spark, before, output=output)) != rows(job(spark, after))
    assert rows(job(spark, after, output=output)) == rows(job(spark, after))
