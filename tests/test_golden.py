"""Boundary rules of categorisation, proration, flags and messages."""

from pyspark.sql import functions as F

from centsible.model import SpendModel
from centsible.operators import insights, spend

from . import golden


def test_comparisons_and_messages(spark):
    model = SpendModel(golden.tables(spark), golden.AS_OF)
    rows = insights.with_insight_message(model.comparison).collect()
    got = {(r.customer_id, r.category, r.month, r.year): r for r in rows}
    assert len(got) == len(golden.EXPECTED)
    for cust, cat, month, year, spent, budget, flag, message in golden.EXPECTED:
        r = got[(cust, cat, month, year)]
        assert abs(r.spent_amount - spent) < 1e-9
        assert abs(r.budget - budget) < 5e-5
        assert r.flag == flag
        assert r.insight_message == message


def test_division_loses_a_bit(spark):
    model = SpendModel(golden.tables(spark), golden.AS_OF)
    r = model.comparison.where(F.col("customer_id") == "00000008").first()
    assert r.budget == 489.99999999999994
    assert r.flag == "OVERSPENT"


def test_lookup_outcomes(spark):
    model = SpendModel(golden.tables(spark), golden.AS_OF)
    assert model.categorised.count() == 11
    assert [r.seq for r in model.unknown.collect()] == [7]
    assert [r.seq for r in model.backlog.collect()] == [8]
    assert model.running.count() == 10


def test_running_comparison_ends_at_monthly_comparison(spark):
    model = SpendModel(golden.tables(spark), golden.AS_OF)
    running = model.running
    last = (running.groupBy("customer_id", "category", "month", "year")
            .agg(F.max_by(F.struct("spent_amount", "budget", "flag"), "seq").alias("r"))
            .select("customer_id", "category", "month", "year", "r.*"))
    assert sorted(last.collect()) == sorted(
        model.comparison.select("customer_id", "category", "month", "year", "spent_amount", "budget",
                                "flag").collect())
    flips = {(r.customer_id, r.category): r for r in spend.flag_flip_counts(running).collect()}
    ent = flips[("00000001", "entertainment")]
    assert (ent.rows, ent.flips, ent.first_flag, ent.last_flag) == (2, 1, "UNDERSPENT", "OVERSPENT")


def test_cents_are_exact(spark):
    model = SpendModel(golden.tables(spark), golden.AS_OF)
    r = model.categorised.where(F.col("seq") == 10).first()
    assert str(r.amount) == "10.01"
