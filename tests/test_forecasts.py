"""Forecasts and budget suggestions against hand-computed values."""

from centsible import jobs
from centsible.operators import forecasts


def test_forecast_uses_elapsed_days(spark):
    totals = spark.createDataFrame([("1", "food", 6, 2024, 100), ("1", "fun", 5, 2024, 900)], "customer_id string, category string, month int, year int, spent_amount int")
    budgets = spark.createDataFrame([("1", "food", 250), ("1", "fun", 1)], "customer_id string, category string, monthly_budget int")
    row, = forecasts.month_end_forecast(totals, budgets, "2024-06-10").collect()
    assert (row.days_elapsed, row.days_in_month, row.projected_spend, row.will_overspend) == (10, 30, 300.0, True)


def test_forecast_ignores_later_spend(spark, small):
    early = jobs.month_end_overspend_forecast(spark, small, as_of="2024-06-10")
    spent = {(r.customer_id, r.category): r.spent_to_date for r in early.collect()}
    full = {(r.customer_id, r.category): r.spent_to_date for r in jobs.month_end_overspend_forecast(spark, small, as_of="2024-06-30").collect()}
    assert spent and any(full[k] != v for k, v in spent.items())
    rows = jobs._model(spark, small).categorised_lean.where("ts >= '2024-06-01' AND ts < '2024-06-11'").collect()
    sums = {}
    for r in rows:
        sums[r.customer_id, r.category] = sums.get((r.customer_id, r.category), 0) + r.amount
    assert spent == {k: float(sums[k]) for k in spent}


def test_missed_budgets_get_no_lower_suggestion(spark, small):
    rows = jobs.budget_suggestions(spark, small).collect()
    missed = [r for r in rows if r.reason == "often_overspent"]
    assert missed and all(r.suggested_budget >= r.current_budget for r in missed)


def test_anomalies_stand_out(spark):
    amounts = [10, 11, 9, 10, 12, 10, 9, 11, 10, 10, 11, 10, 500]
    rows = spark.createDataFrame([(i, str(i), "1", "food", a) for i, a in enumerate(amounts)], "seq long, transaction_id string, customer_id string, category string, amount int")
    assert [r.amount for r in forecasts.anomaly_scores(rows).where("is_anomaly").collect()] == [500.0]
