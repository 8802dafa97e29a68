"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from .columns import (
    budget_flag,
    cents,
    days_in_month,
    insight_message,
    local_date,
    money_text,
    month_name,
    proration_day,
    prorated_budget,
)

__all__ = [
    "budget_flag", "cents", "days_in_month", "insight_message", "local_date",
    "money_text", "month_name", "proration_day", "prorated_budget",
]
