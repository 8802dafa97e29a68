from centsible.model import SpendModel
from centsible.operators.recurring import recurring_payments

from . import golden


def test_steady_charges_are_found(spark):
    """Made-up charges: a monthly rent, and food bought on no steady days."""
    rent = [(n, "00000001", "M003", 600.0 + n, "DEBIT", f"2024-0{n}-01 12:00:00", "rent") for n in range(1, 7)]
    food = [(20 + d, "00000001", "M001", 10.0 * d, "DEBIT", f"2024-05-{d:02} 12:00:00", "food") for d in (1, 2, 9, 13, 30)]
    model = SpendModel(golden.tables(spark, rent + food + rent[:1]), golden.AS_OF)
    row, = recurring_payments(model.categorised_lean, golden.AS_OF).collect()
    assert (row.merchant_code, row.rhythm, row.charges, row.usual_amount) == ("M003", "monthly", 6, 603.5)
    assert (str(row.last_date), str(row.next_expected_date), row.active) == ("2024-06-01", "2024-07-01", True)
