"""Plain-SQL statements (DuckDB dialect) of what each query returns.

These are independent, plain-SQL statements of the same rules, written over
the input tables registered as views under their own names.  The test suite
runs them in DuckDB and compares the results with the Spark operators.  They
are checks, not the implementation: the jobs never run them.
"""

from __future__ import annotations

AS_OF = "2024-12-31"
TZ = "UTC"


def _views(as_of: str = AS_OF, tz: str = TZ, txn_filter: str = "TRUE", budgets: str = "eff_budget",
           counting: str = "") -> str:
    return f"""
WITH txn AS (
  SELECT * FROM card_txns WHERE {txn_filter} QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
), checked AS (
  SELECT *,
    CASE
      WHEN transaction_id IS NULL OR customer_id IS NULL OR merchant_code IS NULL
           OR amount IS NULL OR amount_type IS NULL OR ts IS NULL THEN 'missing_field'
      WHEN length(transaction_id) > 255 OR length(customer_id) > 255
           OR length(merchant_code) > 50 OR length(amount_type) > 10 THEN 'too_long'
      WHEN TRY_CAST(TRY_CAST(amount AS VARCHAR) AS DECIMAL(15,2)) IS NULL THEN 'bad_amount'
    END AS reason,
    TRY_CAST(TRY_CAST(amount AS VARCHAR) AS DECIMAL(15,2)) AS cents,
    (ts AT TIME ZONE '{tz}')::DATE AS day
  FROM txn
), accepted AS (
  SELECT * FROM checked WHERE reason IS NULL {counting}
), base_dir AS (
  SELECT merchant_code, category, merchant_name FROM merchant_directory
  QUALIFY row_number() OVER (PARTITION BY merchant_code ORDER BY category DESC, merchant_name DESC) = 1
), last_dir_update AS (
  SELECT merchant_code, category, merchant_name FROM merchant_updates
  QUALIFY row_number() OVER (PARTITION BY merchant_code ORDER BY seq DESC) = 1
), eff_dir AS (
  SELECT coalesce(u.merchant_code, b.merchant_code) AS merchant_code,
         CASE WHEN u.merchant_code IS NOT NULL THEN u.category ELSE b.category END AS category,
         CASE WHEN u.merchant_code IS NOT NULL THEN u.merchant_name ELSE b.merchant_name END AS merchant_name
  FROM base_dir b FULL JOIN last_dir_update u ON b.merchant_code = u.merchant_code
), base_budget AS (
  SELECT customer_id, category, max(monthly_budget)::DOUBLE AS monthly_budget
  FROM budget_plans GROUP BY customer_id, category
), last_budget_update AS (
  SELECT customer_id, category, monthly_budget FROM budget_updates
  QUALIFY row_number() OVER (PARTITION BY customer_id, category ORDER BY seq DESC) = 1
), eff_budget AS (
  SELECT coalesce(u.customer_id, b.customer_id) AS customer_id,
         coalesce(u.category, b.category) AS category,
         CASE WHEN u.customer_id IS NOT NULL THEN u.monthly_budget ELSE b.monthly_budget END AS monthly_budget
  FROM base_budget b FULL JOIN last_budget_update u
    ON b.customer_id = u.customer_id AND b.category = u.category
), categorised AS (
  SELECT a.transaction_id, a.customer_id, d.category, a.merchant_code, d.merchant_name,
         a.transaction_desc, a.cents AS amount, a.amount_type, a.ts, false AS processed, a.seq,
         a.day, month(a.day) AS month, year(a.day) AS year
  FROM accepted a JOIN eff_dir d ON a.merchant_code = d.merchant_code
  WHERE length(d.category) <= 255 AND length(d.merchant_name) <= 255
), totals AS (
  SELECT customer_id, category, month, year, sum(amount) AS spent, count(*) AS txn_count,
         max(seq) AS last_seq, arg_max(day, seq) AS pday, max(day) AS latest_day
  FROM categorised GROUP BY customer_id, category, month, year
), comparison AS (
  SELECT t.customer_id, t.category, t.month, t.year, t.spent::DOUBLE AS spent_amount,
         (b.monthly_budget::DOUBLE / day(last_day(t.pday))::DOUBLE)
           * (CASE WHEN DATE '{as_of}' < t.pday THEN day(DATE '{as_of}') ELSE day(t.pday) END)::DOUBLE AS budget,
         b.monthly_budget::DOUBLE AS actual_monthly_budget, t.pday, t.latest_day, b.monthly_budget AS mb
  FROM totals t JOIN {budgets} b ON t.customer_id = b.customer_id AND t.category = b.category
), compared AS (
  SELECT *, CASE WHEN spent_amount > budget THEN 'OVERSPENT' ELSE 'UNDERSPENT' END AS flag FROM comparison
)
"""


COMPARISON_COLS = "customer_id, category, month, year, spent_amount, budget, actual_monthly_budget, flag"


def _money(x: str) -> str:
    return f"TRY_CAST(TRY_CAST(({x}) AS VARCHAR) AS DECIMAL(38,2))::VARCHAR"


def _message(prefix: str = "") -> str:
    p = prefix
    return (f"CASE WHEN {p}flag = 'OVERSPENT' THEN 'You have overspent by ' || {_money(f'{p}spent_amount - {p}budget')}"
            f" || ' in ' || {p}category || ' for ' || upper(strftime(make_date(2000, {p}month, 1), '%B')) || '.'"
            f" ELSE 'Great job! You saved ' || {_money(f'{p}budget - {p}spent_amount')}"
            f" || ' in ' || {p}category || ' for ' || upper(strftime(make_date(2000, {p}month, 1), '%B')) || '.' END")


def _versions() -> str:
    return """
, dir_versions AS (
  SELECT merchant_code, category, merchant_name, seq AS valid_from,
         lead(seq) OVER (PARTITION BY merchant_code ORDER BY seq) AS valid_to
  FROM merchant_updates
  UNION ALL
  SELECT b.merchant_code, b.category, b.merchant_name, NULL::BIGINT,
         (SELECT min(seq) FROM merchant_updates u WHERE u.merchant_code = b.merchant_code)
  FROM base_dir b
), budget_versions AS (
  SELECT customer_id, category, monthly_budget, seq AS valid_from,
         lead(seq) OVER (PARTITION BY customer_id, category ORDER BY seq) AS valid_to,
         row_number() OVER (PARTITION BY customer_id, category ORDER BY seq) = 1 AS is_first
  FROM budget_updates
  UNION ALL
  SELECT b.customer_id, b.category, b.monthly_budget, NULL::BIGINT,
         (SELECT min(seq) FROM budget_updates u WHERE u.customer_id = b.customer_id AND u.category = b.category),
         false
  FROM base_budget b
), categorised_at_arrival AS (
  SELECT a.transaction_id, a.customer_id, v.category, a.merchant_code, v.merchant_name,
         a.transaction_desc, a.cents AS amount, a.amount_type, a.ts, false AS processed, a.seq,
         a.day, month(a.day) AS month, year(a.day) AS year
  FROM accepted a JOIN dir_versions v ON a.merchant_code = v.merchant_code
   AND (v.valid_from IS NULL OR v.valid_from <= a.seq) AND (v.valid_to IS NULL OR a.seq < v.valid_to)
  WHERE length(v.category) <= 255 AND length(v.merchant_name) <= 255
)
"""


CATEGORISED_COLS = ("transaction_id, customer_id, category, merchant_code, merchant_name, transaction_desc, "
                    "amount, amount_type, ts, processed, seq")
TXN_COLS = "transaction_id, customer_id, merchant_code, transaction_desc, amount, amount_type, ts, seq"


def _as_of_arrival(as_of: str = AS_OF) -> str:
    return f"""
, t AS (
  SELECT customer_id, category, month, year, sum(amount) AS spent, max(seq) AS last_seq,
         arg_max(day, seq) AS pday
  FROM categorised_at_arrival GROUP BY customer_id, category, month, year
), has_base AS (SELECT DISTINCT customer_id, category FROM base_budget),
bv AS (
  SELECT v.*, CASE WHEN v.is_first AND hb.customer_id IS NULL THEN NULL ELSE v.valid_from END AS starts_at
  FROM budget_versions v LEFT JOIN has_base hb ON v.customer_id = hb.customer_id AND v.category = hb.category
), c AS (
  SELECT t.customer_id, t.category, t.month, t.year, t.spent::DOUBLE AS spent_amount,
         (bv.monthly_budget::DOUBLE / day(last_day(t.pday))::DOUBLE)
           * (CASE WHEN DATE '{as_of}' < t.pday THEN day(DATE '{as_of}') ELSE day(t.pday) END)::DOUBLE AS budget,
         bv.monthly_budget::DOUBLE AS actual_monthly_budget
  FROM t JOIN bv ON t.customer_id = bv.customer_id AND t.category = bv.category
   AND (bv.starts_at IS NULL OR bv.starts_at <= t.last_seq) AND (bv.valid_to IS NULL OR t.last_seq < bv.valid_to)
)
"""


def _running(as_of: str = AS_OF) -> str:
    return f"""
, running AS (
  SELECT c.transaction_id, c.seq, c.customer_id, c.category, c.month, c.year, c.amount AS own,
         (sum(c.amount) OVER (PARTITION BY c.customer_id, c.category, c.year, c.month ORDER BY c.seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS spent_amount,
         (b.monthly_budget::DOUBLE / day(last_day(c.day))::DOUBLE)
           * (CASE WHEN DATE '{as_of}' < c.day THEN day(DATE '{as_of}') ELSE day(c.day) END)::DOUBLE AS budget,
         b.monthly_budget::DOUBLE AS actual_monthly_budget
  FROM categorised c JOIN eff_budget b ON c.customer_id = b.customer_id AND c.category = b.category
), running_flag AS (
  SELECT *, CASE WHEN spent_amount > budget THEN 'OVERSPENT' ELSE 'UNDERSPENT' END AS flag FROM running
)
"""


def queries(as_of: str = AS_OF, tz: str = TZ) -> dict[str, str]:
    """SQL statement per query name, for the given ``as_of`` and zone."""
    return {**spend_queries(as_of, tz), **feed_queries(), **table_queries(as_of, tz), **stream_queries(as_of, tz)}


def spend_queries(as_of: str = AS_OF, tz: str = TZ) -> dict[str, str]:
    v = _views(as_of, tz)
    vv = v + _versions()
    run = v + _running(as_of)
    return {
        "effective_merchant_directory": v + "SELECT merchant_code, category, merchant_name FROM eff_dir",
        "effective_budgets": v + "SELECT customer_id, category, monthly_budget FROM eff_budget",
        "peer_spend_comparison": v + """
SELECT customer_id, category, month, year, spent AS spent_amount, count(*) OVER peers - 1 AS peers,
       (rank() OVER (PARTITION BY category, month, year ORDER BY spent) - 1)::DOUBLE / nullif(count(*) OVER peers - 1, 0) AS share_below,
       median(spent::DOUBLE) OVER peers AS median_spend
FROM totals WINDOW peers AS (PARTITION BY category, month, year)""",
        "reconcile_transaction_outcomes": _views(as_of) + """
, fate AS (
  SELECT k.day, k.cents, CASE
      WHEN k.reason IS NOT NULL THEN 'rejected'
      WHEN d.merchant_code IS NULL THEN 'unknown_merchant'
      WHEN length(d.category) > 255 OR length(d.merchant_name) > 255 THEN 'rejected'
      WHEN b.customer_id IS NULL THEN 'unbudgeted'
      ELSE 'compared' END AS outcome
  FROM checked k LEFT JOIN eff_dir d ON k.merchant_code = d.merchant_code
  LEFT JOIN eff_budget b ON k.customer_id = b.customer_id AND d.category = b.category
)
SELECT day, outcome, count(*) AS txn_count, CASE WHEN outcome <> 'rejected' THEN sum(cents) END AS amount
FROM fate GROUP BY day, outcome
UNION ALL
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, 'copy', count(*) - count(DISTINCT seq), NULL
FROM card_txns GROUP BY day HAVING count(*) > count(DISTINCT seq)""",
        "validate_transactions": v + "SELECT seq, transaction_id, reason FROM checked WHERE reason IS NOT NULL",
        "categorise_transactions": v + f"SELECT {CATEGORISED_COLS} FROM categorised",
        "unknown_merchant_transactions": v + f"""
SELECT {TXN_COLS} FROM accepted a WHERE NOT EXISTS (SELECT 1 FROM eff_dir d WHERE d.merchant_code = a.merchant_code)""",
        "unbudgeted_backlog": v + """
SELECT transaction_id, customer_id, category, merchant_code, amount, ts, seq FROM categorised c
WHERE NOT EXISTS (SELECT 1 FROM eff_budget b WHERE b.customer_id = c.customer_id AND b.category = c.category)""",
        "monthly_spend": v + """
SELECT customer_id, category, month, year, spent AS spent_amount, txn_count, last_seq FROM totals""",
        "monthly_budget_comparison": v + f"SELECT {COMPARISON_COLS} FROM compared",
        "overspent_this_month": v + f"""
SELECT customer_id, category, spent_amount, budget, spent_amount - budget AS overspent_by FROM compared
WHERE flag = 'OVERSPENT' AND month = month(DATE '{as_of}') AND year = year(DATE '{as_of}')""",
        "budget_utilisation": v + """
SELECT customer_id, category, month, year,
       CASE WHEN actual_monthly_budget <> 0 THEN spent_amount / actual_monthly_budget END AS utilisation,
       CASE WHEN budget <> 0 THEN spent_amount / budget END AS prorated_utilisation
FROM compared""",
        "proration_day_drift": v + f"""
SELECT customer_id, category, month, year, day(pday) AS proration_day, day(latest_day) AS latest_day, flag,
       CASE WHEN spent_amount > (mb::DOUBLE / day(last_day(latest_day))::DOUBLE)
            * (CASE WHEN DATE '{as_of}' < latest_day THEN day(DATE '{as_of}') ELSE day(latest_day) END)::DOUBLE
            THEN 'OVERSPENT' ELSE 'UNDERSPENT' END AS flag_if_latest
FROM compared WHERE pday < latest_day""",
        "deduplicate_transactions": f"""
SELECT {TXN_COLS} FROM card_txns WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1""",
        "duplicate_transaction_report": v + """
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT {'c': customer_id, 'm': merchant_code, 'd': transaction_desc, 'a': amount,
                       't': amount_type, 's': ts}) AS distinct_payloads,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM txn WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2""",
        "future_dated_transactions": v + f"""
SELECT seq, transaction_id, customer_id, ts, (day - DATE '{as_of}')::INTEGER AS days_ahead
FROM accepted WHERE day > DATE '{as_of}'""",
        "directory_conflicts": """
WITH d AS (SELECT DISTINCT category, merchant_name, merchant_code FROM merchant_directory),
c AS (SELECT merchant_code, count(*) AS versions, count(DISTINCT category) AS categories,
             arg_max(category, {'c': category, 'n': merchant_name}) AS chosen_category,
             arg_max(merchant_name, {'c': category, 'n': merchant_name}) AS chosen_name
      FROM d GROUP BY merchant_code HAVING count(*) >= 2)
SELECT c.*, EXISTS (SELECT 1 FROM merchant_updates u WHERE u.merchant_code = c.merchant_code) AS overridden
FROM c""",
        "merchant_directory_history": vv + """
SELECT merchant_code, category, merchant_name, valid_from, valid_to FROM dir_versions""",
        "budget_history": vv + """
SELECT customer_id, category, monthly_budget, valid_from, valid_to FROM budget_versions""",
        "categorise_as_of_arrival": vv + f"SELECT {CATEGORISED_COLS} FROM categorised_at_arrival",
        "recategorisation_impact": vv + """
SELECT c.seq, c.transaction_id, c.merchant_code, c.category AS category_at_arrival, d.category AS category_now
FROM categorised_at_arrival c JOIN eff_dir d ON c.merchant_code = d.merchant_code
WHERE c.category <> d.category""",
        "comparisons_as_of_arrival": vv + _as_of_arrival(as_of) + """
SELECT *, CASE WHEN spent_amount > budget THEN 'OVERSPENT' ELSE 'UNDERSPENT' END AS flag FROM c""",
        "running_budget_comparison": run + f"""
SELECT transaction_id, seq, {COMPARISON_COLS} FROM running_flag""",
        "transaction_verdicts": run + """
SELECT transaction_id, customer_id, category, own::DOUBLE AS amount, budget, flag AS status FROM running_flag""",
        "flag_flip_counts": run + """
, paired AS (
  SELECT *, lag(flag) OVER (PARTITION BY customer_id, category, year, month ORDER BY seq) AS prev_flag
  FROM running_flag)
SELECT customer_id, category, month, year, count(*) AS rows,
       sum(CASE WHEN prev_flag IS NOT NULL AND prev_flag <> flag THEN 1 ELSE 0 END) AS flips,
       arg_min(flag, seq) AS first_flag, arg_max(flag, seq) AS last_flag
FROM paired GROUP BY customer_id, category, month, year""",
        "customer_month_statement": v + """
, over AS (SELECT customer_id, month, year, count(*) AS n FROM compared WHERE flag = 'OVERSPENT'
           GROUP BY customer_id, month, year)
SELECT c.customer_id, c.month, c.year, sum(c.amount) AS total_spent, count(*) AS txn_count,
       count(DISTINCT c.category) AS categories, coalesce(any_value(o.n), 0) AS overspent_categories
FROM categorised c LEFT JOIN over o ON c.customer_id = o.customer_id AND c.month = o.month AND c.year = o.year
GROUP BY c.customer_id, c.month, c.year""",
        "category_month_totals": v + """
, over AS (SELECT category, month, year, count(*) AS n FROM compared WHERE flag = 'OVERSPENT'
           GROUP BY category, month, year)
SELECT c.category, c.month, c.year, sum(c.amount) AS spent, count(*) AS txn_count,
       count(DISTINCT c.customer_id) AS customers, coalesce(any_value(o.n), 0) AS overspent_customers
FROM categorised c LEFT JOIN over o ON c.category = o.category AND c.month = o.month AND c.year = o.year
GROUP BY c.category, c.month, c.year""",
        "top_merchants_by_spend": v + """
, s AS (SELECT category, month, year, merchant_code, sum(amount) AS spent, count(*) AS txn_count
        FROM categorised GROUP BY category, month, year, merchant_code),
r AS (SELECT *, row_number() OVER (PARTITION BY category, month, year ORDER BY spent DESC, merchant_code) AS rank
      FROM s)
SELECT r.category, r.month, r.year, r.rank::INTEGER AS rank, r.merchant_code, d.merchant_name, r.spent, r.txn_count
FROM r LEFT JOIN eff_dir d ON r.merchant_code = d.merchant_code WHERE r.rank <= 10""",
        "top_overspenders": v + """
, r AS (SELECT month, year, customer_id, category, spent_amount - budget AS overspent_by,
               row_number() OVER (PARTITION BY month, year ORDER BY spent_amount - budget DESC, customer_id, category) AS rank
        FROM compared WHERE flag = 'OVERSPENT')
SELECT month, year, rank::INTEGER AS rank, customer_id, category, overspent_by FROM r WHERE rank <= 100""",
        "unbudgeted_spend_summary": v + """
SELECT customer_id, category, month, year, sum(amount) AS spent, count(*) AS txn_count FROM categorised c
WHERE NOT EXISTS (SELECT 1 FROM eff_budget b WHERE b.customer_id = c.customer_id AND b.category = c.category)
GROUP BY customer_id, category, month, year""",
        "unknown_merchant_summary": v + """
SELECT merchant_code, count(*) AS txn_count, sum(cents) AS amount, count(DISTINCT customer_id) AS customers,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM accepted a WHERE NOT EXISTS (SELECT 1 FROM eff_dir d WHERE d.merchant_code = a.merchant_code)
GROUP BY merchant_code""",
        "merchant_directory_coverage": v + """
, k AS (SELECT a.*, EXISTS (SELECT 1 FROM eff_dir d WHERE d.merchant_code = a.merchant_code) AS known FROM accepted a)
SELECT month(day) AS month, year(day) AS year, count(*) AS txn_count,
       sum(CASE WHEN known THEN 1 ELSE 0 END) AS known_count, sum(cents) AS spent,
       sum(CASE WHEN known THEN cents END) AS known_spent,
       sum(CASE WHEN known THEN 1 ELSE 0 END) / count(*) AS known_share
FROM k GROUP BY month(day), year(day)""",
        "daily_category_spend": v + """
SELECT category, day, sum(amount) AS spent, count(*) AS txn_count, count(DISTINCT customer_id) AS customers
FROM categorised GROUP BY category, day""",
        "spend_by_amount_type": v + """
SELECT category, month, year, amount_type, sum(amount) AS spent, count(*) AS txn_count,
       sum(CASE WHEN amount < 0 THEN 1 ELSE 0 END) AS negative_count
FROM categorised GROUP BY category, month, year, amount_type""",
        "month_over_month_spend": v + """
SELECT t.customer_id, t.category, t.month, t.year, t.spent AS spent_amount, p.spent AS previous_spent,
       t.spent - p.spent AS change
FROM totals t LEFT JOIN totals p ON t.customer_id = p.customer_id AND t.category = p.category
 AND p.year * 12 + p.month = t.year * 12 + t.month - 1""",
        "unused_budgets": v + f"""
SELECT customer_id, category, monthly_budget FROM eff_budget b WHERE NOT EXISTS (
  SELECT 1 FROM categorised c WHERE c.customer_id = b.customer_id AND c.category = b.category
   AND c.month = month(DATE '{as_of}') AND c.year = year(DATE '{as_of}'))""",
        "late_data_restatement": v + """
, flagged AS (
  SELECT c.*, EXISTS (SELECT 1 FROM categorised e WHERE e.customer_id = c.customer_id AND e.category = c.category
                      AND e.seq < c.seq AND e.year * 12 + e.month > c.year * 12 + c.month) AS late
  FROM categorised c)
SELECT customer_id, category, month, year, sum(CASE WHEN late THEN 1 ELSE 0 END) AS late_rows,
       sum(CASE WHEN late THEN amount ELSE 0 END) AS late_amount, sum(amount) AS spent_amount
FROM flagged GROUP BY customer_id, category, month, year HAVING sum(CASE WHEN late THEN 1 ELSE 0 END) > 0""",
        "merchant_code_variants": v + """
, raw AS (SELECT merchant_code AS raw_code, count(*) AS txn_count FROM txn t
          WHERE merchant_code IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM eff_dir d WHERE d.merchant_code = t.merchant_code)
          GROUP BY merchant_code)
SELECT r.raw_code, min(d.merchant_code) AS matched_code, any_value(r.txn_count) AS txn_count
FROM raw r JOIN eff_dir d
  ON upper(regexp_replace(r.raw_code, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))
   = upper(regexp_replace(d.merchant_code, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))
GROUP BY r.raw_code""",
        "overspend_streaks": v + """
, m AS (SELECT customer_id, category, year * 12 + month - 1 AS mi, flag FROM compared),
o AS (SELECT customer_id, category, mi,
             mi - row_number() OVER (PARTITION BY customer_id, category ORDER BY mi) AS grp
      FROM m WHERE flag = 'OVERSPENT'),
runs AS (SELECT customer_id, category, grp, count(*) AS len, min(mi) AS s, max(mi) AS e
         FROM o GROUP BY customer_id, category, grp),
best AS (SELECT customer_id, category, len AS longest_run, s FROM runs
         QUALIFY row_number() OVER (PARTITION BY customer_id, category ORDER BY len DESC, s) = 1),
lastm AS (SELECT customer_id, category, max(mi) AS lm FROM m GROUP BY customer_id, category)
SELECT b.customer_id, b.category, b.longest_run::INTEGER AS longest_run,
       make_date((b.s // 12)::INTEGER, (b.s % 12 + 1)::INTEGER, 1) AS longest_start,
       coalesce((SELECT r.len FROM runs r WHERE r.customer_id = b.customer_id AND r.category = b.category
                 AND r.e = l.lm), 0)::INTEGER AS latest_run
FROM best b JOIN lastm l ON b.customer_id = l.customer_id AND b.category = l.category""",
    }


def _feed(topic: str, fields: list[tuple[str, str, str]], lead: str = "WITH") -> str:
    """Messages of one topic, once per key, with a flag for decodable ones."""
    types = {"string": "('VARCHAR')", "number": "('BIGINT', 'UBIGINT', 'DOUBLE')", "integer": "('BIGINT', 'UBIGINT')"}
    checks = " AND ".join(f"coalesce(json_type(j, '$.{name}') IN {types[kind]}, false)" for name, kind, _ in fields)
    return f"""
{lead} m AS (
  SELECT * FROM txn_feed WHERE topic = '{topic}'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
), p AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM m
), d AS (
  SELECT *, coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT' AND {checks}, false) AS ok FROM p
)
"""


def _extract(fields: list[tuple[str, str, str]]) -> str:
    out = []
    for name, kind, col in fields:
        if kind == "string":
            out.append(f"json_extract_string(j, '$.{name}') AS {col}")
        elif kind == "number":
            out.append(f"json_extract(j, '$.{name}')::DOUBLE AS {col}")
        else:
            out.append(f"epoch_ms(json_extract(j, '$.{name}')::BIGINT) AS {col}")
    return ", ".join(out)


TXN_FIELDS = [("transactionId", "string", "transaction_id"), ("customerId", "string", "customer_id"),
              ("merchantCode", "string", "merchant_code"), ("transactionDesc", "string", "transaction_desc"),
              ("amount", "number", "amount"), ("amountType", "string", "amount_type"),
              ("timestamp", "integer", "ts")]
CATEGORY_FIELDS = [("category", "string", "category"), ("merchantName", "string", "merchant_name"),
                   ("merchantCode", "string", "merchant_code")]
BUDGET_FIELDS = [("customerId", "string", "customer_id"), ("category", "string", "category"),
                 ("monthlyBudget", "number", "monthly_budget")]


def feed_queries() -> dict[str, str]:
    return {
        "ingest_transaction_feed": _feed("transactions", TXN_FIELDS)
        + f'SELECT {_extract(TXN_FIELDS)}, "partition", "offset" FROM d WHERE ok',
        "ingest_category_feed": _feed("categories", CATEGORY_FIELDS)
        + f'SELECT {_extract(CATEGORY_FIELDS)}, "partition", "offset", "timestamp" FROM d WHERE ok',
        "ingest_budget_feed": _feed("categories-budget", BUDGET_FIELDS)
        + f'SELECT {_extract(BUDGET_FIELDS)}, "partition", "offset", "timestamp" FROM d WHERE ok',
        "feed_lag_by_day": _feed("transactions", TXN_FIELDS) + f"""
, r AS (SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS day,
               trunc((epoch_ms("timestamp") - json_extract(j, '$.timestamp')::BIGINT) / 1000.0)::BIGINT AS lag
        FROM d WHERE ok)
SELECT day, count(*) AS messages, max(lag) AS max_lag_seconds,
       sum(CASE WHEN lag > 3600 THEN 1 ELSE 0 END) AS over_hour, sum(CASE WHEN lag < 0 THEN 1 ELSE 0 END) AS future
FROM r GROUP BY day""",
        "reject_summary": _views() + _feed("transactions", TXN_FIELDS, lead=",") + """
, u AS (
  SELECT 'card_txns' AS source, (ts AT TIME ZONE 'UTC')::DATE AS day, reason FROM checked WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'txn_feed', ("timestamp" AT TIME ZONE 'UTC')::DATE, 'undecodable' FROM d WHERE NOT ok
)
SELECT source, day, reason, count(*) AS rejected FROM u GROUP BY source, day, reason""",
    }


CUT = "(SELECT (min(seq) + max(seq)) // 2 FROM card_txns)"
FIRST_WRITE = "TIMESTAMP '2025-01-01 00:00:00'"
SECOND_WRITE = "TIMESTAMP '2025-01-02 00:00:00'"
KEY_MATCH = "a.customer_id = b.customer_id AND a.category = b.category AND a.month = b.month AND a.year = b.year"


def _compared(as_of: str, tz: str, txn_filter: str = "TRUE", budgets: str = "eff_budget",
              extra: str = "") -> str:
    return f"({_views(as_of, tz, txn_filter, budgets)} SELECT {COMPARISON_COLS}{extra} FROM compared)"


def table_queries(as_of: str = AS_OF, tz: str = TZ) -> dict[str, str]:
    v = _views(as_of, tz)
    msg = ", " + _message() + " AS insight_message"
    before = _compared(as_of, tz, f"seq < {CUT}")
    after = _compared(as_of, tz)
    return {
        "backfill_budget_comparisons": v + f"SELECT {COMPARISON_COLS}{msg} FROM compared",
        "incremental_categorisation": v + f"SELECT {CATEGORISED_COLS} FROM categorised",
        "upsert_budget_comparisons": f"""
SELECT a.*, CASE WHEN EXISTS (SELECT 1 FROM {before} b WHERE {KEY_MATCH}) THEN {FIRST_WRITE}
                 ELSE {SECOND_WRITE} END AS created_at
FROM {after} a""",
        "upsert_customer_insights": f"""
SELECT a.customer_id, a.category, a.month, a.year, a.insight_message,
       CASE WHEN EXISTS (SELECT 1 FROM {before} b WHERE {KEY_MATCH}) THEN {FIRST_WRITE}
            ELSE {SECOND_WRITE} END AS created_at
FROM {_compared(as_of, tz, extra=msg)} a""",
        "changed_comparison_keys": f"""
SELECT a.customer_id, a.category, a.month, a.year,
       CASE WHEN b.flag IS NULL THEN 'new' ELSE 'changed' END AS change, a.flag, b.flag AS old_flag
FROM {after} a LEFT JOIN {before} b ON {KEY_MATCH}
WHERE b.flag IS NULL OR a.spent_amount <> b.spent_amount OR a.budget <> b.budget
   OR a.actual_monthly_budget <> b.actual_monthly_budget OR a.flag <> b.flag""",
        "refresh_comparisons_for_budget_edits": f"""
SELECT a.*, CASE WHEN EXISTS (SELECT 1 FROM {_compared(as_of, tz, budgets='base_budget')} b WHERE {KEY_MATCH})
                 THEN {FIRST_WRITE} ELSE {SECOND_WRITE} END AS created_at
FROM {after} a""",
        "mark_processed_transactions": v + f"""
SELECT seq, transaction_id, customer_id, category,
       transaction_id IN (SELECT c.transaction_id FROM categorised c JOIN eff_budget b
                          ON c.customer_id = b.customer_id AND c.category = b.category
                          WHERE c.seq < {CUT}) AS processed
FROM categorised""",
    }


def stream_queries(as_of: str = AS_OF, tz: str = TZ) -> dict[str, str]:
    q = spend_queries(as_of, tz)
    vv = _views(as_of, tz) + _versions()
    latest = "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1"
    return {
        "live_transaction_corrections": _views(as_of, tz, counting=latest) + _versions() + _as_of_arrival(as_of) + f"""
, flagged AS (SELECT *, CASE WHEN spent_amount > budget THEN 'OVERSPENT' ELSE 'UNDERSPENT' END AS flag FROM c)
SELECT *, {_message()} AS insight_message FROM flagged""",
        "spend_tracker_stream": q["comparisons_as_of_arrival"],
        "spend_tracker_restart": q["comparisons_as_of_arrival"],
        "live_budget_tracking_stream": q["comparisons_as_of_arrival"],
        "live_categorisation_stream": q["categorise_as_of_arrival"],
        "backlog_release_stream": vv + _as_of_arrival(as_of) + """
, first_row AS (
  SELECT customer_id, category, month, year, min(seq) AS first_seq FROM categorised_at_arrival
  GROUP BY customer_id, category, month, year
), first_budget AS (
  SELECT customer_id, category, min(seq) AS released_by FROM budget_updates u
  WHERE NOT EXISTS (SELECT 1 FROM budget_plans p WHERE p.customer_id = u.customer_id AND p.category = u.category)
  GROUP BY customer_id, category
)
SELECT c.customer_id, c.category, c.month, c.year, c.spent_amount, c.budget,
       CASE WHEN c.spent_amount > c.budget THEN 'OVERSPENT' ELSE 'UNDERSPENT' END AS flag, f.released_by
FROM c JOIN first_row r ON c.customer_id = r.customer_id AND c.category = r.category AND c.month = r.month
 AND c.year = r.year
JOIN first_budget f ON c.customer_id = f.customer_id AND c.category = f.category
WHERE r.first_seq < f.released_by""",
        "overspend_alert_stream": vv + _as_of_arrival(as_of) + f"""
, spent_so_far AS (
  SELECT *, (sum(amount) OVER (PARTITION BY customer_id, category, month, year ORDER BY seq))::DOUBLE AS spent_amount
  FROM categorised_at_arrival
), judged AS (
  SELECT r.*, (b.monthly_budget::DOUBLE / day(last_day(r.day))::DOUBLE)
           * (CASE WHEN DATE '{as_of}' < r.day THEN day(DATE '{as_of}') ELSE day(r.day) END)::DOUBLE AS budget
  FROM spent_so_far r JOIN bv b ON r.customer_id = b.customer_id AND r.category = b.category
   AND (b.starts_at IS NULL OR b.starts_at <= r.seq) AND (b.valid_to IS NULL OR r.seq < b.valid_to)
)
SELECT customer_id, category, month, year, seq, transaction_id, spent_amount, budget FROM judged WHERE spent_amount > budget
QUALIFY row_number() OVER (PARTITION BY customer_id, category, month, year ORDER BY seq) = 1""",
    }


STAMP = "2025-01-01 00:00:00"


def declared_queries(as_of: str = AS_OF, tz: str = TZ, min_amount: float = 500.0) -> dict[str, str]:
    """Outputs that carry a creation time, stated for the fixed time STAMP."""
    v = _views(as_of, tz)
    stamp_text = "'2025-01-01T00:00:00Z'"
    msg = _message()
    return {
        "content_insights": v + f"""
SELECT c.customer_id, c.category, {_message("c.")} AS message, k.content_id, {stamp_text} AS timestamp
FROM compared c LEFT JOIN content_catalogue k ON k.category = c.category AND k.flag = c.flag""",
        "discount_offers": v + f"""
, latest AS (SELECT customer_id, category, arg_max(flag, year * 12 + month) AS flag FROM compared
             GROUP BY customer_id, category)
SELECT l.customer_id, l.category, o.discount, o.content_id, {stamp_text} AS timestamp
FROM latest l JOIN offer_catalogue o ON o.category = l.category WHERE l.flag = 'OVERSPENT'""",
        "high_value_transaction_insights": v + f"""
, p AS (
  SELECT customer_id, category, amount_type, amount, 'DAILY' AS time_period, day AS period_date FROM categorised
  WHERE amount_type IN ('DEBIT', 'CREDIT')
  UNION ALL
  SELECT customer_id, category, amount_type, amount, 'MONTHLY', date_trunc('month', day)::DATE FROM categorised
  WHERE amount_type IN ('DEBIT', 'CREDIT')
  UNION ALL
  SELECT customer_id, category, amount_type, amount, 'YEARLY', date_trunc('year', day)::DATE FROM categorised
  WHERE amount_type IN ('DEBIT', 'CREDIT')
), top AS (
  SELECT customer_id, category, amount_type AS transaction_type, time_period, period_date, max(amount) AS top
  FROM p GROUP BY ALL HAVING max(amount) >= {min_amount}
)
SELECT customer_id, category, transaction_type, top::DOUBLE AS transaction_amount, time_period, period_date,
       'Your largest ' || lower(transaction_type) || ' in ' || category || ' '
       || CASE time_period WHEN 'DAILY' THEN 'on ' || strftime(period_date, '%Y-%m-%d')
                           WHEN 'MONTHLY' THEN 'in ' || strftime(period_date, '%B %Y')
                           ELSE 'in ' || year(period_date)::VARCHAR END
       || ' was ' || top::VARCHAR || '.' AS insight_message,
       DATE '{STAMP[:10]}' AS created_at
FROM top""",
    }
