"""DuckDB SQL for the ``history`` result, using correlated subqueries per impression."""

_EVENTS = (
    "SELECT count(DISTINCT id_event) FROM offer_events e WHERE e.received_at < i.id4"
)
_PAYMENTS = "FROM payments p WHERE p.id2 = i.id2 AND p.posted_on < i.id4::DATE"

IMPRESSION_HISTORY = f"""
WITH payments AS (SELECT DISTINCT * FROM card_transactions)
SELECT source, id1, id2, id3, id4,
    ({_EVENTS} AND e.id2 = i.id2) AS customer_shown,
    ({_EVENTS} AND e.id2 = i.id2 AND e.clicked_at < i.id4) AS customer_clicked,
    ({_EVENTS} AND e.id3 = i.id3) AS offer_shown,
    ({_EVENTS} AND e.id3 = i.id3 AND e.clicked_at < i.id4) AS offer_clicked,
    (SELECT count(*) {_PAYMENTS}) AS n_payments,
    coalesce((SELECT sum(amount) {_PAYMENTS}), 0)::DOUBLE AS spend,
    coalesce(
        (SELECT sum(amount) {_PAYMENTS}
         AND lower(trim(p.industry, ' ')) = lower(trim(o.industry, ' '))), 0
    )::DOUBLE AS industry_spend
FROM (
    SELECT 'train' AS source, id1, id2, id3, id4 FROM train_data
    UNION ALL SELECT 'test', id1, id2, id3, id4 FROM test_data
) i LEFT JOIN offer_metadata o USING (id3)
"""
