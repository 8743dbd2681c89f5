-- Expected loans per state for the next twelve months, from the moves between successive months of the status feed.
WITH RECURSIVE names AS (
    SELECT unnest(['fully paid', 'current', 'in grace period', 'late (16-30 days)', 'late (31-120 days)', 'charged off', 'default']) AS state, unnest(range(7)) AS place
),
m AS (
    SELECT DISTINCT ON (update_id) * FROM status_updates
    ORDER BY update_id, received_at NULLS FIRST, loan_id NULLS FIRST, reported_at NULLS FIRST, loan_status NULLS FIRST,
             payment_amount NULLS FIRST, total_payment_received NULLS FIRST, next_payment_date NULLS FIRST
),
told AS (
    SELECT loan_id, reported_at, update_id, (SELECT arg_min(state, place) FROM names WHERE contains(lower(loan_status), state)) AS state FROM m
),
monthly AS (
    SELECT DISTINCT ON (loan_id, month) loan_id, date_trunc('month', reported_at)::DATE AS month, state
    FROM told WHERE state IS NOT NULL ORDER BY loan_id, month, reported_at DESC, update_id DESC
),
moves AS (
    SELECT a.state AS s, b.state AS t, count(*) AS n FROM monthly a JOIN monthly b ON b.loan_id = a.loan_id AND b.month = a.month + INTERVAL 1 MONTH
    WHERE a.state NOT IN ('fully paid', 'charged off', 'default') GROUP BY ALL
),
chances AS (
    SELECT s, t, n / sum(n) OVER (PARTITION BY s) AS p FROM moves
    UNION ALL SELECT state, state, 1 FROM names WHERE state NOT IN (SELECT s FROM moves)
),
latest AS (SELECT loan_id, arg_max(state, month) AS state FROM monthly GROUP BY loan_id),
lb AS (SELECT DISTINCT * FROM loan_book),
now AS (
    SELECT coalesce(latest.state, (SELECT arg_min(state, place) FROM names WHERE contains(lower(lb.loan_status), state))) AS state
    FROM lb LEFT JOIN latest USING (loan_id) WHERE lb.loan_id IN (SELECT loan_id FROM lb GROUP BY loan_id HAVING count(*) = 1)
),
ahead AS (
    SELECT 0 AS k, names.state, count(now.state)::DOUBLE AS loans FROM names LEFT JOIN now ON now.state = names.state GROUP BY ALL
    UNION ALL
    SELECT k + 1, names.state, sum(CASE WHEN t = names.state THEN loans * p ELSE 0 END) FROM ahead JOIN chances ON s = ahead.state CROSS JOIN names
    WHERE k < 12 GROUP BY k, names.state
)
SELECT k AS months_ahead, state, loans AS expected_loans FROM ahead
