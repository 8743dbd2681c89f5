-- Per grade and month of age: closed loans still open, lost and repaid, and the shares lost and repaid by then.
WITH l AS (
    SELECT grade, lower(outcome) NOT LIKE '%fully paid%' OR lower(outcome) LIKE '%default%' OR lower(outcome) LIKE '%charged off%' AS lost,
           datediff('month', strptime('01-' || issue_date, '%d-%b-%Y')::DATE, outcome_date) AS age
    FROM closed_loans
    WHERE regexp_full_match(issue_date, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
      AND (lower(outcome) LIKE '%fully paid%' OR lower(outcome) LIKE '%default%' OR lower(outcome) LIKE '%charged off%')
),
g AS (SELECT grade, unnest(range(max(age) + 1)) AS age FROM l WHERE age >= 0 GROUP BY grade)
SELECT g.grade, g.age::INT AS age_months, count(*) FILTER (l.age >= g.age) AS open_loans,
       count(*) FILTER (l.age = g.age AND lost) AS lost_loans, count(*) FILTER (l.age = g.age AND NOT lost) AS repaid_loans,
       count(*) FILTER (l.age <= g.age AND lost) / count(*) AS lost_share, count(*) FILTER (l.age <= g.age AND NOT lost) / count(*) AS repaid_share
FROM g JOIN l ON l.grade IS NOT DISTINCT FROM g.grade AND l.age >= 0
GROUP BY ALL
