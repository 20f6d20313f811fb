dated AS (
  SELECT fiscal_year, summons_number,
         CASE WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN try_strptime(issue_date, '%m/%d/%Y')::DATE END AS d
  FROM tickets
),
kinds AS (
  SELECT *, CASE WHEN d IS NULL THEN 'invalid'
                 WHEN d < make_date(fiscal_year - 1, 7, 1) THEN 'early'
                 WHEN d > make_date(fiscal_year, 6, 30) THEN 'after'
                 ELSE 'in_year' END AS kind
  FROM dated
)
SELECT fiscal_year::INTEGER AS fiscal_year, kind, count(*)::BIGINT AS n_rows,
       count(DISTINCT summons_number)::BIGINT AS n_tickets, min(d) AS min_issue_date, max(d) AS max_issue_date
FROM kinds GROUP BY fiscal_year, kind
