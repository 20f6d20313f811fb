per_year AS (
  SELECT attribute, fiscal_year, value, count(*)::BIGINT AS n_rows FROM long_values GROUP BY ALL
),
both_levels AS (
  SELECT * FROM per_year
  UNION ALL SELECT attribute, 0, value, sum(n_rows)::BIGINT FROM per_year GROUP BY attribute, value
),
totals AS (
  SELECT fiscal_year, count(*) AS n_total FROM tickets GROUP BY fiscal_year
  UNION ALL SELECT 0, count(*) FROM tickets
)
SELECT b.attribute, b.fiscal_year::INTEGER AS fiscal_year, b.value, b.n_rows, b.n_rows / t.n_total AS share
FROM both_levels b JOIN totals t USING (fiscal_year)
