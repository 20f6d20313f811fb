stacked AS (
  SELECT attribute, value FROM long_values
  UNION ALL SELECT 'plate_id', plate_id FROM tickets
),
counts AS (SELECT attribute, value, count(*)::BIGINT AS n FROM stacked WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY n DESC, value ASC) AS r FROM counts)
SELECT attribute, value, n AS approx_rows FROM ranked WHERE r <= 10
