expected AS (
  SELECT attribute, value, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS p
  FROM long_values WHERE fiscal_year < 2023 GROUP BY attribute, value
),
arrived AS (
  FROM (SELECT date_trunc('week', extracted_at)::DATE AS week_start, * FROM tickets WHERE fiscal_year = 2023)
  UNPIVOT INCLUDE NULLS (value FOR attribute IN (
    vehicle_make, vehicle_body_type, issuing_agency, vehicle_expiration_date, plate_type, street_name,
    intersecting_street, vehicle_color, vehicle_year, violation_description))
),
observed AS (
  SELECT week_start, attribute, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY week_start, attribute) AS q
  FROM arrived GROUP BY week_start, attribute, value
),
weeks AS (SELECT week_start, attribute, sum(n)::BIGINT AS n_rows FROM observed GROUP BY ALL),
compared AS (
  SELECT w.week_start, e.attribute, e.p, coalesce(o.q, 0) AS q
  FROM weeks w JOIN expected e USING (attribute)
  LEFT JOIN observed o ON o.week_start = w.week_start AND o.attribute = e.attribute AND o.value IS NOT DISTINCT FROM e.value
  UNION ALL
  SELECT o.week_start, o.attribute, NULL, o.q FROM observed o
  WHERE NOT EXISTS (SELECT 1 FROM expected e WHERE e.attribute = o.attribute AND e.value IS NOT DISTINCT FROM o.value)
)
SELECT week_start, attribute, any_value(n_rows) AS n_rows, sum(abs(coalesce(p, 0) - q)) / 2 AS total_variation,
       coalesce(sum(q) FILTER (p IS NULL), 0) AS unseen_share
FROM compared JOIN weeks USING (week_start, attribute)
GROUP BY week_start, attribute
