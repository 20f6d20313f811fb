cells AS (
  SELECT generate_subscripts(features, 1) AS slot, unnest(features) AS value FROM libsvm_points
),
slot_counts AS (SELECT slot, count(DISTINCT value) AS n FROM cells GROUP BY slot),
categorical AS (
  SELECT DISTINCT c.slot, c.value FROM cells c JOIN slot_counts s USING (slot) WHERE s.n <= 4
)
SELECT slot::INTEGER AS slot, true AS categorical, value,
       (row_number() OVER (PARTITION BY slot ORDER BY value <> 0.0, value) - 1)::INTEGER AS category_index
FROM categorical
UNION ALL
SELECT slot::INTEGER, false, NULL::DOUBLE, NULL::INTEGER FROM slot_counts WHERE n > 4
