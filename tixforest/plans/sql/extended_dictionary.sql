new_values AS (
  SELECT DISTINCT l.attribute, l.value FROM long_values l
  WHERE l.fiscal_year = 2023
    AND NOT EXISTS (SELECT 1 FROM training_dictionary d WHERE d.attribute = l.attribute AND d.value IS NOT DISTINCT FROM l.value)
),
sizes AS (SELECT attribute, count(*) AS n FROM training_dictionary GROUP BY attribute)
SELECT attribute, value, id, 2022 AS added_in FROM training_dictionary
UNION ALL
SELECT v.attribute, v.value,
       (coalesce(s.n, 0) + row_number() OVER (PARTITION BY v.attribute ORDER BY v.value ASC NULLS FIRST) - 1)::BIGINT,
       2023
FROM new_values v LEFT JOIN sizes s USING (attribute)
