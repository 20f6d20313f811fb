-- Common table expressions shared by the reference queries (DuckDB). The yearly extract tables
-- are combined by column name with their fiscal year; attribute values are stacked one row per
-- ticket and attribute; dictionaries number each attribute's distinct values from 0, null
-- first, then byte order.
tickets AS (
  SELECT 2021 AS fiscal_year, * FROM summons_fy2021
  UNION ALL BY NAME SELECT 2022 AS fiscal_year, * FROM summons_fy2022
  UNION ALL BY NAME SELECT 2023 AS fiscal_year, * FROM summons_fy2023
),
long_values AS (
  SELECT fiscal_year, summons_number, 'vehicle_make' AS attribute, vehicle_make AS value FROM tickets
  UNION ALL SELECT fiscal_year, summons_number, 'vehicle_body_type', vehicle_body_type FROM tickets
  UNION ALL SELECT fiscal_year, summons_number, 'issuing_agency', issuing_agency FROM tickets
  UNION ALL SELECT fiscal_year, summons_number, 'vehicle_expiration_date', vehicle_expiration_date FROM tickets
  UNION ALL SELECT fiscal_year, summons_number, 'plate_type', plate_type FROM tickets
  UNION ALL SELECT fiscal_year, summons_number, 'street_name', street_name FROM tickets
  UNION ALL SELECT fiscal_year, summons_number, 'intersecting_street', intersecting_street FROM tickets
  UNION ALL SELECT fiscal_year, summons_number, 'vehicle_color', vehicle_color FROM tickets
  UNION ALL SELECT fiscal_year, summons_number, 'vehicle_year', vehicle_year FROM tickets
  UNION ALL SELECT fiscal_year, summons_number, 'violation_description', violation_description FROM tickets
),
dictionary AS (
  SELECT attribute, value,
         (row_number() OVER (PARTITION BY attribute ORDER BY value ASC NULLS FIRST) - 1)::BIGINT AS id
  FROM (SELECT DISTINCT attribute, value FROM long_values) d
),
training_dictionary AS (
  SELECT attribute, value,
         (row_number() OVER (PARTITION BY attribute ORDER BY value ASC NULLS FIRST) - 1)::BIGINT AS id
  FROM (SELECT DISTINCT attribute, value FROM long_values WHERE fiscal_year < 2023) d
),
encoded AS (
  SELECT t.* EXCLUDE (vehicle_make, vehicle_body_type, issuing_agency, vehicle_expiration_date, plate_type,
                      street_name, intersecting_street, vehicle_color, vehicle_year, violation_description),
         coalesce(d0.id, -1) AS vehicle_make, coalesce(d1.id, -1) AS vehicle_body_type,
         coalesce(d2.id, -1) AS issuing_agency, coalesce(d3.id, -1) AS vehicle_expiration_date,
         coalesce(d4.id, -1) AS plate_type, coalesce(d5.id, -1) AS street_name,
         coalesce(d6.id, -1) AS intersecting_street, coalesce(d7.id, -1) AS vehicle_color,
         coalesce(d8.id, -1) AS vehicle_year, coalesce(d9.id, -1) AS violation_description
  FROM tickets t
  LEFT JOIN dictionary d0 ON d0.attribute = 'vehicle_make' AND d0.value IS NOT DISTINCT FROM t.vehicle_make
  LEFT JOIN dictionary d1 ON d1.attribute = 'vehicle_body_type' AND d1.value IS NOT DISTINCT FROM t.vehicle_body_type
  LEFT JOIN dictionary d2 ON d2.attribute = 'issuing_agency' AND d2.value IS NOT DISTINCT FROM t.issuing_agency
  LEFT JOIN dictionary d3 ON d3.attribute = 'vehicle_expiration_date' AND d3.value IS NOT DISTINCT FROM t.vehicle_expiration_date
  LEFT JOIN dictionary d4 ON d4.attribute = 'plate_type' AND d4.value IS NOT DISTINCT FROM t.plate_type
  LEFT JOIN dictionary d5 ON d5.attribute = 'street_name' AND d5.value IS NOT DISTINCT FROM t.street_name
  LEFT JOIN dictionary d6 ON d6.attribute = 'intersecting_street' AND d6.value IS NOT DISTINCT FROM t.intersecting_street
  LEFT JOIN dictionary d7 ON d7.attribute = 'vehicle_color' AND d7.value IS NOT DISTINCT FROM t.vehicle_color
  LEFT JOIN dictionary d8 ON d8.attribute = 'vehicle_year' AND d8.value IS NOT DISTINCT FROM t.vehicle_year
  LEFT JOIN dictionary d9 ON d9.attribute = 'violation_description' AND d9.value IS NOT DISTINCT FROM t.violation_description
),
folds AS (
  SELECT *, (('0x' || substr(md5('12345:' || summons_number::VARCHAR), 1, 8))::BIGINT % 8)::INTEGER AS fold
  FROM tickets WHERE fiscal_year < 2023
),
libsvm_trimmed AS (
  SELECT line_no, trim(line, ' 	' || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM libsvm_lines
),
libsvm_parsed AS (
  SELECT line_no, t,
         TRY_CAST(regexp_extract_all(t, '[ \t]([0-9]+):', 1) AS INTEGER[]) AS idx,
         TRY_CAST(regexp_extract_all(t, ':([^ \t]+)', 1) AS DOUBLE[]) AS vals
  FROM libsvm_trimmed
  WHERE t IS NOT NULL AND t <> '' AND NOT starts_with(t, '#')
    AND regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?([ \t]+[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)*')
),
libsvm_points AS (
  SELECT line_no, string_split_regex(t, '[ \t]+')[1]::DOUBLE AS label,
         list_transform(range(1, 41), lambda i: coalesce(vals[list_position(idx, i)], 0.0)) AS features
  FROM libsvm_parsed
  WHERE len(list_filter(idx, lambda x: x IS NULL)) = 0
    AND coalesce(list_min(idx) >= 1 AND list_max(idx) <= 40, true)
    AND idx = list_sort(idx) AND len(list_distinct(idx)) = len(idx)
)
