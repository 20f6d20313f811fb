seen AS (
  SELECT * FROM tickets WHERE plate_id <> '000UNK0' AND registration_state IS NOT NULL
),
first_rows AS (
  SELECT * FROM seen
  QUALIFY rank() OVER (PARTITION BY plate_id, registration_state ORDER BY extracted_at, summons_number, fiscal_year) = 1
),
vehicles AS (
  SELECT f.plate_id, f.registration_state,
         EXISTS (SELECT 1 FROM seen s
                 WHERE s.plate_id = f.plate_id AND s.registration_state = f.registration_state
                   AND s.summons_number <> f.summons_number AND s.extracted_at <= f.extracted_at + INTERVAL 365 DAY) AS repeats
  FROM (SELECT DISTINCT plate_id, registration_state, summons_number, extracted_at FROM first_rows WHERE fiscal_year < 2023) f
),
stacked AS (
  FROM (FROM first_rows WHERE fiscal_year < 2023) UNPIVOT INCLUDE NULLS (value FOR attribute IN (
    vehicle_make, vehicle_body_type, issuing_agency, vehicle_expiration_date, plate_type, street_name,
    intersecting_street, vehicle_color, vehicle_year, violation_description))
),
first_values AS (
  SELECT plate_id, registration_state, attribute, CASE WHEN count(value) = count(*) THEN min(value) END AS value
  FROM stacked GROUP BY ALL
)
SELECT attribute, value, count(*) AS n_vehicles, count(*) FILTER (repeats) AS n_repeat,
       avg(repeats::INT) AS repeat_rate,
       avg(repeats::INT) / nullif((SELECT avg(repeats::INT) FROM vehicles), 0) AS lift
FROM first_values JOIN vehicles USING (plate_id, registration_state)
GROUP BY attribute, value
