combined AS (
  SELECT violation_code, vehicle_make, vehicle_body_type, issuing_agency, vehicle_expiration_date, plate_type,
         street_name, intersecting_street, vehicle_color, vehicle_year, count(*) AS n,
         grouping(violation_code) AS any_code,
         grouping(vehicle_make, vehicle_body_type, issuing_agency, vehicle_expiration_date, plate_type, street_name,
                  intersecting_street, vehicle_color, vehicle_year) AS left_out
  FROM tickets
  GROUP BY CUBE (violation_code, vehicle_make, vehicle_body_type, issuing_agency, vehicle_expiration_date, plate_type,
                 street_name, intersecting_street, vehicle_color, vehicle_year)
  HAVING count(*) >= 0.001 * (SELECT count(*) FROM tickets)
),
-- Sets in which every column that is grouped by has a value.
sets AS (
  SELECT * FROM combined
  WHERE (violation_code IS NULL) = (any_code = 1)
    AND left_out = (vehicle_make IS NULL)::INT * 256 + (vehicle_body_type IS NULL)::INT * 128
      + (issuing_agency IS NULL)::INT * 64 + (vehicle_expiration_date IS NULL)::INT * 32 + (plate_type IS NULL)::INT * 16
      + (street_name IS NULL)::INT * 8 + (intersecting_street IS NULL)::INT * 4 + (vehicle_color IS NULL)::INT * 2
      + (vehicle_year IS NULL)::INT
)
SELECT p.violation_code, p.vehicle_make, p.vehicle_body_type, p.issuing_agency, p.vehicle_expiration_date, p.plate_type,
       p.street_name, p.intersecting_street, p.vehicle_color, p.vehicle_year, p.n AS n_rows, m.n AS n_matching,
       p.n / m.n AS confidence, (p.n / m.n) / (c.n / (SELECT count(*) FROM tickets)) AS lift
FROM sets p
JOIN sets m ON m.any_code = 1 AND m.left_out = p.left_out
  AND m.vehicle_make IS NOT DISTINCT FROM p.vehicle_make AND m.vehicle_body_type IS NOT DISTINCT FROM p.vehicle_body_type
  AND m.issuing_agency IS NOT DISTINCT FROM p.issuing_agency
  AND m.vehicle_expiration_date IS NOT DISTINCT FROM p.vehicle_expiration_date
  AND m.plate_type IS NOT DISTINCT FROM p.plate_type AND m.street_name IS NOT DISTINCT FROM p.street_name
  AND m.intersecting_street IS NOT DISTINCT FROM p.intersecting_street
  AND m.vehicle_color IS NOT DISTINCT FROM p.vehicle_color AND m.vehicle_year IS NOT DISTINCT FROM p.vehicle_year
JOIN sets c ON c.left_out = 511 AND c.any_code = 0 AND c.violation_code = p.violation_code
WHERE p.any_code = 0 AND p.left_out <> 511
