distinct_rows AS (
  SELECT summons_number, extracted_at, vehicle_make, vehicle_body_type, issuing_agency, vehicle_expiration_date,
         plate_type, street_name, intersecting_street, vehicle_color, vehicle_year, violation_description,
         count(*) AS n
  FROM tickets GROUP BY ALL
),
per_ticket AS (
  SELECT summons_number, sum(n) AS n_rows, count(DISTINCT extracted_at) AS n_versions, count(*) AS n_distinct,
         min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
  FROM distinct_rows GROUP BY summons_number
),
years AS (SELECT summons_number, count(DISTINCT fiscal_year) AS n_years FROM tickets GROUP BY summons_number)
SELECT p.summons_number, p.n_rows::BIGINT AS n_rows, p.n_versions::BIGINT AS n_versions,
       (p.n_rows - p.n_distinct)::BIGINT AS n_copies, y.n_years::BIGINT AS n_years,
       p.first_extracted_at, p.last_extracted_at
FROM per_ticket p JOIN years y USING (summons_number)
WHERE p.n_rows > 1
