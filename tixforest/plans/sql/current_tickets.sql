ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY summons_number
           ORDER BY extracted_at DESC, fiscal_year DESC,
                    vehicle_make ASC NULLS FIRST, vehicle_body_type ASC NULLS FIRST, issuing_agency ASC NULLS FIRST,
                    vehicle_expiration_date ASC NULLS FIRST, plate_type ASC NULLS FIRST, street_name ASC NULLS FIRST,
                    intersecting_street ASC NULLS FIRST, vehicle_color ASC NULLS FIRST, vehicle_year ASC NULLS FIRST,
                    violation_description ASC NULLS FIRST) AS r,
         count(DISTINCT extracted_at) OVER (PARTITION BY summons_number) AS n_versions
  FROM tickets
)
SELECT summons_number, fiscal_year::INTEGER AS fiscal_year, extracted_at, n_versions::BIGINT AS n_versions,
       vehicle_make, vehicle_body_type, issuing_agency, vehicle_expiration_date, plate_type, street_name,
       intersecting_street, vehicle_color, vehicle_year, violation_description
FROM ranked WHERE r = 1
