versions AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (
    PARTITION BY summons_number, extracted_at
    ORDER BY fiscal_year DESC, vehicle_make NULLS FIRST, vehicle_body_type NULLS FIRST, issuing_agency NULLS FIRST,
             vehicle_expiration_date NULLS FIRST, plate_type NULLS FIRST, street_name NULLS FIRST,
             intersecting_street NULLS FIRST, vehicle_color NULLS FIRST, vehicle_year NULLS FIRST,
             violation_description NULLS FIRST) = 1
)
SELECT summons_number, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY summons_number ORDER BY extracted_at) AS valid_to,
       row_number() OVER (PARTITION BY summons_number ORDER BY extracted_at) AS version, fiscal_year,
       vehicle_make, vehicle_body_type, issuing_agency, vehicle_expiration_date, plate_type, street_name,
       intersecting_street, vehicle_color, vehicle_year, violation_description
FROM versions
