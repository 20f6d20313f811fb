SELECT fiscal_year::VARCHAR AS fiscal_year, summons_number::VARCHAR AS summons_number,
       strftime(extracted_at, '%Y-%m-%d %H:%M:%S') AS extracted_at,
       vehicle_make, vehicle_body_type, issuing_agency, vehicle_expiration_date, plate_type, street_name,
       intersecting_street, vehicle_color, vehicle_year, violation_description
FROM tickets
