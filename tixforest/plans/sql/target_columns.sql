SELECT summons_number, fiscal_year::INTEGER AS fiscal_year, plate_type AS label_value,
       vehicle_make, vehicle_body_type, issuing_agency, vehicle_expiration_date, street_name,
       intersecting_street, vehicle_color, vehicle_year, violation_description
FROM tickets
