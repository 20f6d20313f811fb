SELECT fiscal_year::INTEGER AS fiscal_year, summons_number, plate_id, registration_state, plate_type, issue_date,
       violation_code, vehicle_body_type, vehicle_make, issuing_agency, vehicle_expiration_date, violation_precinct,
       violation_time, violation_county, house_number, street_name, intersecting_street, vehicle_color, vehicle_year,
       violation_description, meter_number, extracted_at
FROM tickets WHERE summons_number IS NOT NULL AND extracted_at IS NOT NULL
