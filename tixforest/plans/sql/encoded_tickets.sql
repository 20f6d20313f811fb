SELECT fiscal_year::INTEGER AS fiscal_year, summons_number,
       vehicle_make, vehicle_body_type, issuing_agency, vehicle_expiration_date, plate_type,
       street_name, intersecting_street, vehicle_color, vehicle_year, violation_description,
       plate_id, registration_state, issue_date, violation_code, violation_precinct, violation_time,
       violation_county, house_number, meter_number, extracted_at
FROM encoded
