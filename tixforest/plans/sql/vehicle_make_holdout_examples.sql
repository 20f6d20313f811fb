SELECT summons_number, fiscal_year::INTEGER AS fiscal_year, vehicle_make::DOUBLE AS label,
       [vehicle_body_type::DOUBLE, issuing_agency::DOUBLE, vehicle_expiration_date::DOUBLE, plate_type::DOUBLE,
        street_name::DOUBLE, intersecting_street::DOUBLE, vehicle_color::DOUBLE, vehicle_year::DOUBLE,
        violation_description::DOUBLE] AS features
FROM encoded WHERE fiscal_year = 2023
