periods AS (
  SELECT *, CASE WHEN fiscal_year = 2023 THEN 'holdout' ELSE 'train' END AS period FROM encoded
)
SELECT 'vehicle_make' AS target, period, summons_number, fiscal_year::INTEGER AS fiscal_year, vehicle_make::DOUBLE AS label,
       [vehicle_body_type::DOUBLE, issuing_agency::DOUBLE, vehicle_expiration_date::DOUBLE, plate_type::DOUBLE, street_name::DOUBLE, intersecting_street::DOUBLE, vehicle_color::DOUBLE, vehicle_year::DOUBLE, violation_description::DOUBLE] AS features
FROM periods
UNION ALL
SELECT 'vehicle_body_type' AS target, period, summons_number, fiscal_year::INTEGER AS fiscal_year, vehicle_body_type::DOUBLE AS label,
       [vehicle_make::DOUBLE, issuing_agency::DOUBLE, vehicle_expiration_date::DOUBLE, plate_type::DOUBLE, street_name::DOUBLE, intersecting_street::DOUBLE, vehicle_color::DOUBLE, vehicle_year::DOUBLE, violation_description::DOUBLE] AS features
FROM periods
UNION ALL
SELECT 'issuing_agency' AS target, period, summons_number, fiscal_year::INTEGER AS fiscal_year, issuing_agency::DOUBLE AS label,
       [vehicle_make::DOUBLE, vehicle_body_type::DOUBLE, vehicle_expiration_date::DOUBLE, plate_type::DOUBLE, street_name::DOUBLE, intersecting_street::DOUBLE, vehicle_color::DOUBLE, vehicle_year::DOUBLE, violation_description::DOUBLE] AS features
FROM periods
UNION ALL
SELECT 'vehicle_expiration_date' AS target, period, summons_number, fiscal_year::INTEGER AS fiscal_year, vehicle_expiration_date::DOUBLE AS label,
       [vehicle_make::DOUBLE, vehicle_body_type::DOUBLE, issuing_agency::DOUBLE, plate_type::DOUBLE, street_name::DOUBLE, intersecting_street::DOUBLE, vehicle_color::DOUBLE, vehicle_year::DOUBLE, violation_description::DOUBLE] AS features
FROM periods
UNION ALL
SELECT 'plate_type' AS target, period, summons_number, fiscal_year::INTEGER AS fiscal_year, plate_type::DOUBLE AS label,
       [vehicle_make::DOUBLE, vehicle_body_type::DOUBLE, issuing_agency::DOUBLE, vehicle_expiration_date::DOUBLE, street_name::DOUBLE, intersecting_street::DOUBLE, vehicle_color::DOUBLE, vehicle_year::DOUBLE, violation_description::DOUBLE] AS features
FROM periods
UNION ALL
SELECT 'street_name' AS target, period, summons_number, fiscal_year::INTEGER AS fiscal_year, street_name::DOUBLE AS label,
       [vehicle_make::DOUBLE, vehicle_body_type::DOUBLE, issuing_agency::DOUBLE, vehicle_expiration_date::DOUBLE, plate_type::DOUBLE, intersecting_street::DOUBLE, vehicle_color::DOUBLE, vehicle_year::DOUBLE, violation_description::DOUBLE] AS features
FROM periods
UNION ALL
SELECT 'intersecting_street' AS target, period, summons_number, fiscal_year::INTEGER AS fiscal_year, intersecting_street::DOUBLE AS label,
       [vehicle_make::DOUBLE, vehicle_body_type::DOUBLE, issuing_agency::DOUBLE, vehicle_expiration_date::DOUBLE, plate_type::DOUBLE, street_name::DOUBLE, vehicle_color::DOUBLE, vehicle_year::DOUBLE, violation_description::DOUBLE] AS features
FROM periods
UNION ALL
SELECT 'vehicle_color' AS target, period, summons_number, fiscal_year::INTEGER AS fiscal_year, vehicle_color::DOUBLE AS label,
       [vehicle_make::DOUBLE, vehicle_body_type::DOUBLE, issuing_agency::DOUBLE, vehicle_expiration_date::DOUBLE, plate_type::DOUBLE, street_name::DOUBLE, intersecting_street::DOUBLE, vehicle_year::DOUBLE, violation_description::DOUBLE] AS features
FROM periods
UNION ALL
SELECT 'vehicle_year' AS target, period, summons_number, fiscal_year::INTEGER AS fiscal_year, vehicle_year::DOUBLE AS label,
       [vehicle_make::DOUBLE, vehicle_body_type::DOUBLE, issuing_agency::DOUBLE, vehicle_expiration_date::DOUBLE, plate_type::DOUBLE, street_name::DOUBLE, intersecting_street::DOUBLE, vehicle_color::DOUBLE, violation_description::DOUBLE] AS features
FROM periods
UNION ALL
SELECT 'violation_description' AS target, period, summons_number, fiscal_year::INTEGER AS fiscal_year, violation_description::DOUBLE AS label,
       [vehicle_make::DOUBLE, vehicle_body_type::DOUBLE, issuing_agency::DOUBLE, vehicle_expiration_date::DOUBLE, plate_type::DOUBLE, street_name::DOUBLE, intersecting_street::DOUBLE, vehicle_color::DOUBLE, vehicle_year::DOUBLE] AS features
FROM periods
