SELECT t.summons_number,
       d0.value AS vehicle_make, d1.value AS vehicle_body_type, d2.value AS issuing_agency,
       d3.value AS vehicle_expiration_date, d4.value AS plate_type, d5.value AS street_name,
       d6.value AS intersecting_street, d7.value AS vehicle_color, d8.value AS vehicle_year,
       d9.value AS violation_description
FROM tickets t
LEFT JOIN training_dictionary d0 ON d0.attribute = 'vehicle_make' AND d0.value IS NOT DISTINCT FROM t.vehicle_make
LEFT JOIN training_dictionary d1 ON d1.attribute = 'vehicle_body_type' AND d1.value IS NOT DISTINCT FROM t.vehicle_body_type
LEFT JOIN training_dictionary d2 ON d2.attribute = 'issuing_agency' AND d2.value IS NOT DISTINCT FROM t.issuing_agency
LEFT JOIN training_dictionary d3 ON d3.attribute = 'vehicle_expiration_date' AND d3.value IS NOT DISTINCT FROM t.vehicle_expiration_date
LEFT JOIN training_dictionary d4 ON d4.attribute = 'plate_type' AND d4.value IS NOT DISTINCT FROM t.plate_type
LEFT JOIN training_dictionary d5 ON d5.attribute = 'street_name' AND d5.value IS NOT DISTINCT FROM t.street_name
LEFT JOIN training_dictionary d6 ON d6.attribute = 'intersecting_street' AND d6.value IS NOT DISTINCT FROM t.intersecting_street
LEFT JOIN training_dictionary d7 ON d7.attribute = 'vehicle_color' AND d7.value IS NOT DISTINCT FROM t.vehicle_color
LEFT JOIN training_dictionary d8 ON d8.attribute = 'vehicle_year' AND d8.value IS NOT DISTINCT FROM t.vehicle_year
LEFT JOIN training_dictionary d9 ON d9.attribute = 'violation_description' AND d9.value IS NOT DISTINCT FROM t.violation_description
WHERE t.fiscal_year = 2023
