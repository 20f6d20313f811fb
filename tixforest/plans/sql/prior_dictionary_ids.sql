repeated AS (
  SELECT attribute, value FROM prior_dictionary GROUP BY attribute, value HAVING count(*) > 1
),
usable AS (
  SELECT p.attribute, p.value, p.id FROM prior_dictionary p
  WHERE NOT EXISTS (SELECT 1 FROM repeated r WHERE r.attribute = p.attribute AND r.value IS NOT DISTINCT FROM p.value)
)
SELECT t.summons_number,
       coalesce(d0.id, -1)::BIGINT AS vehicle_make_id, coalesce(d1.id, -1)::BIGINT AS vehicle_body_type_id,
       coalesce(d2.id, -1)::BIGINT AS issuing_agency_id, coalesce(d3.id, -1)::BIGINT AS vehicle_expiration_date_id,
       coalesce(d4.id, -1)::BIGINT AS plate_type_id, coalesce(d5.id, -1)::BIGINT AS street_name_id,
       coalesce(d6.id, -1)::BIGINT AS intersecting_street_id, coalesce(d7.id, -1)::BIGINT AS vehicle_color_id,
       coalesce(d8.id, -1)::BIGINT AS vehicle_year_id, coalesce(d9.id, -1)::BIGINT AS violation_description_id
FROM tickets t
LEFT JOIN usable d0 ON d0.attribute = 'vehicle_make' AND d0.value IS NOT DISTINCT FROM t.vehicle_make
LEFT JOIN usable d1 ON d1.attribute = 'vehicle_body_type' AND d1.value IS NOT DISTINCT FROM t.vehicle_body_type
LEFT JOIN usable d2 ON d2.attribute = 'issuing_agency' AND d2.value IS NOT DISTINCT FROM t.issuing_agency
LEFT JOIN usable d3 ON d3.attribute = 'vehicle_expiration_date' AND d3.value IS NOT DISTINCT FROM t.vehicle_expiration_date
LEFT JOIN usable d4 ON d4.attribute = 'plate_type' AND d4.value IS NOT DISTINCT FROM t.plate_type
LEFT JOIN usable d5 ON d5.attribute = 'street_name' AND d5.value IS NOT DISTINCT FROM t.street_name
LEFT JOIN usable d6 ON d6.attribute = 'intersecting_street' AND d6.value IS NOT DISTINCT FROM t.intersecting_street
LEFT JOIN usable d7 ON d7.attribute = 'vehicle_color' AND d7.value IS NOT DISTINCT FROM t.vehicle_color
LEFT JOIN usable d8 ON d8.attribute = 'vehicle_year' AND d8.value IS NOT DISTINCT FROM t.vehicle_year
LEFT JOIN usable d9 ON d9.attribute = 'violation_description' AND d9.value IS NOT DISTINCT FROM t.violation_description
WHERE t.fiscal_year = 2023
