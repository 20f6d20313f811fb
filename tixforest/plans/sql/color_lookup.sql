SELECT t.summons_number, t.vehicle_color AS value, coalesce(d.id, -1)::BIGINT AS id
FROM tickets t
LEFT JOIN training_dictionary d ON d.attribute = 'vehicle_color' AND d.value IS NOT DISTINCT FROM t.vehicle_color
WHERE t.fiscal_year = 2023
