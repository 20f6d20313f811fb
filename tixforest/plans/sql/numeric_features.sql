SELECT summons_number,
  coalesce(CASE WHEN regexp_full_match(regexp_replace(vehicle_year, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN regexp_replace(vehicle_year, '^\s+|\s+$', '', 'g')::DOUBLE END, -1.0) AS vehicle_year,
  coalesce(CASE WHEN regexp_full_match(regexp_replace(vehicle_expiration_date, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN regexp_replace(vehicle_expiration_date, '^\s+|\s+$', '', 'g')::DOUBLE END, -1.0) AS vehicle_expiration_date,
  coalesce(CASE WHEN regexp_full_match(regexp_replace(violation_precinct, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN regexp_replace(violation_precinct, '^\s+|\s+$', '', 'g')::DOUBLE END, -1.0) AS violation_precinct,
  coalesce(CASE WHEN regexp_full_match(regexp_replace(violation_code, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN regexp_replace(violation_code, '^\s+|\s+$', '', 'g')::DOUBLE END, -1.0) AS violation_code,
  coalesce(CASE WHEN regexp_full_match(regexp_replace(house_number, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN regexp_replace(house_number, '^\s+|\s+$', '', 'g')::DOUBLE END, -1.0) AS house_number
FROM tickets
