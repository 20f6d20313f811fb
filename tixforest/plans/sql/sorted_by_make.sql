SELECT row_number() OVER (ORDER BY vehicle_make ASC NULLS FIRST, summons_number, extracted_at, fiscal_year)::BIGINT AS position,
       vehicle_make, summons_number, extracted_at, fiscal_year::INTEGER AS fiscal_year
FROM tickets
