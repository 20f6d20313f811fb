SELECT summons_number, fiscal_year::INTEGER AS fiscal_year, trim(violation_code)::DOUBLE AS label FROM tickets
