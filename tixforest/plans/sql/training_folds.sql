SELECT summons_number, fiscal_year::INTEGER AS fiscal_year, extracted_at, fold FROM folds
