per_value AS (
  SELECT attribute, value, bool_or(fiscal_year < 2023) AS in_train, bool_or(fiscal_year = 2023) AS in_2023
  FROM long_values GROUP BY attribute, value
)
SELECT attribute,
       count(*)::BIGINT AS n_all,
       count(*) FILTER (WHERE in_train)::BIGINT AS n_train,
       count(*) FILTER (WHERE NOT in_train AND in_2023)::BIGINT AS n_new_2023,
       bool_or(value IS NULL) AS has_null,
       count(*) FILTER (WHERE in_train) <= 4 AS categorical
FROM per_value GROUP BY attribute
