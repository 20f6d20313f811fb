per_value AS (
  SELECT attribute, value,
         count(*) FILTER (WHERE fiscal_year < 2023) AS n_train,
         count(*) FILTER (WHERE fiscal_year = 2023) AS n_2023
  FROM long_values GROUP BY attribute, value
)
SELECT attribute, value, n_2023::BIGINT AS n_rows,
       n_2023 / (SELECT count(*) FROM tickets WHERE fiscal_year = 2023) AS share
FROM per_value WHERE n_train = 0 AND n_2023 > 0
