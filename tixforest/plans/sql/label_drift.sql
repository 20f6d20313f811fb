per_value AS (
  SELECT attribute, value,
         count(*) FILTER (WHERE fiscal_year < 2023) AS n_train,
         count(*) FILTER (WHERE fiscal_year = 2023) AS n_test
  FROM long_values GROUP BY attribute, value
),
shares AS (
  SELECT *, n_train / sum(n_train) OVER (PARTITION BY attribute) AS p, n_test / sum(n_test) OVER (PARTITION BY attribute) AS q,
         row_number() OVER (PARTITION BY attribute ORDER BY n_train DESC, value ASC NULLS FIRST) AS r_train,
         row_number() OVER (PARTITION BY attribute ORDER BY n_test DESC, value ASC NULLS FIRST) AS r_test
  FROM per_value
)
SELECT attribute,
       count(*) FILTER (WHERE n_train > 0)::BIGINT AS n_values_train,
       count(*) FILTER (WHERE n_test > 0)::BIGINT AS n_values_2023,
       sum(abs(p - q)) / 2 AS total_variation,
       coalesce(sum(q) FILTER (WHERE n_train = 0), 0) AS unseen_share,
       max(value) FILTER (WHERE r_train = 1) AS top_value_train,
       max(value) FILTER (WHERE r_test = 1) AS top_value_2023
FROM shares GROUP BY attribute
