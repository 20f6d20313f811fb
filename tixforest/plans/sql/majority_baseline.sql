per_value AS (
  SELECT attribute, value,
         count(*) FILTER (WHERE fiscal_year < 2023) AS n_train,
         count(*) FILTER (WHERE fiscal_year = 2023) AS n_test
  FROM long_values
  WHERE attribute IN ('vehicle_make', 'vehicle_body_type', 'issuing_agency', 'plate_type', 'vehicle_color', 'vehicle_year')
  GROUP BY attribute, value
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY n_train DESC, value ASC NULLS FIRST) AS r,
         sum(n_train) OVER (PARTITION BY attribute) AS t_train, sum(n_test) OVER (PARTITION BY attribute) AS t_test,
         count(*) FILTER (WHERE n_train > 0) OVER (PARTITION BY attribute) AS c_train,
         count(*) FILTER (WHERE n_test > 0) OVER (PARTITION BY attribute) AS c_test
  FROM per_value
)
SELECT attribute AS target, c_train::BIGINT AS n_classes_train, c_test::BIGINT AS n_classes_2023,
       value AS majority_value, n_train / t_train AS train_share, n_test / t_test AS baseline_accuracy,
       t_test::BIGINT AS n_test
FROM ranked WHERE r = 1
