per_fold AS (SELECT fold, count(*) AS n_test FROM folds GROUP BY fold),
spread AS (SELECT summons_number FROM folds GROUP BY summons_number HAVING count(DISTINCT fold) > 1),
shared AS (
  SELECT fold, count(DISTINCT summons_number) AS n_shared FROM folds WHERE summons_number IN (SELECT summons_number FROM spread)
  GROUP BY fold
),
all_folds AS (SELECT range::INTEGER AS fold FROM range(8))
SELECT a.fold, coalesce(p.n_test, 0)::BIGINT AS n_test,
       ((SELECT count(*) FROM folds) - coalesce(p.n_test, 0))::BIGINT AS n_train,
       coalesce(s.n_shared, 0)::BIGINT AS n_shared_tickets
FROM all_folds a LEFT JOIN per_fold p USING (fold) LEFT JOIN shared s USING (fold)
