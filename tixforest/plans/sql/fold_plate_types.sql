counts AS (SELECT fold, plate_type, count(*)::BIGINT AS n_rows FROM folds GROUP BY fold, plate_type),
spread AS (SELECT plate_type, count(*) AS n_folds FROM counts GROUP BY plate_type)
SELECT c.fold, c.plate_type, c.n_rows, c.n_rows / sum(c.n_rows) OVER (PARTITION BY c.fold) AS share,
       s.n_folds = 1 AS missing_elsewhere
FROM counts c JOIN spread s ON s.plate_type IS NOT DISTINCT FROM c.plate_type
