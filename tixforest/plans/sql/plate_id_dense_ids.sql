counts AS (SELECT plate_id, count(*)::BIGINT AS n_rows FROM tickets GROUP BY plate_id)
SELECT plate_id, (row_number() OVER (ORDER BY plate_id ASC NULLS FIRST) - 1)::BIGINT AS id, n_rows FROM counts
