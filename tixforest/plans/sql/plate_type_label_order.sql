counts AS (
  SELECT plate_type::DOUBLE AS label, count(*)::BIGINT AS n_rows FROM encoded WHERE fiscal_year < 2023 GROUP BY plate_type
)
SELECT label, label::VARCHAR AS label_text, n_rows,
       (row_number() OVER (ORDER BY n_rows DESC, label::VARCHAR ASC) - 1)::INTEGER AS label_index
FROM counts
