counts AS (
  SELECT fiscal_year, attribute, value, count(*) AS n FROM long_values GROUP BY ALL
),
variants AS (
  SELECT fiscal_year, attribute, upper(value) AS u, count(*) AS spellings
  FROM counts WHERE value IS NOT NULL GROUP BY ALL
)
SELECT c.fiscal_year::INTEGER AS fiscal_year, c.attribute,
       sum(c.n)::BIGINT AS n_rows,
       coalesce(sum(c.n) FILTER (WHERE c.value IS NULL), 0)::BIGINT AS n_null,
       count(c.value)::BIGINT AS n_distinct,
       coalesce(sum(c.n) FILTER (WHERE c.value IN ('0', '88888888')), 0)::BIGINT AS n_sentinel,
       coalesce(sum(c.n) FILTER (WHERE regexp_matches(c.value, '^\s|\s$')), 0)::BIGINT AS n_padded,
       coalesce(sum(c.n) FILTER (WHERE v.spellings >= 2), 0)::BIGINT AS n_case_variant
FROM counts c
LEFT JOIN variants v ON v.fiscal_year = c.fiscal_year AND v.attribute = c.attribute AND v.u = upper(c.value)
GROUP BY c.fiscal_year, c.attribute
