counts AS (
  SELECT attribute, value, count(*) AS n FROM long_values WHERE value IS NOT NULL GROUP BY attribute, value
),
folded AS (
  SELECT *, upper(regexp_replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS folded FROM counts
)
SELECT attribute, folded, count(*)::BIGINT AS n_spellings, sum(n)::BIGINT AS n_rows, list_sort(list(value)) AS spellings
FROM folded GROUP BY attribute, folded HAVING count(*) >= 2
