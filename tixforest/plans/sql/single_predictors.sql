numbered AS (SELECT row_number() OVER () AS i, * FROM tickets),
stacked AS (
  FROM numbered UNPIVOT INCLUDE NULLS (value FOR attribute IN (
    vehicle_make, vehicle_body_type, issuing_agency, vehicle_expiration_date, plate_type, street_name,
    intersecting_street, vehicle_color, vehicle_year, violation_description))
),
usual AS (
  SELECT attribute AS target, value AS usual FROM stacked WHERE fiscal_year < 2023 GROUP BY attribute, value
  QUALIFY row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, value NULLS FIRST) = 1
),
pairs AS (
  SELECT t.fiscal_year, t.attribute AS target, t.value AS outcome, a.attribute, a.value
  FROM stacked t JOIN stacked a ON t.i = a.i AND t.attribute <> a.attribute
),
guesses AS (
  SELECT target, attribute, value, outcome AS guess FROM pairs WHERE fiscal_year < 2023 GROUP BY target, attribute, value, outcome
  QUALIFY row_number() OVER (PARTITION BY target, attribute, value ORDER BY count(*) DESC, outcome NULLS FIRST) = 1
),
judged AS (
  SELECT p.target, p.attribute, p.outcome IS NOT DISTINCT FROM u.usual AS is_usual,
         p.outcome IS NOT DISTINCT FROM CASE WHEN g.target IS NULL THEN u.usual ELSE g.guess END AS is_correct
  FROM pairs p JOIN usual u USING (target)
  LEFT JOIN guesses g ON g.target = p.target AND g.attribute = p.attribute AND g.value IS NOT DISTINCT FROM p.value
  WHERE p.fiscal_year = 2023
)
SELECT target, attribute, count(*) FILTER (is_correct) AS n_correct, avg(is_correct::INT) AS accuracy,
       avg(is_correct::INT) - avg(is_usual::INT) AS gain,
       row_number() OVER (PARTITION BY target ORDER BY count(*) FILTER (is_correct) DESC, attribute)::INT AS rank
FROM judged GROUP BY target, attribute
