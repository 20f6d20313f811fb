dated AS (
  SELECT DISTINCT summons_number, violation_precinct, issue_date, violation_time, try_strptime(issue_date, '%m/%d/%Y')::DATE AS day
  FROM tickets
  WHERE regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
    AND regexp_full_match(violation_time, '(0[1-9]|1[0-2])[0-5][0-9][AP]')
),
kept AS (
  SELECT violation_precinct, isodow(day) AS weekday,
         violation_time[1:2]::INT % 12 + CASE WHEN violation_time[5] = 'P' THEN 12 ELSE 0 END AS hour
  FROM dated WHERE day BETWEEN DATE '2020-07-01' AND DATE '2023-06-30'
),
days AS (
  SELECT isodow(d) AS weekday, count(*) AS n_days
  FROM (SELECT unnest(generate_series(TIMESTAMP '2020-07-01', TIMESTAMP '2023-06-30', INTERVAL 1 DAY)) AS d) GROUP BY 1
),
grid AS (
  SELECT p.violation_precinct, p.n, days.weekday, h.hour, days.n_days
  FROM (SELECT violation_precinct, count(*) AS n FROM kept GROUP BY 1) p, days, (SELECT unnest(range(24)) AS hour) h
),
counts AS (SELECT violation_precinct, weekday, hour, count(*) AS n FROM kept GROUP BY ALL)
SELECT g.violation_precinct, g.weekday::INT AS weekday, g.hour::INT AS hour, coalesce(c.n, 0) AS n_tickets,
       coalesce(c.n, 0) / g.n_days AS tickets_per_hour,
       (coalesce(c.n, 0) / g.n_days) / (g.n / (24 * (SELECT sum(n_days) FROM days))) AS ratio
FROM grid g LEFT JOIN counts c
  ON c.violation_precinct IS NOT DISTINCT FROM g.violation_precinct AND c.weekday = g.weekday AND c.hour = g.hour
