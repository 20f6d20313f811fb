t AS (SELECT DISTINCT summons_number, registration_state AS s, violation_precinct AS p, violation_code AS c FROM tickets),
pairs AS (SELECT a.s, b.c, sum(a.n * b.n / w.n) AS expected
          FROM (SELECT s, p, count(*) AS n FROM t GROUP BY s, p) a
          JOIN (SELECT c, p, count(*) AS n FROM t GROUP BY c, p) b ON a.p IS NOT DISTINCT FROM b.p
          JOIN (SELECT p, count(*) AS n FROM t GROUP BY p) w ON a.p IS NOT DISTINCT FROM w.p
          GROUP BY a.s, b.c),
seen AS (SELECT s, c, count(*) AS n FROM t GROUP BY s, c)
SELECT e.s AS registration_state, e.c AS violation_code, coalesce(o.n, 0)::BIGINT AS observed, e.expected,
       coalesce(o.n, 0) / e.expected AS ratio
FROM pairs e LEFT JOIN seen o ON e.s IS NOT DISTINCT FROM o.s AND e.c IS NOT DISTINCT FROM o.c
