-- Histogram of user CTR of arms 1 and 2 with shared 'auto' bin edges (Freedman-Diaconis or Sturges).
WITH v AS (SELECT exp_group, ctr AS x FROM (@user_ctr@) u WHERE exp_group IN (1, 2) AND ctr IS NOT NULL),
p AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
w AS (SELECT *, CASE WHEN q3 - q1 > 0 THEN least(2 * (q3 - q1) * pow(n, -1.0 / 3), (hi - lo) / (log2(n) + 1))
                     ELSE (hi - lo) / (log2(n) + 1) END AS w0
      FROM p WHERE n > 0),
e AS (SELECT CASE WHEN hi = lo THEN 1 ELSE CAST(ceil((hi - lo) / w0) AS INTEGER) END AS bins,
             CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS start,
             CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / ceil((hi - lo) / w0) END AS width FROM w),
grid AS (SELECT a.exp_group, unnest(range(0, e.bins)) AS bin, e.start, e.width
         FROM e, (VALUES (1), (2)) a(exp_group)),
counts AS (SELECT v.exp_group, least(CAST(floor((v.x - e.start) / e.width) AS INTEGER), e.bins - 1) AS bin,
                  count(*) AS users
           FROM v, e GROUP BY 1, 2)
SELECT g.exp_group, CAST(g.bin AS INTEGER) AS bin, g.start + g.bin * g.width AS bin_lo,
       g.start + (g.bin + 1) * g.width AS bin_hi, CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM grid g LEFT JOIN counts c ON g.exp_group = c.exp_group AND g.bin = c.bin
