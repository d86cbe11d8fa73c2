-- Nine-bin histogram of month-over-month enrollment growth.
WITH cur AS (
  SELECT * EXCLUDE (rn, status),
         CASE lower(trim(status))
           WHEN 'active' THEN 'active' WHEN 'enrolled' THEN 'active'
           WHEN 'completed' THEN 'completed' WHEN 'promoted' THEN 'completed'
           WHEN 'transferred' THEN 'transferred' WHEN 'transfer' THEN 'transferred'
           WHEN 'dropped_out' THEN 'dropped_out' WHEN 'dropout' THEN 'dropped_out'
           WHEN 'dropped' THEN 'dropped_out' WHEN 'dropped out' THEN 'dropped_out'
           ELSE lower(trim(status)) END AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY enrollment_id
                   ORDER BY updated_at DESC, created_at DESC, status ASC NULLS LAST) AS rn
        FROM enrollments WHERE enrollment_id IS NOT NULL)
  WHERE rn = 1
), monthly AS (
  SELECT date_trunc('month', enrollment_date)::DATE AS month, count(*) AS count
  FROM cur WHERE enrollment_date IS NOT NULL GROUP BY 1
),
grid AS (
  SELECT CAST(unnest(generate_series((SELECT min(month) FROM monthly)::TIMESTAMP,
                                     (SELECT max(month) FROM monthly)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month
),
filled AS (SELECT g.month, coalesce(m.count, 0) AS count FROM grid g LEFT JOIN monthly m USING (month)),
gr AS (
  SELECT CASE WHEN lag(count) OVER (ORDER BY month) <> 0
              THEN (count - lag(count) OVER (ORDER BY month)) * 100.0 / lag(count) OVER (ORDER BY month) END AS g
  FROM filled
),
g AS (SELECT g FROM gr WHERE g IS NOT NULL),
s AS (SELECT min(g) AS lo, max(g) AS hi, count(*) AS n, (max(g) - min(g)) / 9 AS w FROM g),
binned AS (
  SELECT CASE WHEN s.w > 0 THEN least(floor((g.g - s.lo) / s.w) + 1, 9) ELSE 1 END::INTEGER AS bin, count(*) AS c
  FROM g, s GROUP BY 1
)
SELECT b.bin::INTEGER AS bin, s.lo + (b.bin - 1) * s.w AS lower, s.lo + b.bin * s.w AS upper,
       coalesce(x.c, 0) AS count, coalesce(x.c, 0) * 100.0 / s.n AS pct
FROM (SELECT unnest(range(1, 10)) AS bin) b CROSS JOIN s LEFT JOIN binned x ON x.bin = b.bin
