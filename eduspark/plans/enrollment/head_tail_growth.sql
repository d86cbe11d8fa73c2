-- Last six against first six monthly counts.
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
r AS (SELECT count, row_number() OVER (ORDER BY month) AS a, row_number() OVER (ORDER BY month DESC) AS d FROM monthly),
agg AS (SELECT avg(count) FILTER (WHERE a <= 6) AS first_avg, avg(count) FILTER (WHERE d <= 6) AS last_avg, count(*) AS months FROM r)
SELECT first_avg, last_avg, (last_avg - first_avg) / first_avg * 100 AS change_pct,
       CASE WHEN (last_avg - first_avg) / first_avg * 100 > 5 THEN 'growing'
            WHEN (last_avg - first_avg) / first_avg * 100 < -5 THEN 'declining' ELSE 'stable' END AS trend
FROM agg WHERE months >= 12
