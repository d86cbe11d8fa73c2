-- Three highest and lowest calendar months by mean monthly enrollment.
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
means AS (SELECT month(month)::INTEGER AS month, avg(count) AS mean_count FROM monthly GROUP BY 1),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY mean_count DESC, month) AS peak,
            row_number() OVER (ORDER BY mean_count, month) AS low,
            (max(mean_count) OVER () - min(mean_count) OVER ()) / min(mean_count) OVER () * 100 AS variation_pct
  FROM means
)
SELECT 'peak' AS rank_type, peak::INTEGER AS rank, month, mean_count, variation_pct FROM ranked WHERE peak <= 3
UNION ALL
SELECT 'low', low::INTEGER, month, mean_count, variation_pct FROM ranked WHERE low <= 3
