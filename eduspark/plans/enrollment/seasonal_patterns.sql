-- Mean and spread of monthly counts per calendar month and per quarter.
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
)
SELECT 'month' AS kind, month(month)::INTEGER AS bucket, avg(count) AS mean_count,
       stddev_samp(count) AS std_count, count(*) AS months
FROM monthly GROUP BY 1, 2
UNION ALL
SELECT 'quarter', quarter(month)::INTEGER, avg(count), stddev_samp(count), count(*)
FROM monthly GROUP BY 1, 2
