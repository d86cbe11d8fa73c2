-- Monthly enrollments, distinct students and schools, retention percent.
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
)
SELECT date_trunc('month', enrollment_date)::DATE AS period, count(*) AS enrollments,
       count(DISTINCT student_id) AS students, count(DISTINCT school_id) AS schools,
       round(count(*) FILTER (WHERE status IN ('active', 'completed')) * 100.0 / count(*), 2) AS retention_pct
FROM cur WHERE enrollment_date IS NOT NULL
GROUP BY 1
