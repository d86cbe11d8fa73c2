-- Headline enrollment figures for 2024 against 2023.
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
),
agg AS (
  SELECT count(*) FILTER (WHERE enrollment_year = 2024) AS total,
         count(*) FILTER (WHERE enrollment_year = 2023) AS previous,
         count(DISTINCT student_id) FILTER (WHERE enrollment_year = 2024) AS unique_students,
         count(DISTINCT school_id) FILTER (WHERE enrollment_year = 2024) AS unique_schools,
         count(*) FILTER (WHERE enrollment_year = 2024 AND status IN ('active', 'completed')) AS retained,
         count(*) FILTER (WHERE enrollment_year = 2024 AND status = 'dropped_out') AS dropped
  FROM cur
)
SELECT total AS total_enrollments, unique_students, unique_schools,
       CASE WHEN total > 0 THEN round(retained * 100.0 / total, 2) END AS retention_rate,
       CASE WHEN total > 0 THEN round(dropped * 100.0 / total, 2) END AS dropout_rate,
       CASE WHEN total = 0 THEN NULL WHEN previous = 0 THEN 0.0
            ELSE round((total - previous) * 100.0 / previous, 2) END AS growth_rate
FROM agg
