-- Enrollment of each grade against the grade below, latest year.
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
g AS (
  SELECT CASE WHEN upper(trim(grade)) = 'KG' THEN 0 WHEN upper(trim(grade)) = 'NURSERY' THEN -1
            WHEN regexp_extract(grade, '(\d+)', 1) <> '' THEN CAST(regexp_extract(grade, '(\d+)', 1) AS INTEGER) END AS grade, count(*) AS n
  FROM cur WHERE enrollment_year = (SELECT max(enrollment_year) FROM cur)
  GROUP BY 1 HAVING grade BETWEEN 1 AND 12
)
SELECT a.grade::INTEGER AS grade, a.n AS from_count, b.n AS to_count,
       round(least(100.0, b.n * 100.0 / a.n), 2) AS transition_pct
FROM g a JOIN g b ON b.grade = a.grade + 1
