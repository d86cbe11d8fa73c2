-- Best and worst growing division in the latest year, and the spread.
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
), sch AS (
  SELECT school_id,
         CASE WHEN upper(trim(division)) LIKE 'DHAKA%' THEN 'Dhaka'
              WHEN upper(trim(division)) LIKE 'CHITTAGONG%' OR upper(trim(division)) LIKE 'CHATTOGRAM%' THEN 'Chattogram'
              WHEN upper(trim(division)) LIKE 'RAJSHAHI%' THEN 'Rajshahi'
              WHEN upper(trim(division)) LIKE 'KHULNA%' THEN 'Khulna'
              WHEN upper(trim(division)) LIKE 'BARISHAL%' OR upper(trim(division)) LIKE 'BARISAL%' THEN 'Barishal'
              WHEN upper(trim(division)) LIKE 'SYLHET%' THEN 'Sylhet'
              WHEN upper(trim(division)) LIKE 'RANGPUR%' THEN 'Rangpur'
              WHEN upper(trim(division)) LIKE 'MYMENSINGH%' THEN 'Mymensingh'
              ELSE trim(division) END AS division,
         CASE upper(trim(type))
              WHEN 'GOVT' THEN 'Government' WHEN 'GOVERNMENT' THEN 'Government' WHEN 'GOVT.' THEN 'Government'
              WHEN 'PVT' THEN 'Private' WHEN 'PRIVATE' THEN 'Private' WHEN 'NON-GOVT' THEN 'Private'
              WHEN 'MADRASA' THEN 'Madrasa' WHEN 'MADRASAH' THEN 'Madrasa' WHEN 'NGO' THEN 'NGO'
              WHEN 'TECHNICAL' THEN 'Technical' WHEN 'VOCATIONAL' THEN 'Technical'
              ELSE 'Other' END AS school_type
  FROM schools
), rt AS (
  SELECT division, enrollment_year, count(*) AS enrollments, count(DISTINCT student_id) AS students
  FROM cur JOIN sch USING (school_id)
  WHERE division IS NOT NULL AND enrollment_year IS NOT NULL
  GROUP BY 1, 2
),
rtg AS (
  SELECT *, round((enrollments - lag(enrollments) OVER w) * 100.0 / lag(enrollments) OVER w, 2) AS growth_pct
  FROM rt WINDOW w AS (PARTITION BY division ORDER BY enrollment_year)
),
y AS (SELECT * FROM rtg WHERE enrollment_year = (SELECT max(enrollment_year) FROM rtg
                                                     WHERE enrollment_year BETWEEN 2000 AND 2026))
SELECT (SELECT max(enrollment_year) FROM y) AS year,
       (SELECT division FROM y WHERE growth_pct IS NOT NULL ORDER BY growth_pct DESC, division LIMIT 1) AS best_division,
       (SELECT max(growth_pct) FROM y) AS best_growth,
       (SELECT division FROM y WHERE growth_pct IS NOT NULL ORDER BY growth_pct, division LIMIT 1) AS worst_division,
       (SELECT min(growth_pct) FROM y) AS worst_growth,
       (SELECT stddev_pop(enrollments) / avg(enrollments) * 100 FROM y) AS cv_pct
