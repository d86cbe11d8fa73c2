-- Yearly enrollments by gender, grade number and school type, with shares.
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
), stu AS (
  SELECT student_id,
         CASE lower(trim(gender)) WHEN 'm' THEN 'Male' WHEN 'male' THEN 'Male' WHEN '1' THEN 'Male'
              WHEN 'f' THEN 'Female' WHEN 'female' THEN 'Female' WHEN '2' THEN 'Female'
              WHEN 'o' THEN 'Other' WHEN 'other' THEN 'Other' WHEN '3' THEN 'Other'
              ELSE 'Unknown' END AS gender
  FROM (SELECT *, row_number() OVER (PARTITION BY student_id
                   ORDER BY created_at DESC, full_name ASC NULLS LAST) AS rn
        FROM students WHERE student_id IS NOT NULL)
  WHERE rn = 1
),
rows AS (
  SELECT c.enrollment_year, coalesce(s.gender, 'Unknown') AS gender,
         coalesce(CAST(CASE WHEN upper(trim(grade)) = 'KG' THEN 0 WHEN upper(trim(grade)) = 'NURSERY' THEN -1
            WHEN regexp_extract(grade, '(\d+)', 1) <> '' THEN CAST(regexp_extract(grade, '(\d+)', 1) AS INTEGER) END AS VARCHAR), 'Unknown') AS grade_value,
         coalesce(h.school_type, 'Unknown') AS school_type
  FROM cur c LEFT JOIN stu s USING (student_id) LEFT JOIN sch h ON c.school_id = h.school_id
  WHERE c.enrollment_year IS NOT NULL
),
counted AS (
  SELECT 'gender' AS dimension, gender AS value, enrollment_year, count(*) AS enrollments FROM rows GROUP BY 1, 2, 3
  UNION ALL SELECT 'grade', grade_value, enrollment_year, count(*) FROM rows GROUP BY 1, 2, 3
  UNION ALL SELECT 'school_type', school_type, enrollment_year, count(*) FROM rows GROUP BY 1, 2, 3
)
SELECT *, enrollments * 100.0 / sum(enrollments) OVER (PARTITION BY dimension, enrollment_year) AS share_pct
FROM counted
