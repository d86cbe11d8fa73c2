-- Female-to-male enrollment ratio and gender shares per year.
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
agg AS (
  SELECT enrollment_year, count(*) FILTER (WHERE gender = 'Female') AS female,
         count(*) FILTER (WHERE gender = 'Male') AS male, count(*) AS total
  FROM cur LEFT JOIN stu USING (student_id) WHERE enrollment_year IS NOT NULL GROUP BY 1
)
SELECT enrollment_year, female, male,
       CASE WHEN male > 0 THEN round(female / male, 3) END AS gpi,
       female * 100.0 / total AS female_share, male * 100.0 / total AS male_share
FROM agg
