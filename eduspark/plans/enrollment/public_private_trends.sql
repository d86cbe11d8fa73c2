-- Yearly enrollments in public and private schools with the public share.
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
),
agg AS (
  SELECT enrollment_year,
         count(*) FILTER (WHERE school_type = 'Government') AS public,
         count(*) FILTER (WHERE school_type IN ('Private', 'NGO', 'Madrasa', 'Technical')) AS private,
         count(*) FILTER (WHERE school_type IS NULL OR school_type NOT IN ('Government', 'Private', 'NGO', 'Madrasa', 'Technical')) AS other
  FROM cur LEFT JOIN sch USING (school_id) WHERE enrollment_year IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN public + private > 0 THEN public * 100.0 / (public + private) END AS public_share FROM agg
