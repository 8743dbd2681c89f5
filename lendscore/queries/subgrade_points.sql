-- Points of each distinct (grade, sub_grade) pair of the borrowers under both sub-grade styles.
WITH pairs AS (SELECT DISTINCT grade, sub_grade FROM borrowers),
sg AS {{subgrade_pairs}}
SELECT p.grade, p.sub_grade,
       CAST(CASE WHEN s.g IS NOT NULL THEN s.flat_pts WHEN p.grade IN ('F', 'G') THEN 0 ELSE 0 END AS DECIMAL(10,2)) AS flat_pts,
       CAST(CASE WHEN s.g IS NOT NULL THEN s.stepped_pts WHEN p.grade IN ('F', 'G') THEN 0 END AS DECIMAL(10,2)) AS stepped_pts
FROM pairs p LEFT JOIN sg s ON s.g = p.grade AND s.sg = p.sub_grade
