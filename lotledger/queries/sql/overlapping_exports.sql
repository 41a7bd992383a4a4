WITH days AS {{covered_days}}
SELECT
    a.filename AS filename_a,
    b.filename AS filename_b,
    min(covered) AS first_date,
    max(covered) AS last_date
FROM days AS a JOIN days AS b USING (folder, covered)
WHERE a.filename < b.filename
GROUP BY ALL
