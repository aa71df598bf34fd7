-- Years with at least one complete tuition group.
SELECT DISTINCT CAST(f.year AS SMALLINT) AS year
FROM stored_financial f JOIN stored_institutions i ON f.unitid = i.unitid
WHERE i.ccbasic IS NOT NULL AND i.stabbr IS NOT NULL
GROUP BY f.year, i.ccbasic, i.stabbr
HAVING count(f.tuitionfee_in) > 0 AND count(f.tuitionfee_out) > 0
ORDER BY year
