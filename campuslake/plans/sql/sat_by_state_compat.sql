-- The SAT report with the math 75th percentile averaging the verbal 25th column.
SELECT i.stabbr AS state, CAST(f.year AS SMALLINT) AS year,
       CAST(round(CAST(avg(f.sat_avg) AS DECIMAL(38,15)), 0) AS DOUBLE) AS sat_avg,
       CAST(round(CAST(avg(f.satvr25) AS DECIMAL(38,15)), 0) AS DOUBLE) AS sat_verbal_25th_pct,
       CAST(round(CAST(avg(f.satvrmid) AS DECIMAL(38,15)), 0) AS DOUBLE) AS sat_verbal_50th_pct,
       CAST(round(CAST(avg(f.satvr75) AS DECIMAL(38,15)), 0) AS DOUBLE) AS sat_verbal_75th_pct,
       CAST(round(CAST(avg(f.satmt25) AS DECIMAL(38,15)), 0) AS DOUBLE) AS sat_math_25th_pct,
       CAST(round(CAST(avg(f.satmtmid) AS DECIMAL(38,15)), 0) AS DOUBLE) AS sat_math_50th_pct,
       CAST(round(CAST(avg(f.satvr25) AS DECIMAL(38,15)), 0) AS DOUBLE) AS sat_math_75th_pct
FROM stored_admissions f JOIN stored_institutions i ON f.unitid = i.unitid
GROUP BY f.year, i.stabbr
ORDER BY f.year NULLS LAST, i.stabbr NULLS LAST
