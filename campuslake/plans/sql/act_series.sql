-- The ACT report in long form for rows with a state.
WITH r AS (
SELECT i.stabbr AS state, CAST(f.year AS SMALLINT) AS year,
       CAST(round(CAST(avg(f.actcm25) AS DECIMAL(38,15)), 0) AS DOUBLE) AS act_25th_pct,
       CAST(round(CAST(avg(f.actcmmid) AS DECIMAL(38,15)), 0) AS DOUBLE) AS act_50th_pct,
       CAST(round(CAST(avg(f.actcm75) AS DECIMAL(38,15)), 0) AS DOUBLE) AS act_75th_pct,
       CAST(round(CAST(avg(f.acten25) AS DECIMAL(38,15)), 0) AS DOUBLE) AS act_english_25th_pct,
       CAST(round(CAST(avg(f.actenmid) AS DECIMAL(38,15)), 0) AS DOUBLE) AS act_english_50th_pct,
       CAST(round(CAST(avg(f.acten75) AS DECIMAL(38,15)), 0) AS DOUBLE) AS act_english_75th_pct,
       CAST(round(CAST(avg(f.actmt25) AS DECIMAL(38,15)), 0) AS DOUBLE) AS act_math_25th_pct,
       CAST(round(CAST(avg(f.actmtmid) AS DECIMAL(38,15)), 0) AS DOUBLE) AS act_math_50th_pct,
       CAST(round(CAST(avg(f.actmt75) AS DECIMAL(38,15)), 0) AS DOUBLE) AS act_math_75th_pct
FROM stored_admissions f JOIN stored_institutions i ON f.unitid = i.unitid
GROUP BY f.year, i.stabbr
ORDER BY f.year NULLS LAST, i.stabbr NULLS LAST
)
SELECT year, state, metric_type, value
FROM (SELECT * FROM r WHERE state IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR metric_type IN (act_25th_pct, act_50th_pct, act_75th_pct, act_english_25th_pct, act_english_50th_pct, act_english_75th_pct, act_math_25th_pct, act_math_50th_pct, act_math_75th_pct))
