-- Change in in-state tuition since the latest earlier year with a value.
WITH v AS (
  SELECT unitid, year, tuitionfee_in,
         lag(year) OVER (PARTITION BY unitid ORDER BY year) AS prev_year,
         lag(tuitionfee_in) OVER (PARTITION BY unitid ORDER BY year) AS prev_tuition_in
  FROM stored_financial WHERE tuitionfee_in IS NOT NULL
), d AS (
  SELECT *, CAST((tuitionfee_in - prev_tuition_in) * 100 AS HUGEINT) AS dc, CAST(prev_tuition_in * 100 AS HUGEINT) AS pc
  FROM v WHERE prev_year IS NOT NULL
)
SELECT unitid, CAST(year AS SMALLINT) AS year, CAST(prev_year AS SMALLINT) AS prev_year,
       tuitionfee_in AS tuition_in, prev_tuition_in,
       CAST(tuitionfee_in - prev_tuition_in AS DECIMAL(11,2)) AS change,
       CASE WHEN pc <> 0 THEN CAST(sign(dc) * sign(pc) * ((2 * abs(dc) * 10000 + abs(pc)) // (2 * abs(pc))) AS DOUBLE) / 100 END
         AS pct_change
FROM d
