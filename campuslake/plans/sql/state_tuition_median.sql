-- Exact median, minimum and maximum in-state tuition per year and state.
WITH v AS (
  SELECT f.year, i.stabbr, CAST(f.tuitionfee_in * 100 AS HUGEINT) AS c,
         row_number() OVER (PARTITION BY f.year, i.stabbr ORDER BY f.tuitionfee_in) AS r,
         count(*) OVER (PARTITION BY f.year, i.stabbr) AS n
  FROM stored_financial f JOIN stored_institutions i ON f.unitid = i.unitid
  WHERE i.stabbr IS NOT NULL AND f.tuitionfee_in IS NOT NULL
)
SELECT CAST(year AS SMALLINT) AS year, stabbr AS state, max(n) AS institutions,
       CAST(min(c) AS DOUBLE) / 100 AS min_tuition_in,
       CAST((2 * sum(c) FILTER (WHERE r = (n + 1) // 2 OR r = n // 2 + 1 AND n % 2 = 0)
             + CASE WHEN max(n) % 2 = 0 THEN 2 ELSE 1 END)
            // (2 * CASE WHEN max(n) % 2 = 0 THEN 2 ELSE 1 END) AS DOUBLE) / 100 AS median_tuition_in,
       CAST(max(c) AS DOUBLE) / 100 AS max_tuition_in
FROM v GROUP BY year, stabbr
