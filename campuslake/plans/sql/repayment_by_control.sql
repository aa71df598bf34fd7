-- Per year and same-year control: institutions, 1 - rounded mean default rate and mean in-state tuition.
WITH g AS (
  SELECT f.year, s.control, count(*) AS institutions,
         sum(CAST(round(CAST(CAST(f.cdr3 AS VARCHAR) AS DOUBLE) * 1e12) AS HUGEINT)) AS sc, count(f.cdr3) AS nc,
         sum(CAST(f.tuitionfee_in * 100 AS HUGEINT)) AS si, count(f.tuitionfee_in) AS ni
  FROM stored_financial f JOIN stored_scorecard_info s ON f.unitid = s.unitid AND f.year = s.year
  GROUP BY f.year, s.control
)
SELECT CAST(year AS SMALLINT) AS year,
       CASE control WHEN 1 THEN 'Public' WHEN 2 THEN 'Private / Nonprofit' WHEN 3 THEN 'Proprietary'
            ELSE CAST(control AS VARCHAR) END AS institution_type,
       institutions,
       CASE WHEN nc > 0 THEN CAST(100 - sign(sc) * ((2 * abs(sc) * 100 + nc * 1000000000000)
            // (2 * nc * 1000000000000)) AS DOUBLE) / 100 END AS avg_repayment_rate,
       CASE WHEN ni > 0 THEN CAST(sign(si) * ((2 * abs(si) + ni) // (2 * ni)) AS DOUBLE) / 100 END AS avg_tuition_in
FROM g
