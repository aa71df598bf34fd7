-- The Carnegie trend in long form, null class labelled None, null values kept.
WITH g AS (
  SELECT i.ccbasic, f.year,
         sum(CAST(round(CAST(CAST(f.cdr3 AS VARCHAR) AS DOUBLE) * 1e12) AS HUGEINT)) AS sc, count(f.cdr3) AS nc,
         sum(CAST(f.tuitionfee_in * 100 AS HUGEINT)) AS si, count(f.tuitionfee_in) AS ni,
         sum(CAST(f.tuitionfee_out * 100 AS HUGEINT)) AS so, count(f.tuitionfee_out) AS no_
  FROM stored_financial f JOIN stored_institutions i ON f.unitid = i.unitid
  GROUP BY i.ccbasic, f.year
), t AS (
  SELECT coalesce(ccbasic, 'None') AS carnegie_class, CAST(year AS SMALLINT) AS year,
         CASE WHEN nc > 0 THEN CAST(100 - sign(sc) * ((2 * abs(sc) * 100 + nc * 1000000000000)
              // (2 * nc * 1000000000000)) AS DOUBLE) / 100 END AS avg_repayment_rate,
         CASE WHEN ni > 0 THEN CAST(sign(si) * ((2 * abs(si) + ni) // (2 * ni)) AS DOUBLE) / 100 END AS avg_tuition_in,
         CASE WHEN no_ > 0 THEN CAST(sign(so) * ((2 * abs(so) + no_) // (2 * no_)) AS DOUBLE) / 100 END AS avg_tuition_out
  FROM g
)
SELECT year, carnegie_class, metric_type, value
FROM t UNPIVOT INCLUDE NULLS (value FOR metric_type IN (avg_repayment_rate, avg_tuition_in, avg_tuition_out))
