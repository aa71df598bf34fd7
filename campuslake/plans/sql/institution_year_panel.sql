-- One row per institution and year of any fact table, with key measures of each.
WITH k AS (
  SELECT unitid, year FROM stored_scorecard_info UNION SELECT unitid, year FROM stored_financial
  UNION SELECT unitid, year FROM stored_admissions UNION SELECT unitid, year FROM stored_completion
)
SELECT k.unitid, CAST(k.year AS SMALLINT) AS year, i.instnm, i.stabbr, i.ccbasic, s.control,
       f.tuitionfee_in, f.tuitionfee_out, f.cdr3, a.adm_rate, a.sat_avg, c.c150_4
FROM k
LEFT JOIN stored_institutions i ON k.unitid = i.unitid
LEFT JOIN stored_scorecard_info s ON k.unitid = s.unitid AND k.year = s.year
LEFT JOIN stored_financial f ON k.unitid = f.unitid AND k.year = f.year
LEFT JOIN stored_admissions a ON k.unitid = a.unitid AND k.year = a.year
LEFT JOIN stored_completion c ON k.unitid = c.unitid AND k.year = c.year
