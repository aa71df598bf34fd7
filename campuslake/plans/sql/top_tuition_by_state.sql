-- Per year and state, the ten highest out-of-state tuitions; ties by unitid.
SELECT CAST(year AS SMALLINT) AS year, state, CAST(rank AS INTEGER) AS rank, unitid, institution_name, tuition_out
FROM (
  SELECT f.year, i.stabbr AS state, f.unitid, i.instnm AS institution_name, f.tuitionfee_out AS tuition_out,
         row_number() OVER (PARTITION BY f.year, i.stabbr ORDER BY f.tuitionfee_out DESC, f.unitid) AS rank
  FROM stored_financial f JOIN stored_institutions i ON f.unitid = i.unitid
  WHERE i.stabbr IS NOT NULL AND f.tuitionfee_out IS NOT NULL
) WHERE rank <= 10
ORDER BY year, state, rank
