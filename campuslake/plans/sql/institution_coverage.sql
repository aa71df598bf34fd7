-- Fact rows per table and the span of years per stored institution.
WITH t AS (
  SELECT unitid, year, 'i' AS k FROM stored_scorecard_info UNION ALL
  SELECT unitid, year, 'f' FROM stored_financial UNION ALL
  SELECT unitid, year, 'a' FROM stored_admissions UNION ALL
  SELECT unitid, year, 'c' FROM stored_completion
), g AS (
  SELECT unitid, count(*) FILTER (WHERE k = 'i') AS info_years, count(*) FILTER (WHERE k = 'f') AS financial_years,
         count(*) FILTER (WHERE k = 'a') AS admissions_years, count(*) FILTER (WHERE k = 'c') AS completion_years,
         min(year) AS first_year, max(year) AS last_year
  FROM t GROUP BY unitid
)
SELECT i.unitid, coalesce(info_years, 0) AS info_years, coalesce(financial_years, 0) AS financial_years,
       coalesce(admissions_years, 0) AS admissions_years, coalesce(completion_years, 0) AS completion_years,
       CAST(first_year AS SMALLINT) AS first_year, CAST(last_year AS SMALLINT) AS last_year
FROM stored_institutions i LEFT JOIN g ON i.unitid = g.unitid
