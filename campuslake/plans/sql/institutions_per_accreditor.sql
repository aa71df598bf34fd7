-- Institutions per year and accrediting agency with the agency's share of the year, 2 places.
WITH g AS (SELECT year, accredagency, count(*) AS institutions FROM stored_scorecard_info GROUP BY year, accredagency),
t AS (SELECT *, sum(institutions) OVER (PARTITION BY year) AS total FROM g)
SELECT CAST(year AS SMALLINT) AS year, accredagency, institutions,
       CAST((2 * institutions * 10000 + total) // (2 * total) AS DOUBLE) / 100 AS share_pct
FROM t
