-- The institution_completion table after loading every scorecard row against the loaded dimension: orphans and
-- rows breaking one of this table's rules are left out, and the last accepted row per (unitid, year) replaces
-- the stored row.
WITH r AS (
  SELECT h.*, m.arrived_at
  FROM (SELECT DISTINCT * FROM hd_extract) h LEFT JOIN extract_manifest m ON h.source_file = m.file_name
), v AS (
  SELECT source_file, row_no, arrived_at,
         CASE WHEN unitid IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], unitid) THEN NULL ELSE unitid END AS unitid_t,
         CASE WHEN instnm IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], instnm) THEN NULL ELSE instnm END AS instnm_t,
         CASE WHEN addr IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], addr) THEN NULL ELSE addr END AS addr_t,
         CASE WHEN city IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], city) THEN NULL ELSE city END AS city_t,
         CASE WHEN stabbr IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], stabbr) THEN NULL ELSE stabbr END AS stabbr_t,
         CASE WHEN zip IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], zip) THEN NULL ELSE zip END AS zip_t,
         CASE WHEN fips IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], fips) THEN NULL ELSE fips END AS fips_t,
         CASE WHEN countycd IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], countycd) THEN NULL ELSE countycd END AS countycd_t,
         CASE WHEN countynm IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], countynm) THEN NULL ELSE countynm END AS countynm_t,
         CASE WHEN cbsa IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], cbsa) THEN NULL ELSE cbsa END AS cbsa_t,
         CASE WHEN csa IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], csa) THEN NULL ELSE csa END AS csa_t,
         CASE WHEN cbsatype IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], cbsatype) THEN NULL ELSE cbsatype END AS cbsatype_t,
         CASE WHEN latitude IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], latitude) THEN NULL ELSE latitude END AS latitude_t,
         CASE WHEN longitud IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], longitud) THEN NULL ELSE longitud END AS longitud_t,
         CASE WHEN ccbasic IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], ccbasic) THEN NULL ELSE ccbasic END AS ccbasic_t
  FROM r
), p AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(unitid_t), '^[+-]?[0-9]+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(unitid_t), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS uid,
         CASE WHEN regexp_matches(trim(cbsatype_t), '^[+-]?[0-9]+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(cbsatype_t), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS cbsatype_v,
         CASE WHEN regexp_matches(trim(latitude_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(latitude_t) AS FLOAT) END AS lat_v,
         CASE WHEN regexp_matches(trim(longitud_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(longitud_t) AS FLOAT) END AS lon_v,
         CASE WHEN regexp_matches(trim(ccbasic_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(ccbasic_t) AS DECIMAL(38,18)) END AS cc_v,
         CAST(substr(source_file, length(source_file) - 7, 4) AS INTEGER) AS yr
  FROM v
), ok AS (
  SELECT * FROM p WHERE unitid_t IS NOT NULL AND uid IS NOT NULL AND instnm_t IS NOT NULL AND (stabbr_t IS NULL OR length(rtrim(stabbr_t)) <= 2) AND (zip_t IS NULL OR length(rtrim(zip_t)) <= 10) AND (fips_t IS NULL OR length(rtrim(fips_t)) <= 5) AND (countycd_t IS NULL OR length(rtrim(countycd_t)) <= 5) AND (cbsa_t IS NULL OR length(rtrim(cbsa_t)) <= 5) AND (csa_t IS NULL OR length(rtrim(csa_t)) <= 3) AND (cbsatype_t IS NULL OR cbsatype_v IN (1, 2, -2)) AND (latitude_t IS NULL OR lat_v IS NOT NULL) AND (longitud_t IS NULL OR lon_v IS NOT NULL) AND yr BETWEEN 1980 AND 2100
), w AS (
  SELECT * FROM ok
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY arrived_at DESC NULLS LAST, source_file DESC, row_no DESC) = 1
), dim AS (
  SELECT uid AS unitid, instnm_t AS instnm, addr_t AS addr, city_t AS city, stabbr_t AS stabbr, zip_t AS zip, fips_t AS fips, countycd_t AS countycd, countynm_t AS countynm,
       cbsa_t AS cbsa, CAST(cbsatype_v AS SMALLINT) AS cbsatype, csa_t AS csa, lat_v AS latitude, lon_v AS longitud,
       CASE WHEN cc_v BETWEEN 0 AND 33 THEN CAST(CAST(floor(cc_v) AS INTEGER) AS VARCHAR) END AS ccbasic,
       CAST(yr AS SMALLINT) AS year
FROM w
UNION ALL
SELECT * FROM stored_institutions s WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.uid = s.unitid)
), sr AS (
  SELECT s.*, m.arrived_at FROM (SELECT DISTINCT ON (source_file, row_no) * FROM scorecard_extract ORDER BY source_file, row_no) s
  LEFT JOIN extract_manifest m ON s.source_file = m.file_name
), sv AS (
  SELECT s.source_file, s.row_no, s.arrived_at,
         CASE WHEN s.unitid IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.unitid) THEN NULL ELSE s.unitid END AS unitid_t,
         CASE WHEN s.c150_4 IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.c150_4) THEN NULL ELSE s.c150_4 END AS c150_4_t,
         CASE WHEN s.c150_4_white IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.c150_4_white) THEN NULL ELSE s.c150_4_white END AS c150_4_white_t,
         CASE WHEN s.c150_4_black IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.c150_4_black) THEN NULL ELSE s.c150_4_black END AS c150_4_black_t,
         CASE WHEN s.c150_4_hisp IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.c150_4_hisp) THEN NULL ELSE s.c150_4_hisp END AS c150_4_hisp_t,
         CASE WHEN s.c150_4_asian IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.c150_4_asian) THEN NULL ELSE s.c150_4_asian END AS c150_4_asian_t,
         CASE WHEN s.c150_4_aian IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.c150_4_aian) THEN NULL ELSE s.c150_4_aian END AS c150_4_aian_t,
         CASE WHEN s.c150_4_nhpi IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.c150_4_nhpi) THEN NULL ELSE s.c150_4_nhpi END AS c150_4_nhpi_t,
         CASE WHEN s.c150_4_2mor IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.c150_4_2mor) THEN NULL ELSE s.c150_4_2mor END AS c150_4_2mor_t,
         CASE WHEN s.c150_4_nra IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.c150_4_nra) THEN NULL ELSE s.c150_4_nra END AS c150_4_nra_t,
         CASE WHEN s.c150_4_unkn IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.c150_4_unkn) THEN NULL ELSE s.c150_4_unkn END AS c150_4_unkn_t
  FROM sr s
), sp AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(unitid_t), '^[+-]?[0-9]+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(unitid_t), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS uid,
         CAST(substr(source_file, length(source_file) - 13, 4) AS INTEGER) + 1 AS yr,
         CASE WHEN regexp_matches(trim(c150_4_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(c150_4_t) AS FLOAT) END AS c150_4_v,
         CASE WHEN regexp_matches(trim(c150_4_white_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(c150_4_white_t) AS FLOAT) END AS c150_4_white_v,
         CASE WHEN regexp_matches(trim(c150_4_black_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(c150_4_black_t) AS FLOAT) END AS c150_4_black_v,
         CASE WHEN regexp_matches(trim(c150_4_hisp_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(c150_4_hisp_t) AS FLOAT) END AS c150_4_hisp_v,
         CASE WHEN regexp_matches(trim(c150_4_asian_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(c150_4_asian_t) AS FLOAT) END AS c150_4_asian_v,
         CASE WHEN regexp_matches(trim(c150_4_aian_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(c150_4_aian_t) AS FLOAT) END AS c150_4_aian_v,
         CASE WHEN regexp_matches(trim(c150_4_nhpi_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(c150_4_nhpi_t) AS FLOAT) END AS c150_4_nhpi_v,
         CASE WHEN regexp_matches(trim(c150_4_2mor_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(c150_4_2mor_t) AS FLOAT) END AS c150_4_2mor_v,
         CASE WHEN regexp_matches(trim(c150_4_nra_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(c150_4_nra_t) AS FLOAT) END AS c150_4_nra_v,
         CASE WHEN regexp_matches(trim(c150_4_unkn_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(c150_4_unkn_t) AS FLOAT) END AS c150_4_unkn_v
  FROM sv
), sok AS (
  SELECT * FROM sp WHERE uid IN (SELECT unitid FROM dim) AND yr BETWEEN 1980 AND 2100 AND (c150_4_t IS NULL OR c150_4_v IS NOT NULL) AND (c150_4_white_t IS NULL OR c150_4_white_v IS NOT NULL) AND (c150_4_black_t IS NULL OR c150_4_black_v IS NOT NULL) AND (c150_4_hisp_t IS NULL OR c150_4_hisp_v IS NOT NULL) AND (c150_4_asian_t IS NULL OR c150_4_asian_v IS NOT NULL) AND (c150_4_aian_t IS NULL OR c150_4_aian_v IS NOT NULL) AND (c150_4_nhpi_t IS NULL OR c150_4_nhpi_v IS NOT NULL) AND (c150_4_2mor_t IS NULL OR c150_4_2mor_v IS NOT NULL) AND (c150_4_nra_t IS NULL OR c150_4_nra_v IS NOT NULL) AND (c150_4_unkn_t IS NULL OR c150_4_unkn_v IS NOT NULL)
), sw AS (
  SELECT * FROM sok
  QUALIFY row_number() OVER (PARTITION BY uid, yr ORDER BY arrived_at DESC NULLS LAST, source_file DESC, row_no DESC) = 1
)
SELECT uid AS unitid, CAST(yr AS SMALLINT) AS year, CAST(c150_4_v AS FLOAT) AS c150_4, CAST(c150_4_white_v AS FLOAT) AS c150_4_white, CAST(c150_4_black_v AS FLOAT) AS c150_4_black, CAST(c150_4_hisp_v AS FLOAT) AS c150_4_hisp, CAST(c150_4_asian_v AS FLOAT) AS c150_4_asian, CAST(c150_4_aian_v AS FLOAT) AS c150_4_aian, CAST(c150_4_nhpi_v AS FLOAT) AS c150_4_nhpi, CAST(c150_4_2mor_v AS FLOAT) AS c150_4_2mor, CAST(c150_4_nra_v AS FLOAT) AS c150_4_nra, CAST(c150_4_unkn_v AS FLOAT) AS c150_4_unkn
FROM sw
UNION ALL
SELECT * FROM stored_completion f WHERE NOT EXISTS (SELECT 1 FROM sw WHERE sw.uid = f.unitid AND sw.yr = f.year)
