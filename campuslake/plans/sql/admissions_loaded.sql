-- The institution_admissions table after loading every scorecard row against the loaded dimension: orphans and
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
         CASE WHEN s.adm_rate IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.adm_rate) THEN NULL ELSE s.adm_rate END AS adm_rate_t,
         CASE WHEN s.satvr25 IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.satvr25) THEN NULL ELSE s.satvr25 END AS satvr25_t,
         CASE WHEN s.satvr75 IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.satvr75) THEN NULL ELSE s.satvr75 END AS satvr75_t,
         CASE WHEN s.satmt25 IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.satmt25) THEN NULL ELSE s.satmt25 END AS satmt25_t,
         CASE WHEN s.satmt75 IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.satmt75) THEN NULL ELSE s.satmt75 END AS satmt75_t,
         CASE WHEN s.satvrmid IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.satvrmid) THEN NULL ELSE s.satvrmid END AS satvrmid_t,
         CASE WHEN s.satmtmid IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.satmtmid) THEN NULL ELSE s.satmtmid END AS satmtmid_t,
         CASE WHEN s.actcm25 IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.actcm25) THEN NULL ELSE s.actcm25 END AS actcm25_t,
         CASE WHEN s.actcm75 IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.actcm75) THEN NULL ELSE s.actcm75 END AS actcm75_t,
         CASE WHEN s.acten25 IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.acten25) THEN NULL ELSE s.acten25 END AS acten25_t,
         CASE WHEN s.acten75 IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.acten75) THEN NULL ELSE s.acten75 END AS acten75_t,
         CASE WHEN s.actmt25 IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.actmt25) THEN NULL ELSE s.actmt25 END AS actmt25_t,
         CASE WHEN s.actmt75 IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.actmt75) THEN NULL ELSE s.actmt75 END AS actmt75_t,
         CASE WHEN s.actcmmid IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.actcmmid) THEN NULL ELSE s.actcmmid END AS actcmmid_t,
         CASE WHEN s.actenmid IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.actenmid) THEN NULL ELSE s.actenmid END AS actenmid_t,
         CASE WHEN s.actmtmid IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.actmtmid) THEN NULL ELSE s.actmtmid END AS actmtmid_t,
         CASE WHEN s.sat_avg IS NULL OR list_contains(['', 'NA', 'NULL', 'NaN', 'N/A', 'null', 'nan', 'None', '#N/A', '<NA>', 'n/a'], s.sat_avg) THEN NULL ELSE s.sat_avg END AS sat_avg_t
  FROM sr s
), sp AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(unitid_t), '^[+-]?[0-9]+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(unitid_t), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS uid,
         CAST(substr(source_file, length(source_file) - 13, 4) AS INTEGER) + 1 AS yr,
         CASE WHEN regexp_matches(trim(adm_rate_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(adm_rate_t) AS FLOAT) END AS adm_rate_v,
         CASE WHEN regexp_matches(trim(satvr25_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(satvr25_t) AS FLOAT) END AS satvr25_v,
         CASE WHEN regexp_matches(trim(satvr75_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(satvr75_t) AS FLOAT) END AS satvr75_v,
         CASE WHEN regexp_matches(trim(satmt25_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(satmt25_t) AS FLOAT) END AS satmt25_v,
         CASE WHEN regexp_matches(trim(satmt75_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(satmt75_t) AS FLOAT) END AS satmt75_v,
         CASE WHEN regexp_matches(trim(satvrmid_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(satvrmid_t) AS FLOAT) END AS satvrmid_v,
         CASE WHEN regexp_matches(trim(satmtmid_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(satmtmid_t) AS FLOAT) END AS satmtmid_v,
         CASE WHEN regexp_matches(trim(actcm25_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(actcm25_t) AS FLOAT) END AS actcm25_v,
         CASE WHEN regexp_matches(trim(actcm75_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(actcm75_t) AS FLOAT) END AS actcm75_v,
         CASE WHEN regexp_matches(trim(acten25_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(acten25_t) AS FLOAT) END AS acten25_v,
         CASE WHEN regexp_matches(trim(acten75_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(acten75_t) AS FLOAT) END AS acten75_v,
         CASE WHEN regexp_matches(trim(actmt25_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(actmt25_t) AS FLOAT) END AS actmt25_v,
         CASE WHEN regexp_matches(trim(actmt75_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(actmt75_t) AS FLOAT) END AS actmt75_v,
         CASE WHEN regexp_matches(trim(actcmmid_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(actcmmid_t) AS FLOAT) END AS actcmmid_v,
         CASE WHEN regexp_matches(trim(actenmid_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(actenmid_t) AS FLOAT) END AS actenmid_v,
         CASE WHEN regexp_matches(trim(actmtmid_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(actmtmid_t) AS FLOAT) END AS actmtmid_v,
         CASE WHEN regexp_matches(trim(sat_avg_t), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(sat_avg_t) AS FLOAT) END AS sat_avg_v
  FROM sv
), sok AS (
  SELECT * FROM sp WHERE uid IN (SELECT unitid FROM dim) AND yr BETWEEN 1980 AND 2100 AND (adm_rate_t IS NULL OR adm_rate_v IS NOT NULL) AND (adm_rate_v IS NULL OR adm_rate_v BETWEEN 0 AND 1) AND (satvr25_t IS NULL OR satvr25_v IS NOT NULL) AND (satvr25_v IS NULL OR satvr25_v BETWEEN 200 AND 800) AND (satvr75_t IS NULL OR satvr75_v IS NOT NULL) AND (satvr75_v IS NULL OR satvr75_v BETWEEN 200 AND 800) AND (satmt25_t IS NULL OR satmt25_v IS NOT NULL) AND (satmt25_v IS NULL OR satmt25_v BETWEEN 200 AND 800) AND (satmt75_t IS NULL OR satmt75_v IS NOT NULL) AND (satmt75_v IS NULL OR satmt75_v BETWEEN 200 AND 800) AND (satvrmid_t IS NULL OR satvrmid_v IS NOT NULL) AND (satvrmid_v IS NULL OR satvrmid_v BETWEEN 200 AND 800) AND (satmtmid_t IS NULL OR satmtmid_v IS NOT NULL) AND (satmtmid_v IS NULL OR satmtmid_v BETWEEN 200 AND 800) AND (actcm25_t IS NULL OR actcm25_v IS NOT NULL) AND (actcm25_v IS NULL OR actcm25_v BETWEEN 1 AND 36) AND (actcm75_t IS NULL OR actcm75_v IS NOT NULL) AND (actcm75_v IS NULL OR actcm75_v BETWEEN 1 AND 36) AND (acten25_t IS NULL OR acten25_v IS NOT NULL) AND (acten25_v IS NULL OR acten25_v BETWEEN 1 AND 36) AND (acten75_t IS NULL OR acten75_v IS NOT NULL) AND (acten75_v IS NULL OR acten75_v BETWEEN 1 AND 36) AND (actmt25_t IS NULL OR actmt25_v IS NOT NULL) AND (actmt25_v IS NULL OR actmt25_v BETWEEN 1 AND 36) AND (actmt75_t IS NULL OR actmt75_v IS NOT NULL) AND (actmt75_v IS NULL OR actmt75_v BETWEEN 1 AND 36) AND (actcmmid_t IS NULL OR actcmmid_v IS NOT NULL) AND (actcmmid_v IS NULL OR actcmmid_v BETWEEN 1 AND 36) AND (actenmid_t IS NULL OR actenmid_v IS NOT NULL) AND (actenmid_v IS NULL OR actenmid_v BETWEEN 1 AND 36) AND (actmtmid_t IS NULL OR actmtmid_v IS NOT NULL) AND (actmtmid_v IS NULL OR actmtmid_v BETWEEN 1 AND 36) AND (sat_avg_t IS NULL OR sat_avg_v IS NOT NULL) AND (sat_avg_v IS NULL OR sat_avg_v BETWEEN 200 AND 2400)
), sw AS (
  SELECT * FROM sok
  QUALIFY row_number() OVER (PARTITION BY uid, yr ORDER BY arrived_at DESC NULLS LAST, source_file DESC, row_no DESC) = 1
)
SELECT uid AS unitid, CAST(yr AS SMALLINT) AS year, CAST(adm_rate_v AS FLOAT) AS adm_rate, CAST(satvr25_v AS FLOAT) AS satvr25, CAST(satvr75_v AS FLOAT) AS satvr75, CAST(satmt25_v AS FLOAT) AS satmt25, CAST(satmt75_v AS FLOAT) AS satmt75, CAST(satvrmid_v AS FLOAT) AS satvrmid, CAST(satmtmid_v AS FLOAT) AS satmtmid, CAST(actcm25_v AS FLOAT) AS actcm25, CAST(actcm75_v AS FLOAT) AS actcm75, CAST(acten25_v AS FLOAT) AS acten25, CAST(acten75_v AS FLOAT) AS acten75, CAST(actmt25_v AS FLOAT) AS actmt25, CAST(actmt75_v AS FLOAT) AS actmt75, CAST(actcmmid_v AS FLOAT) AS actcmmid, CAST(actenmid_v AS FLOAT) AS actenmid, CAST(actmtmid_v AS FLOAT) AS actmtmid, CAST(sat_avg_v AS FLOAT) AS sat_avg
FROM sw
UNION ALL
SELECT * FROM stored_admissions f WHERE NOT EXISTS (SELECT 1 FROM sw WHERE sw.uid = f.unitid AND sw.yr = f.year)
