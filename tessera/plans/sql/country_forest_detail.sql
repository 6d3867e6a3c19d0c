-- Joined country-year panel: forest and land area on (code, year), dimension on code.
WITH panel AS (
  SELECT f.country_code, f.country_name, f.year, f.forest_area_sqkm, l.total_area_sq_mi,
         l.total_area_sq_mi * 2.59 AS total_area_sqkm, r.region, r.income_group,
         round(TRY_CAST(printf('%.14e', f.forest_area_sqkm / NULLIF(l.total_area_sq_mi * 2.59, 0) * 100) AS DECIMAL(38,18)), 2)::DOUBLE AS percent_forest
  FROM forest_area f
  JOIN land_area l ON f.country_code = l.country_code AND f.year = l.year
  JOIN regions r ON r.country_code = f.country_code
),
p0 AS (SELECT * FROM panel WHERE year = 1990),
p1 AS (SELECT * FROM panel WHERE year = 2016),
pairs AS (
  SELECT p0.country_code, p0.country_name, p0.region, p0.forest_area_sqkm AS f0, p1.forest_area_sqkm AS f1,
         p1.forest_area_sqkm - p0.forest_area_sqkm AS chg,
         CASE WHEN p0.forest_area_sqkm > 0 THEN round(TRY_CAST(printf('%.14e', (p1.forest_area_sqkm - p0.forest_area_sqkm) / p0.forest_area_sqkm * 100) AS DECIMAL(38,18)), 2)::DOUBLE END AS pct
  FROM p0 JOIN p1 ON p0.country_code = p1.country_code
  WHERE p0.country_name IS NOT NULL AND p0.country_name <> 'World'
    AND p0.forest_area_sqkm IS NOT NULL AND p1.forest_area_sqkm IS NOT NULL
),
ca AS (SELECT * FROM pairs ORDER BY chg NULLS LAST, country_code, f0, f1 LIMIT 5),
cp AS (SELECT * FROM pairs WHERE f0 > 0 ORDER BY pct NULLS LAST, country_code, f0, f1 LIMIT 5),
t1r AS (
  SELECT country_name, region, percent_forest AS s, CASE WHEN percent_forest <= 25 THEN '0-25%' WHEN percent_forest <= 50 THEN '25-50%' WHEN percent_forest <= 75 THEN '50-75%' ELSE '75-100%' END AS band
  FROM p1 WHERE country_name <> 'World' AND percent_forest IS NOT NULL
),
sa AS (SELECT * FROM pairs WHERE f1 > f0 ORDER BY chg DESC NULLS LAST, country_code, f0, f1 LIMIT 2),
sp AS (SELECT * FROM pairs WHERE f1 > f0 AND f0 > 0 ORDER BY pct DESC NULLS LAST, country_code, f0, f1 LIMIT 1)
SELECT 'CONCERN_ABSOLUTE' AS query_type, country_name, region, chg AS change_value, NULL::VARCHAR AS quartile FROM ca
UNION ALL SELECT 'CONCERN_PERCENT', country_name, region, pct, NULL FROM cp
UNION ALL SELECT 'SUCCESS_ABSOLUTE', country_name, region, chg, NULL FROM sa
UNION ALL SELECT 'SUCCESS_PERCENT', country_name, region, pct, NULL FROM sp
UNION ALL SELECT 'QUARTILE_COUNT', band, NULL, count(*)::DOUBLE, band FROM t1r GROUP BY band
UNION ALL SELECT 'TOP_QUARTILE', country_name, region, s, '75-100%' FROM t1r WHERE s > 75
UNION ALL SELECT 'US_COMPARISON', 'Countries above US', NULL,
  (SELECT count(*) FROM t1r WHERE s > (SELECT percent_forest FROM p1 WHERE country_name = 'Norvane Union'))::DOUBLE, NULL
ORDER BY query_type, change_value DESC
