-- Key problems of the raw panel tables.
WITH raw AS (
  SELECT 'forest_area' AS table_name, country_code, year, forest_area_sqkm AS measure FROM forest_area
  UNION ALL
  SELECT 'land_area', country_code, year, total_area_sq_mi FROM land_area
),
codes AS (SELECT DISTINCT table_name, country_code FROM raw),
expected AS (SELECT table_name, country_code, y.year FROM codes, range(1990, 2017) AS y(year))
SELECT table_name, 'duplicate_key' AS rule, country_code, year FROM raw
  GROUP BY table_name, country_code, year HAVING count(*) > 1
UNION
SELECT table_name, 'null_value', country_code, year FROM raw WHERE measure IS NULL
UNION
SELECT e.table_name, 'missing_year', e.country_code, e.year::INTEGER FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM raw r WHERE r.table_name = e.table_name AND r.country_code = e.country_code AND r.year = e.year)
UNION
SELECT table_name, 'no_region', country_code, NULL::INTEGER FROM codes
  WHERE country_code NOT IN (SELECT country_code FROM regions)
UNION
SELECT 'land_area', 'zero_area', country_code, year FROM land_area WHERE total_area_sq_mi = 0
