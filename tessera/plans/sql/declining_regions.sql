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
cohort AS (
  SELECT p0.region, p0.income_group, p0.country_name AS name0,
         p0.forest_area_sqkm AS f0, p0.total_area_sqkm AS a0, p1.forest_area_sqkm AS f1, p1.total_area_sqkm AS a1
  FROM p0 JOIN p1 ON p0.country_code = p1.country_code
  WHERE p0.forest_area_sqkm IS NOT NULL AND p0.total_area_sqkm IS NOT NULL
    AND p1.forest_area_sqkm IS NOT NULL AND p1.total_area_sqkm IS NOT NULL
),
g AS (
  SELECT region, round(TRY_CAST(printf('%.14e', sum(f0) / NULLIF(sum(a0), 0) * 100) AS DECIMAL(38,18)), 2)::DOUBLE AS fp0, round(TRY_CAST(printf('%.14e', sum(f1) / NULLIF(sum(a1), 0) * 100) AS DECIMAL(38,18)), 2)::DOUBLE AS fp1
  FROM cohort GROUP BY region
),
w AS (
  SELECT country_name AS region,
         max(CASE WHEN year = 1990 THEN percent_forest END) AS fp0,
         max(CASE WHEN year = 2016 THEN percent_forest END) AS fp1
  FROM panel WHERE country_name = 'World' AND year IN (1990, 2016) GROUP BY country_name
),
outlook AS (
  SELECT region, fp0 AS forest_percent_1990, fp1 AS forest_percent_2016,
         CASE WHEN region IS NULL THEN NULL ELSE (fp1::DECIMAL(38,2) - fp0::DECIMAL(38,2))::DOUBLE END AS percent_change
  FROM (SELECT * FROM g UNION ALL SELECT * FROM w WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.region = 'World'))
)
SELECT * FROM outlook WHERE percent_change < 0 AND region IS DISTINCT FROM 'World'
