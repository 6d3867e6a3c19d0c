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
ca_ranked AS (SELECT *, row_number() OVER (ORDER BY chg, country_code, f0, f1) AS pos FROM ca),
both_lists AS (SELECT * FROM ca_ranked WHERE country_code IN (SELECT country_code FROM cp)),
best AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY pos) AS rn FROM both_lists)
SELECT country_code, country_name, region FROM best WHERE rn = 1
