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
p1 AS (SELECT * FROM panel WHERE year = 2016)
SELECT c.country_code, c.year, p.forest_area_sqkm AS forest_prev, c.forest_area_sqkm AS forest_curr,
       c.forest_area_sqkm - p.forest_area_sqkm AS change,
       round(TRY_CAST(printf('%.14e', (c.forest_area_sqkm - p.forest_area_sqkm) / NULLIF(p.forest_area_sqkm, 0) * 100) AS DECIMAL(38,18)), 2)::DOUBLE AS percent_change
FROM panel c JOIN panel p ON c.country_code = p.country_code AND p.year = c.year - 1
