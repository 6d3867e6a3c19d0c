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
SELECT year, CASE WHEN percent_forest <= 25 THEN '0-25%' WHEN percent_forest <= 50 THEN '25-50%' WHEN percent_forest <= 75 THEN '50-75%' ELSE '75-100%' END AS quartile, count(*) AS countries
FROM panel
WHERE country_name IS NOT NULL AND country_name <> 'World' AND percent_forest IS NOT NULL
GROUP BY ALL
