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
  SELECT p0.region, p0.country_code, p0.country_name, p0.forest_area_sqkm AS f0, p1.forest_area_sqkm AS f1,
         p1.forest_area_sqkm - p0.forest_area_sqkm AS change
  FROM p0 JOIN p1 ON p0.country_code = p1.country_code
  WHERE p0.country_name IS NOT NULL AND p0.country_name <> 'World'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY change, country_code, f0, f1) AS rank
  FROM pairs WHERE change IS NOT NULL
)
SELECT region, rank::INTEGER AS rank, country_code, country_name, change FROM ranked WHERE rank <= 5
