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
w AS (
  SELECT row_number() OVER () AS rid, p0.forest_area_sqkm AS v0, p1.forest_area_sqkm AS v1
  FROM p0 JOIN p1 ON p0.country_code = p1.country_code WHERE p0.country_name = 'World'
),
c AS (
  SELECT country_code, country_name, total_area_sqkm FROM p1
  WHERE country_name IS NOT NULL AND country_name <> 'World' AND total_area_sqkm IS NOT NULL
),
ranked AS (
  SELECT w.v0, w.v1, c.country_name, c.total_area_sqkm,
         row_number() OVER (PARTITION BY w.rid ORDER BY abs(c.total_area_sqkm - abs(w.v1 - w.v0)) NULLS LAST,
                            c.country_code, c.country_name, c.total_area_sqkm) AS rn
  FROM w CROSS JOIN c
)
SELECT v0 AS forest_area_1990, v1 AS forest_area_2016, v1 - v0 AS forest_area_change,
       round(TRY_CAST(printf('%.14e', (v1 - v0) / NULLIF(v0, 0) * 100) AS DECIMAL(38,18)), 2)::DOUBLE AS percent_change,
       country_name AS closest_country, total_area_sqkm AS closest_country_area
FROM ranked WHERE rn = 1
