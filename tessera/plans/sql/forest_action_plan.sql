-- Countries by forest loss, each with the most similar country that gained forest, from all pairs of the two.
WITH known AS (
  SELECT 'forest' AS measure, country_code, year, avg(DISTINCT forest_area_sqkm) AS v FROM forest_area WHERE year BETWEEN 1990 AND 2016 GROUP BY ALL
  UNION ALL
  SELECT 'land', country_code, year, avg(DISTINCT total_area_sq_mi) FROM land_area WHERE year BETWEEN 1990 AND 2016 GROUP BY ALL
),
grid AS (
  SELECT measure, country_code, year::INT AS year
  FROM (SELECT DISTINCT country_code FROM known), range(1990, 2017) AS y(year), (VALUES ('forest'), ('land')) AS m(measure)
),
near AS (
  SELECT g.*, k.v,
         (SELECT max(a.year) FROM known a WHERE a.measure = g.measure AND a.country_code = g.country_code AND a.v IS NOT NULL AND a.year < g.year) AS y0,
         (SELECT min(b.year) FROM known b WHERE b.measure = g.measure AND b.country_code = g.country_code AND b.v IS NOT NULL AND b.year > g.year) AS y1
  FROM grid g LEFT JOIN known k USING (measure, country_code, year)
),
filled AS (
  SELECT n.measure, n.country_code, n.year,
         CASE WHEN n.v IS NOT NULL THEN n.v ELSE a.v + (b.v - a.v) * (n.year - n.y0) / (n.y1 - n.y0) END AS v,
         CASE WHEN n.v IS NOT NULL THEN 'reported' WHEN n.y0 IS NOT NULL AND n.y1 IS NOT NULL THEN 'interpolated' ELSE 'missing' END AS source
  FROM near n
  LEFT JOIN known a ON a.measure = n.measure AND a.country_code = n.country_code AND a.year = n.y0
  LEFT JOIN known b ON b.measure = n.measure AND b.country_code = n.country_code AND b.year = n.y1
),
panel AS (
  SELECT f.country_code, f.year, f.v AS forest, l.v * 2.59 AS land
  FROM filled f JOIN filled l ON l.country_code = f.country_code AND l.year = f.year AND l.measure = 'land'
  WHERE f.measure = 'forest'
),
countries AS (
  SELECT a.country_code, r.region, a.forest, a.land, b.forest - a.forest AS change
  FROM panel a JOIN panel b ON b.country_code = a.country_code AND a.year = 1990 AND b.year = 2016
  JOIN regions r ON r.country_code = a.country_code WHERE r.region <> 'World'
),
losses AS (
  SELECT *, row_number() OVER (ORDER BY change, country_code) AS priority, sum(change) OVER (ORDER BY change, country_code ROWS UNBOUNDED PRECEDING) AS upto
  FROM countries WHERE change < 0
),
models AS (
  SELECT l.country_code, m.country_code AS model_code, sqrt((ln(l.forest) - ln(m.forest)) ** 2 + (ln(l.land) - ln(m.land)) ** 2) AS distance
  FROM losses l JOIN countries m ON m.change > 0 AND m.forest > 0 AND m.land > 0 AND l.forest > 0 AND l.land > 0
  QUALIFY row_number() OVER (PARTITION BY l.country_code ORDER BY distance, m.country_code) = 1
)
SELECT priority, country_code, region, -change AS loss_sqkm, upto / (SELECT sum(change) FROM losses) AS cumulative_share, model_code, distance
FROM losses LEFT JOIN models USING (country_code)
