-- Least-squares slope of forest area on year per code.
SELECT country_code,
       count(forest_area_sqkm) AS points,
       CASE WHEN min(CASE WHEN forest_area_sqkm IS NOT NULL THEN year END)
               < max(CASE WHEN forest_area_sqkm IS NOT NULL THEN year END)
            THEN covar_pop(year::DOUBLE, forest_area_sqkm)
                 / var_pop(CASE WHEN forest_area_sqkm IS NOT NULL THEN year::DOUBLE END)
       END AS slope
FROM forest_area
GROUP BY country_code
