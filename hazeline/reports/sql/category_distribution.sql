SELECT category AS pollution_category, count(*) AS readings,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 10), 2)::DOUBLE AS percentage
FROM cleaned
GROUP BY category
