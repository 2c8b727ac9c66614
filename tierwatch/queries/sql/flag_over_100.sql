-- uses: reported_sums
SELECT stock_id, (max(p100) > 100) IS TRUE AS over_100, (max(p400) > 100) IS TRUE AS over_400,
       (max(p1000) > 100) IS TRUE AS over_1000,
       count(*) FILTER (p100 > 100 OR p400 > 100 OR p1000 > 100) AS dates_over, count(*) AS date_count
FROM reported_sums
GROUP BY stock_id
