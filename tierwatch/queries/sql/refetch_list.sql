-- uses: page_yields
SELECT stock_id, data_date, count(*) AS attempts, max(buckets)::INT AS best_buckets,
       last(page_id ORDER BY fetched_us, page_id) AS last_page_id
FROM page_yields
WHERE stock_id IS NOT NULL
GROUP BY ALL
HAVING best_buckets < 15
