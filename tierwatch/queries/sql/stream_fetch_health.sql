-- uses: page_yields
SELECT make_timestamp(fetched_us)::DATE AS fetch_day, hour(make_timestamp(fetched_us))::INT AS fetch_hour,
       count(*) AS page_count, count(*) FILTER (row_count = 0) AS failed_pages,
       sum(row_count)::BIGINT AS rows_extracted, count(DISTINCT stock_id) AS securities
FROM page_yields
GROUP BY ALL
