WITH selectors AS (
    SELECT page_id, regexp_extract(html, '(?is)<select[^>]*\sid=["''](?-i:scaDate)["''][^>]*>(.*?)</select>', 1) AS body
    FROM result_pages),
offers AS (
    SELECT page_id, unnest(regexp_extract_all(body, '(?i)<option[^>]*\svalue=["'']([^"'']*)', 1)) AS offer
    FROM selectors)
SELECT $date(offer) AS offered_date, count(DISTINCT page_id) AS page_count
FROM offers
WHERE offered_date IS NOT NULL
GROUP BY ALL
