-- Of the named entities, only those for a space and an ampersand are decoded here.
-- uses: distinct_pages
WITH found AS (
    SELECT page_id, stock_id, data_date,
           [trs FOR trs IN [regexp_extract_all(t, '(?is)<tr\b.*?</tr>')
                            FOR t IN regexp_extract_all(html, '(?is)<table\b.*?</table>')] IF len(trs) > 10][1] AS trs
    FROM distinct_pages WHERE stock_id IS NOT NULL),
marked_up AS (
    SELECT page_id, stock_id, data_date, (generate_subscripts(trs, 1) - 1)::INT AS row_no, unnest(trs) AS tr
    FROM found),
texts AS (
    SELECT * EXCLUDE (tr), [
        array_to_string([
            CASE WHEN piece = '&nbsp;' THEN chr(160) WHEN piece = '&amp;' THEN '&'
                 WHEN piece LIKE '&#%' THEN chr(('0' || piece[3:-2])::INT) ELSE piece END
            FOR piece IN regexp_extract_all(regexp_replace(cell, '<[^>]*>', '', 'g'), '&#?\w+;|&|[^&]+')], '')
        FOR cell IN regexp_extract_all(tr, if(row_no = 0, '(?is)<th\b.*?</th>', '(?is)<td\b.*?</td>'))
    ] AS cells
    FROM marked_up),
layouts AS (
    SELECT page_id, count(*) AS width, min(n) FILTER (regexp_matches(title, '持股|級')) AS label_at,
           min(n) FILTER (regexp_matches(title, '人數|股東')) AS holders_at, min(n) FILTER (title LIKE '%比例%') AS pct_at,
           min(n) FILTER (title LIKE '%序%') AS seq_at, min(n) FILTER (title LIKE '%股數%') AS shares_at
    FROM (SELECT page_id, unnest(cells) AS title, generate_subscripts(cells, 1) AS n FROM texts WHERE row_no = 0)
    GROUP BY page_id)
SELECT page_id, row_no, stock_id, data_date, $code(cells[label_at]) AS level_label, $ordinal(cells[seq_at]) AS seq_no,
       $count(cells[holders_at]) AS holders, $count(cells[shares_at]) AS shares, $percent(cells[pct_at]) AS pct
FROM texts JOIN layouts USING (page_id)
WHERE row_no > 0 AND len(cells) >= width AND label_at + holders_at + pct_at IS NOT NULL
