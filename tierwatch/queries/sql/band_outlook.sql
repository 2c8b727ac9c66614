-- uses: concentration_trend, snapshot_calendar
WITH RECURSIVE banded AS (
    SELECT stock_id, recency, least(greatest(floor(round(pct_100, 6) / 10), 0), 9)::INT AS band
    FROM concentration_trend JOIN snapshot_calendar USING (data_date) WHERE pct_100 IS NOT NULL),
steps AS (
    SELECT p.band AS from_band, c.band AS to_band, count(*) AS n
    FROM banded c JOIN banded p ON p.stock_id = c.stock_id AND p.recency = c.recency + 1
    GROUP BY ALL),
one_week AS (
    SELECT from_band, to_band,
           coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY from_band), (from_band = to_band)::INT) AS probability
    FROM (SELECT (cell // 10)::INT AS from_band, (cell % 10)::INT AS to_band FROM range(100) cells(cell))
    LEFT JOIN steps USING (from_band, to_band)),
powers AS (
    SELECT 1 AS horizon, * FROM one_week
    UNION ALL
    SELECT horizon + 1, p.from_band, w.to_band, sum(p.probability * w.probability)
    FROM powers p JOIN one_week w ON w.from_band = p.to_band
    WHERE horizon < 52
    GROUP BY ALL)
SELECT * FROM powers WHERE horizon IN (1, 4, 13, 52)
