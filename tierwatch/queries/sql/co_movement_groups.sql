-- uses: co_moving_pairs
WITH RECURSIVE links AS (
    SELECT unnest([stock_id_a, stock_id_b]) AS stock_id, unnest([stock_id_b, stock_id_a]) AS other
    FROM co_moving_pairs),
reached AS (
    FROM links
    UNION
    SELECT r.stock_id, l.other FROM reached r JOIN links l ON l.stock_id = r.other)
SELECT stock_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.stock_id = reached.stock_id) AS link_count
FROM reached
GROUP BY stock_id
