-- uses: feed_outcomes
SELECT download_id, outcome, count(*) AS line_count FROM feed_outcomes GROUP BY ALL
