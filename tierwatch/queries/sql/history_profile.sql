-- uses: exact_profile
SELECT * REPLACE (pct_100::DOUBLE AS pct_100, pct_400::DOUBLE AS pct_400, pct_1000::DOUBLE AS pct_1000)
FROM exact_profile
