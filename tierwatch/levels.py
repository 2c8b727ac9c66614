"""The depository's holding-size levels and the key columns shared across tables."""

SHARES_PER_LOT = 1000

# The source buckets holders into levels 1 to 15 by holding size, followed by an adjustment row and a total row.
TOP_LEVEL = 15
ADJUSTMENT_LEVEL = 16
TOTAL_LEVEL = 17
BUCKET_LEVELS = tuple(range(1, TOP_LEVEL + 1))
STORED_LEVELS = (*BUCKET_LEVELS, TOTAL_LEVEL)

# Large-holder tiers, widest first. Maps each lot threshold (exclusive) to the first level in the tier.
TIERS = {100: 10, 400: 12, 1000: 15}
TIER_PERCENTS = [f"pct_{lots}" for lots in TIERS]

SERIES_KEY = ["stock_id", "data_date"]
SNAPSHOT_KEY = [*SERIES_KEY, "level_no"]
HISTORY_KEY = [*SERIES_KEY, "level_label"]
MEASURE_COLUMNS = ["holders", "shares", "pct"]
HISTORY_COLUMNS = [*HISTORY_KEY, "seq_no", *MEASURE_COLUMNS]


def tier_min_shares(lots: int) -> int:
    """Return the minimum share count for a tier. A holding of exactly ``lots`` lots is excluded."""
    return lots * SHARES_PER_LOT + 1
