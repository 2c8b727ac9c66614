"""Synthetic shareholding distributions in each format published by the source."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta

# Inclusive upper bound on shares held for levels 1 to 14.
_LEVEL_UPPER_BOUNDS = [
    999,
    *(
        lots * 1000
        for lots in (5, 10, 15, 20, 30, 40, 50, 100, 200, 400, 600, 800, 1000)
    ),
]
LEVELS = [
    (level, low + 1, high)
    for level, (low, high) in enumerate(
        zip([0, *_LEVEL_UPPER_BOUNDS], [*_LEVEL_UPPER_BOUNDS, None]), 1
    )
]
LABELS = {
    level: f"{low:,}-{high:,}" if high else f"{low:,}以上"
    for level, low, high in LEVELS
}
LABELS |= {16: "差異數調整（註2）", 17: "合\u3000計"}

FEED_HEADER = "資料日期,證券代號,持股分級,人數,股數,占集保庫存數比例%"
SNAPSHOT_HEADER = "stock_id,date,持股分級,人數,持有股數,占集保庫存數比例"
TABLE_HEADERS = ("序", "持股/單位數分級", "人數", "股數/單位數", "占集保庫存數比例 (%)")

NOON = datetime(2025, 3, 20, 12, tzinfo=UTC)

LevelCounts = Mapping[int, tuple[int, int]]


def week_date(week: int) -> date:
    """Return the Friday of the given week, where week 0 is 2024-09-06."""
    return date(2024, 9, 6) + timedelta(weeks=week)


def split(large_holder_pct: float) -> LevelCounts:
    """Return (holders, shares) by level, with one large holder owning the given percentage and small holders the rest."""
    large_holder_shares = round(large_holder_pct * 1_000_000)
    return {
        2: (50_000, 100_000_000 - large_holder_shares),
        15: (1, large_holder_shares),
    }


def build_published_rows(counts: LevelCounts) -> list[tuple[int, int, int, str]]:
    """Build (level, holders, shares, truncated percentage) rows for all 15 levels and the total."""
    levels = {level: counts.get(level, (0, 0)) for level in range(1, 16)}
    levels[17] = tuple(map(sum, zip(*levels.values())))
    total = levels[17][1] or 1
    return [
        (level, holders, shares, f"{shares * 10000 // total / 100:.2f}")
        for level, (holders, shares) in levels.items()
    ]


def snapshot(code: str, day: date, counts: LevelCounts) -> list[tuple]:
    """Build rows for the ``snapshot_rows`` table, without row IDs."""
    return [
        (code, day.isoformat(), *map(str, row)) for row in build_published_rows(counts)
    ]


def feed_lines(code: str, day: date, counts: LevelCounts) -> list[str]:
    return [
        ",".join([f"{day:%Y%m%d}", code, *map(str, row)])
        for row in build_published_rows(counts)
    ]


def build_table_cells(counts: LevelCounts) -> list[tuple[str, ...]]:
    """Build the formatted cells of a result page's shareholding table."""
    rows = enumerate(build_published_rows(counts), 1)
    return [
        (str(seq), LABELS[level], f"{holders:,}", f"{shares:,}", pct)
        for seq, (level, holders, shares, pct) in rows
    ]


def history(code: str, day: date, counts: LevelCounts) -> list[tuple]:
    """Build rows for the ``history_rows`` table, without row IDs."""
    return [(code, f"{day:%Y%m%d}", *cells) for cells in build_table_cells(counts)]


def render_distributions(render, *distributions) -> list:
    """Render each (code, week, large-holder percentage) tuple in the source format produced by ``render``."""
    return [
        row
        for code, week, percent in distributions
        for row in render(code, week_date(week), split(percent))
    ]


def render_table(
    rows: Sequence[Sequence[str]], headers: Sequence[str] = TABLE_HEADERS
) -> str:
    head = "".join(f'<th scope="col">{header}</th>' for header in headers)
    body = "\n".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f'<table class="result"><thead><tr>{head}</tr></thead>\n<tbody>{body}</tbody></table>'


def render_page(content: str, available_dates: Sequence[date] = ()) -> str:
    """Render an HTML page with a search form listing ``available_dates`` in its dropdown, followed by ``content``."""
    options = "".join(
        f'<option value="{day:%Y%m%d}">{day}</option>' for day in available_dates
    )
    form = f'<table><tr><td><select name="d" id="scaDate">{options}</select></td></tr></table>'
    return f'<html><body><select id="notice"><option value="19990101">x</option></select>{form}{content}</body></html>'
