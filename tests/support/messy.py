"""Generate a small synthetic market dataset with a deliberately much higher corruption rate than real data."""

import csv
import io
import random
from datetime import date, timedelta
from functools import cache

from tests.support import samples
from tests.support.frames import add_row_ids
from tests.support.samples import (
    FEED_HEADER,
    NOON,
    SNAPSHOT_HEADER,
    TABLE_HEADERS,
    week_date,
)

# One week is skipped and one falls on a Thursday.
DATES = [
    week_date(week) - timedelta(days=week == 9) for week in range(32) if week != 14
]
IDENTICAL_SERIES_CODES = ["2001", "2002", "2003"]
CORRELATED_CODES = ["3001", "3002", "3003", "3004"]
CODES = [
    *IDENTICAL_SERIES_CODES,
    *CORRELATED_CODES,
    "0056",
    "56",
    "00056",
    "y77",
    "Y88",
    "9A",
    "9a",
    "甲/1",
    "𠮷",
    "Ｚ",
    'a,"b',
    "0",
    "00",
    "1",
]

_MALFORMED_VALUES = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "１２",
    "--",
    "1.5",
    "1e15",
    "1 2",
    "20250230",
    "-7",
    "0",
]
_LABELS = [
    None,
    "",
    "其他",
    "100,001",
    "400,001 - 600,000",
    "1000001以上",
    "合 計",
    "調 整",
    "500,001以上-x",
    "-5",
]
_ENTITIES = str.maketrans({"-": "&#x2D;", ",": "&#44;"})
_NAMES = [None, "", " 甲 ", '乙, "丙"', "丁*", "戊\n己", "庚\\", "null", "#辛"]


class _MarketDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        market_changes = [self.random.gauss(0, 1) for _ in DATES]
        shared_series = self._series(market_changes, 0.1)
        self.counts = {
            code: (
                shared_series
                if code in IDENTICAL_SERIES_CODES
                else self._series(
                    market_changes, 0.3 if code in CORRELATED_CODES else 3
                )
            )
            for code in CODES
        }
        self.counts["00"] = [{15: (1, 5_000_000)}] * len(DATES)
        self.counts["1"] = [{1: (7, 700)}] * len(DATES)

    def _series(
        self, market_changes: list[float], noise_stddev: float
    ) -> list[samples.LevelCounts]:
        holders = {
            level: self.random.randrange(3000 // level**2) for level in range(1, 16)
        }
        base_counts = {
            level: (holders[level], holders[level] * (low + 400))
            for level, low, _ in samples.LEVELS
        }
        series, top_level_shares = [], 40_000_000
        for change in market_changes:
            top_level_shares = max(
                4_000_000,
                top_level_shares
                + int(700_000 * (change + self.random.gauss(0, noise_stddev))),
            )
            series.append(
                base_counts
                | {
                    1: (self.random.randrange(900, 999), 500_000),
                    15: (3, top_level_shares),
                }
            )
        return series

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def padded(self, text: str) -> str:
        return (
            self.random.choice(["", "", "", " ", "\xa0"])
            + text
            + self.random.choice(["", "", "  ", "\t", "\u3000"])
        )

    def spelled(self, day: date) -> str:
        return self.padded(
            self.random.choice(
                [f"{day:%Y%m%d}", str(day), f"{day.year}/{day.month}/{day.day}"]
            )
        )

    def cell(self, text: str, error_rate: float) -> str | None:
        if self.chance(error_rate):
            return self.random.choice(_MALFORMED_VALUES)
        if text.isdigit() and self.chance(0.2):
            return self.padded(
                self.random.choice(
                    [f"{int(text):,}", f"{text}.0", f"{int(text):.10E}", f"+{text}"]
                )
            )
        return text

    def damaged(self, rows: list[tuple], error_rate: float) -> list[tuple]:
        """Randomly corrupt cells, drop rows and add duplicates, which may have conflicting values."""
        if self.chance(4 * error_rate):
            rows = rows[: self.random.choice([0, 0, 9, 11, 14, 15])]
        rows = rows + [row for row in rows if self.chance(2 * error_rate)]
        return [
            tuple(self.cell(cell, error_rate) for cell in row)
            for row in rows
            if not self.chance(error_rate)
        ]

    def stored(self, render, dates: list[date], codes: list[str]) -> list[tuple]:
        rows = []
        for code in codes:
            error_rate = (
                0 if code in IDENTICAL_SERIES_CODES + CORRELATED_CODES else 0.015
            )
            for day in dates:
                cells = self.damaged(
                    [row[2:] for row in render(code, day, self.on(code, day))],
                    error_rate,
                )
                keys = [self.padded(code), self.spelled(day)]
                for row in cells:
                    rows.append(
                        (
                            *(
                                (
                                    self.random.choice([None, " "])
                                    if self.chance(error_rate)
                                    else k
                                )
                                for k in keys
                            ),
                            *row,
                        )
                    )
        self.random.shuffle(rows)
        return rows

    def on(self, code: str, day: date) -> samples.LevelCounts:
        return self.counts[code][DATES.index(day)]

    def any_counts(self) -> samples.LevelCounts:
        return self.on(self.random.choice(CODES), self.random.choice(DATES))

    def history_rows(self) -> list[tuple]:
        rows = self.stored(
            samples.history, DATES[:8] + DATES[13:-3], CODES[2:-4] + CODES[-2:]
        )
        rows += [
            (*row[:3], self.random.choice(_LABELS), *row[4:])
            for row in rows
            if self.chance(0.01)
        ]
        rows += [
            (*row[:6], self.random.choice(["77.7", "-60.005"]))
            for row in rows
            if self.chance(0.005)
        ]
        rows = [row for row in rows if (row[0] or "").strip() != "1"]
        return add_row_ids(
            rows
            + samples.history("1", DATES[0], self.on("1", DATES[0]))
            + rows[:1] * 2000,
            start=-50,
        )

    def feed(self) -> tuple[list[tuple], list[tuple]]:
        default_order = range(6)
        downloads = [
            ("\ufeff" + FEED_HEADER, default_order, [DATES[-3], DATES[-2]], CODES),
            (
                '日期," 股數",人數,持股分級\u3000,證券代號,佔集保庫存數比例%',
                (0, 4, 3, 2, 1, 5),
                [DATES[-2]],
                CODES[3:],
            ),
            (FEED_HEADER, default_order, [DATES[-1], DATES[4], DATES[6]], CODES[:-3]),
            (
                FEED_HEADER.replace("股數", "股數,佔集保庫存數比例%"),
                (0, 1, 2, 3, 4, 2, 5),
                [DATES[-1]],
                CODES,
            ),
            (FEED_HEADER, default_order, [DATES[6]], ["Y88"]),
            (FEED_HEADER.rpartition(",")[0], range(5), [DATES[-1]], CODES[:2]),
            (None, default_order, [DATES[-1]], CODES[:1]),
        ]
        lines = [(99, "20250101,1,1,1,1,1")]
        for download_id, (_, column_order, dates, codes) in enumerate(downloads, 1):
            for code in codes:
                for day in dates:
                    cells = [
                        row[2:]
                        for row in samples.snapshot(code, day, self.on(code, day))
                    ]
                    cells.append(("16", "0", "-5", "0"))
                    rows = [
                        (self.spelled(day), self.padded(code), *row)
                        for row in self.damaged(cells, 0.02)
                    ]
                    lines += [
                        (download_id, csv_line([row[index] for index in column_order]))
                        for row in rows
                    ]
            malformed_lines = [
                None,
                "",
                FEED_HEADER,
                '20250101,"9',
                "20250101, ,1,1,1,1",
                "20250101,1,1,1,1,1,1,1",
            ]
            lines += [(download_id, line) for line in malformed_lines]
        self.random.shuffle(lines)
        return add_row_ids((NOON, header) for header, *_ in downloads), add_row_ids(
            lines
        )

    def html(self) -> str | None:
        rows = [
            [cell or "" for cell in row]
            for row in self.damaged(samples.build_table_cells(self.any_counts()), 0.03)
        ]
        variants = [
            samples.render_table(rows),
            samples.render_table(rows)
            + samples.render_table(samples.build_table_cells(self.any_counts())),
            samples.render_table(rows).upper(),
            samples.render_table(
                [row[::-1] for row in rows], ["比例", "股數", "股東數", "級距", "序"]
            ),
            samples.render_table(
                [row[1:3] + row[4:] for row in rows],
                ["<b>持股</b>", "人數", "\n比例&nbsp;(%)"],
            ),
            samples.render_table(
                [
                    [f"&nbsp;<i>{cell.translate(_ENTITIES)}</i>" for cell in row]
                    for row in rows
                ]
            ),
            samples.render_table(
                [self.random.choice([row, row, row[:4], [*row, "x"]]) for row in rows]
            ),
            samples.render_table(rows[: self.random.choice([9, 10])]),
            samples.render_table(rows, TABLE_HEADERS[:4]),
            "<p>查無資料</p>",
        ]
        if self.chance(0.05):
            return None
        return samples.render_page(
            self.random.choice(variants), self.random.choices(DATES[:-1], k=6)
        )

    def pages_and_requests(self) -> tuple[list[tuple], list[tuple]]:
        pages, requests = [], []
        fetch_delays = [
            timedelta(seconds=seconds)
            for seconds in (0, 86400, 86400.000001, 1.9, -86400)
        ]
        for _ in range(260):
            code = self.random.choice([*CODES, " ", "7777"])
            day = self.random.choice(DATES[-5:])
            fetched_at = NOON + timedelta(minutes=30 * self.random.randrange(150))
            pages.append((self.padded(code), day, fetched_at, self.html()))
            if code not in CORRELATED_CODES:
                target_date = self.random.choice(
                    [
                        *[day] * 3,
                        None,
                        day + timedelta(2),
                        DATES[0] - timedelta(1),
                        DATES[0],
                    ]
                )
                requested_at = fetched_at - self.random.choice(fetch_delays)
                requests.append(
                    (
                        requested_at,
                        None if self.chance(0.03) else self.padded(code),
                        target_date,
                    )
                )
        pages = add_row_ids(pages)
        requests = add_row_ids(requests)
        return pages + pages[::9], requests + requests[::9]

    def file_bytes(self, header: str, rows: list[tuple]) -> bytes | None:
        if self.chance(0.1):
            invalid_contents = [
                None,
                b"",
                "\ufeff\r\n\u3000".encode(),
                b"\xff\xfe\x00",
                b"a,b\n1,2",
                header.encode(),
            ]
            return self.random.choice(invalid_contents)
        lines = [
            csv_line(
                self.random.choice([row] * 20 + [row[:3], (*row, "x"), (), (" ",)])
            )
            for row in rows
        ]
        text = self.random.choice(["\n", "\r\n"]).join([header, *lines, ""])
        return text.encode(
            self.random.choice(["utf-8", "utf-8-sig", "cp950"]), "ignore"
        )

    def archive_files(self) -> list[tuple]:
        files = {
            "notes.txt": b"x",
            "desk_0/stock_dist_20250230.csv": b"x",
            "desk_0/dep__history.csv": b"x",
        }
        snapshot_layouts = [
            (SNAPSHOT_HEADER, range(6)),
            ('持有股數比例, 證券代號 ,"持股分級, 級",持有股數(股)', (5, 0, 2, 4)),
            ("持股分級,stock_id,持有股數", (2, 0, 4)),
        ]
        history_layouts = [
            (",".join(["date", *TABLE_HEADERS, "stock_id"]), (1, 2, 3, 4, 5, 6, 0)),
            ("stock_id, Date ,級距,股東數,比例", (0, 1, 3, 4, 6)),
            ("日期,比例,人數,持股分級", (1, 6, 4, 3)),
        ]
        for desk in range(12):
            for day in self.random.choices(DATES[-4:], k=1 + desk % 5):
                header, column_order = self.random.choice(snapshot_layouts)
                rows = self.stored(
                    samples.snapshot, [day], self.random.sample(CODES[5:14], 7)
                )
                name = (
                    self.random.choice(["data/2025/", "redo/", ""])
                    + f"stock_dist_{day:%Y%m%d}.csv"
                )
                for path in (name, f"{name}.bak", f"old_{name}".replace("/", "_")):
                    files[f"desk_{desk}/{path}"] = self.file_bytes(
                        header, [[row[i] for i in column_order] for row in rows]
                    )
            header, column_order = self.random.choice(history_layouts)
            rows = self.stored(samples.history, DATES[:2], ["56"])
            cells = [[row[index] for index in column_order] for row in rows]
            files[f"desk_{desk}/dep_0056_history.csv"] = self.file_bytes(header, cells)
        return [
            (path, NOON - timedelta(self.random.randrange(4)), content)
            for path, content in files.items()
        ]


def csv_line(cells) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


@cache
def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _MarketDataGenerator(seed)
    downloads, lines = generator.feed()
    pages, requests = generator.pages_and_requests()
    snapshot_codes = [code for code in CODES if code != "56"]
    listed_codes = [None, " ", "7777", *CODES[1:], *CODES[5:12]]
    return {
        "holding_levels": samples.LEVELS,
        "feed_downloads": downloads,
        "feed_lines": lines,
        "snapshot_rows": add_row_ids(
            generator.stored(samples.snapshot, DATES[:4] + DATES[5:-2], snapshot_codes)
        ),
        "history_rows": generator.history_rows(),
        "result_pages": pages,
        "archive_files": generator.archive_files(),
        "security_list": add_row_ids(
            (code and generator.padded(code), generator.random.choice(_NAMES))
            for code in listed_codes
        ),
        "watch_requests": requests,
    }
