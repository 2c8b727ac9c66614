"""Pure Python reference implementation of the cell and file parsing rules."""

import csv
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import regex


def code(text: str | None) -> str | None:
    return regex.sub(r"^\p{White_Space}+|\p{White_Space}+\Z", "", text or "") or None


def _parse_decimal(text: str | None) -> Decimal | None:
    cleaned = code((text or "").replace(",", "")) or ""
    return (
        Decimal(cleaned)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned, re.ASCII)
        else None
    )


def count(text: str | None, limit: int = 10**15) -> int | None:
    value = _parse_decimal(text)
    return (
        int(value)
        if value is not None and -limit < value < limit and value == int(value)
        else None
    )


def ordinal(text: str | None) -> int | None:
    return count(text, 10**9)


def percent(text: str | None) -> Decimal | None:
    value = _parse_decimal(text)
    if value is None or value.copy_abs() >= Decimal("99999.995"):
        return None
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def day(text: str | None) -> date | None:
    for pattern in (
        r"(\d{4})(\d\d)(\d\d)",
        r"(\d{4})-(\d\d)-(\d\d)",
        r"(\d{4})/(\d\d?)/(\d\d?)",
    ):
        if (match := re.fullmatch(pattern, code(text) or "", re.ASCII)) and 1900 <= int(
            match[1]
        ) <= 2999:
            try:
                return date(*map(int, match.groups()))
            except ValueError:
                return None
    return None


class ReferenceFile:
    """Naive reference parser for a single archived file."""

    def __init__(self, path: str, content: bytes | None):
        self.path = path
        filename = path.rpartition("/")[2]
        self.date = (
            day(match[1])
            if (match := re.fullmatch(r"stock_dist_([0-9]{8})\.csv", filename))
            else None
        )
        self.code = (
            match[1]
            if (match := re.fullmatch(r"dep_(.+)_history\.csv", filename))
            else None
        )
        self.kind = "snapshot" if self.date else "history" if self.code else "other"
        self.text = self.encoding = None
        for encoding in ("cp950", "utf-8"):
            try:
                self.text = (content or b"").decode(encoding).removeprefix("\ufeff")
                self.encoding = encoding
            except UnicodeDecodeError:
                continue
        self.lines = re.split("\r?\n", self.text or "")
        self.status = self._status()
        if self.status not in ("ok", "missing_columns"):
            self.encoding = None

    def _column(self, *keywords: str, without: str = "\0") -> int | None:
        headers = enumerate(next(csv.reader(self.lines[:1])))
        return next(
            (
                i
                for i, h in headers
                if any(kw in h.lower() for kw in keywords) and without not in h
            ),
            None,
        )

    def _columns(self) -> list[int | None]:
        """Return the file's column indices. The first three columns are required."""
        find = self._column
        if self.kind == "snapshot":
            return [
                find("stock_id", "證券代號"),
                find("持股分級"),
                find("持有股數", without="比例"),
                find("人數"),
                find("比例"),
            ]
        return [
            find("持股", "級"),
            find("人數", "股東"),
            find("比例"),
            find("date") or 0,
            find("序"),
            find("股數"),
        ]

    def _status(self) -> str:
        if self.kind == "other":
            return "ignored"
        if self.text is None:
            return "undecodable"
        if not code(self.text):
            return "empty"
        return "missing_columns" if None in self._columns()[:3] else "ok"

    def _cells(self, kind: str):
        if (self.kind, self.status) == (kind, "ok"):
            column_indices = self._columns()
            for line_no, line in enumerate(self.lines[1:], 2):
                if line:
                    fields = dict(enumerate(next(csv.reader([line]))))
                    yield line_no, [fields.get(index) for index in column_indices]

    def snapshot_rows(self) -> list[tuple]:
        return [
            (
                self.path,
                line_no,
                self.date,
                code(stock),
                ordinal(level),
                count(holders),
                count(shares),
                percent(pct),
            )
            for line_no, (stock, level, shares, holders, pct) in self._cells("snapshot")
        ]

    def history_rows(self) -> list[tuple]:
        return [
            (
                self.path,
                line_no,
                self.code,
                day(dt),
                code(label),
                ordinal(seq),
                count(n),
                count(shares),
                percent(pct),
            )
            for line_no, (label, n, pct, dt, seq, shares) in self._cells("history")
            if day(dt)
        ]

    def concentration(self) -> dict[str, list]:
        """Return the three tier share counts, total shares and three tier percentages for each security present."""
        levels_by_stock: dict[str, list[tuple[int, int]]] = {}
        for *_, stock, level, _, shares, _ in self.snapshot_rows():
            if stock and level in (10, 11, 12, 13, 14, 15, 17):
                levels_by_stock.setdefault(stock, []).append((level, shares or 0))
        result = {}
        for stock, rows in levels_by_stock.items():
            total = next((shares for level, shares in rows if level == 17), None)
            sums = [
                sum(shares for level, shares in rows if min_level <= level <= 15)
                for min_level in (10, 12, 15)
            ]
            result[stock] = [
                *sums,
                total,
                *(100 * shares / total if total else 0.0 for shares in sums),
            ]
        return result
