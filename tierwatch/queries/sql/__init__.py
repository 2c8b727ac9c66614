"""What the queries return, stated a second time in DuckDB SQL. The tests compare the two.

Each ``<name>.sql`` is one ``SELECT`` over the input tables. It may read the results of other files as
tables, by naming them on a line ``-- uses: ...``, and read a text cell with ``$code(...)``, ``$count(...)``,
``$ordinal(...)``, ``$percent(...)`` or ``$date(...)``. The SQL aims to be plain, not fast.
"""

import re
from importlib.resources import files

_SPACE = r"[\t-\r\x{85}\pZ]"
_TRIMMED = f"regexp_replace(CELL, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_WITHOUT_COMMAS = _TRIMMED.replace("CELL", "replace(CELL, ',', '')")
_NUMBER = rf"try_cast(regexp_extract({_WITHOUT_COMMAS}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(38, 20))"
_DATE_TEXT = (
    rf"regexp_extract({_TRIMMED}, '^(19|2\d)\d\d(\d\d\d\d|-\d\d-\d\d|/\d\d?/\d\d?)$')"
)

_CELL_PARSERS = {
    "code": f"nullif({_TRIMMED}, '')",
    "count": f"(CASE WHEN {_NUMBER} = floor({_NUMBER}) AND abs({_NUMBER}) < {10**15} THEN {_NUMBER} END)::BIGINT",
    "ordinal": f"(CASE WHEN {_NUMBER} = floor({_NUMBER}) AND abs({_NUMBER}) < {10**9} THEN {_NUMBER} END)::INT",
    "percent": f"try_cast(round({_NUMBER}, 2) AS DECIMAL(7, 2))",
    "date": f"try_strptime({_DATE_TEXT}, ['%Y%m%d', '%Y-%m-%d', '%Y/%m/%d'])::DATE",
}


def has_sql(name: str) -> bool:
    """Whether there is SQL of that name."""
    return (files(__name__) / f"{name}.sql").is_file()


def _collect_ctes(name: str, selects: dict[str, str]) -> None:
    text = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.*)$", text, re.MULTILINE):
        for used in line.split(", "):
            if used not in selects:
                _collect_ctes(used, selects)
    selects[name] = re.sub(
        r"\$(\w+)\(([^()]+)\)",
        lambda call: _CELL_PARSERS[call[1]].replace("CELL", call[2]),
        text,
    )


def build_statement(name: str) -> str:
    """The named SQL, with all that it uses, as one statement."""
    selects: dict[str, str] = {}
    _collect_ctes(name, selects)
    tables = ",\n".join(
        f"{table} AS MATERIALIZED (\n{select})" for table, select in selects.items()
    )
    return f"WITH {tables}\nSELECT * FROM {name}"
