"""Snippets of DuckDB SQL that mirror the column expressions of ``columns``.

The reference SQL of the reports (the ``*_SQL`` constants beside each plan)
is written against the raw tables registered as DuckDB views under their
own names. These helpers keep that SQL readable: each returns the text of
one expression.
"""

from __future__ import annotations

# Any white space: tabs, line breaks, no-break and other Unicode spaces.
WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

WINDOW_START_SQL = "TIMESTAMP '2017-01-01 00:00:00'"
WINDOW_END_SQL = "TIMESTAMP '2018-09-01 00:00:00'"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def parse_ts(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"
    )


def whole_days(start: str, end: str) -> str:
    """Whole days from start to end, truncated toward zero."""
    return f"CAST(trunc((epoch({end}) - epoch({start})) / 86400) AS INTEGER)"


def fractional_days(start: str, end: str) -> str:
    return f"((epoch({end}) - epoch({start})) / 86400.0)"


def month(col: str) -> str:
    return f"date_trunc('month', {col})"


def _cents(x: str) -> str:
    return f"CAST(round(({x}) * 100) AS HUGEINT)"


def round_ratio(num: str, den: str) -> str:
    """``num / den`` rounded half away from zero to 2 places, computed in integers."""
    n, d = _cents(num), _cents(den)
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / 100.0 END)"
    )


def round_money(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,2)), 2) AS DOUBLE)"


def round_pct(part: str, whole: str) -> str:
    return round_ratio(f"100 * ({part})", whole)


def delivery_status(delivered: str, estimated: str) -> str:
    return (
        f"(CASE WHEN {delivered} IS NULL OR {estimated} IS NULL THEN 'Unknown' "
        f"WHEN {delivered} <= {estimated} THEN 'On Time' ELSE 'Late' END)"
    )
