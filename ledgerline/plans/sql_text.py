"""Building blocks for DuckDB statements that state what the jobs return.

The statements read the raw extracts as views under their table names and
serve as independent checks of the Spark jobs.  Stored order is the scan
order, numbered with ``row_number() OVER ()``.
"""

from __future__ import annotations

MISSING_LIST = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"


def txt(c: str) -> str:
    """Text with missing-value texts read as NULL."""
    return f"(CASE WHEN {c} IN {MISSING_LIST} THEN NULL ELSE {c} END)"


def dte(c: str) -> str:
    """Date of a valid yyyy-MM-dd text, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


def money(c: str) -> str:
    """Double amount as DECIMAL(18,2); NaN as NULL."""
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)::DECIMAL(18,2)"


def round_even(x: str, places: int) -> str:
    scale = 10**places
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


def ratio(a: str, b: str, places: int = 4) -> str:
    """Reporting ratio: 0 when a side is missing or both are 0, NULL when only b is 0."""
    return (
        f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL OR (({a}) = 0 AND ({b}) = 0) THEN 0.0 "
        f"WHEN ({b}) = 0 THEN NULL ELSE {round_even(f'({a})::DOUBLE / ({b})::DOUBLE', places)} END)"
    )


def typed_select(table: str, columns: list[tuple[str, str]]) -> str:
    """SELECT typing a raw table, with its stored position as ``_ord``."""
    exprs = []
    for name, kind in columns:
        if kind == "text":
            exprs.append(f"{txt(name)} AS {name}")
        elif kind == "date":
            exprs.append(f"{dte(txt(name))} AS {name}")
        elif kind == "money":
            exprs.append(f"{money(name)} AS {name}")
        else:
            exprs.append(name)
    return f"SELECT {', '.join(exprs)}, row_number() OVER () AS _ord FROM {table}"


def with_ctes(ctes: list[tuple[str, str]], body: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in ctes) + "\n" + body
