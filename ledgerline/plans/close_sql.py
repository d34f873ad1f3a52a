"""DuckDB statements of the monthly close outputs."""

from __future__ import annotations

from ledgerline.plans.sql_text import round_even, with_ctes

_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _parses(c: str) -> str:
    return f"COALESCE(regexp_matches({c}, '{_NUMBER}'), FALSE)"


def _amount(c: str) -> str:
    return f"(CASE WHEN {_parses(c)} THEN CAST(CAST(trim({c}) AS DOUBLE) AS DECIMAL(18,2)) END)"


def _pct(var: str, plan: str) -> str:
    return f"(CASE WHEN {plan} <> 0 THEN {round_even(f'{var}::DOUBLE / {plan}::DOUBLE', 3)} END)"


CLOSE_CTES = [
    ("rows_in", "SELECT month, business_unit, actual_eur, plan_eur, owner FROM close_input"),
    (
        "report",
        "SELECT month, business_unit, a AS actual_eur, p AS plan_eur, owner, (a - p)::DECIMAL(18,2) AS variance_eur, "
        f"{_pct('(a - p)', 'p')} AS variance_pct, "
        "CASE WHEN p <> 0 AND abs((a - p)::DOUBLE / p::DOUBLE) > 0.1 THEN 'review' ELSE 'ok' END AS status "
        f"FROM (SELECT *, {_amount('actual_eur')} AS a, {_amount('plan_eur')} AS p FROM rows_in "
        f"WHERE {_parses('actual_eur')} AND {_parses('plan_eur')})",
    ),
    (
        "issues",
        " UNION ALL ".join(
            [
                f"SELECT month, business_unit, '{sev}' AS severity, 'Missing {c}' AS issue FROM rows_in "
                f"WHERE {c} IS NULL OR {c} = ''"
                for c, sev in [
                    ("month", "medium"),
                    ("business_unit", "medium"),
                    ("actual_eur", "high"),
                    ("plan_eur", "high"),
                    ("owner", "high"),
                ]
            ]
            + [
                f"SELECT month, business_unit, 'high', 'Actual value is zero' FROM rows_in "
                f"WHERE {_amount('actual_eur')} = 0",
                f"SELECT month, business_unit, 'critical', 'Plan value is zero' FROM rows_in "
                f"WHERE {_amount('plan_eur')} = 0",
            ]
        ),
    ),
]


def _close(body: str) -> str:
    return with_ctes(CLOSE_CTES, body)


CLOSE_INPUT_ERRORS_SQL = _close(
    f"SELECT month, business_unit, 'actual_eur' AS field, actual_eur AS value FROM rows_in "
    f"WHERE NOT {_parses('actual_eur')} "
    f"UNION ALL SELECT month, business_unit, 'plan_eur', plan_eur FROM rows_in WHERE NOT {_parses('plan_eur')}"
)
CLOSE_VARIANCE_SQL = _close(
    "SELECT *, CASE WHEN status = 'review' OR owner IS NULL OR owner = '' THEN 'Owner follow-up required' "
    "ELSE 'Ready for reporting' END AS action FROM report"
)
CLOSE_ISSUES_SQL = _close("SELECT * FROM issues")
CLOSE_UNIT_SCORECARD_SQL = _close(
    "SELECT business_unit, a AS actual_eur, p AS plan_eur, (a - p)::DECIMAL(18,2) AS variance_eur, "
    f"{_pct('(a - p)', 'p')} AS variance_pct, r AS review_items FROM (SELECT business_unit, "
    "SUM(actual_eur)::DECIMAL(18,2) AS a, SUM(plan_eur)::DECIMAL(18,2) AS p, "
    "COUNT(*) FILTER (WHERE status = 'review') AS r FROM report GROUP BY business_unit)"
)
CLOSE_CONTROL_SUMMARY_SQL = _close(
    "SELECT n AS rows_processed, a AS actual_eur, p AS plan_eur, (a - p)::DECIMAL(18,2) AS variance_eur, "
    f"{_pct('(a - p)', 'p')} AS variance_pct, r AS review_items, q AS quality_issues, "
    "CASE WHEN q > 0 THEN 'blocked' ELSE 'ready' END AS report_status FROM (SELECT COUNT(*) AS n, "
    "COALESCE(SUM(actual_eur), 0)::DECIMAL(18,2) AS a, COALESCE(SUM(plan_eur), 0)::DECIMAL(18,2) AS p, "
    "COUNT(*) FILTER (WHERE status = 'review') AS r, (SELECT COUNT(*) FROM issues) AS q FROM report)"
)
CLOSE_ISSUE_SUMMARY_SQL = _close(
    "SELECT business_unit, severity, COUNT(*) AS issue_count FROM issues GROUP BY 1, 2"
)
CLOSE_AUDIT_LOG_SQL = _close(
    "SELECT 'monthly-close' AS run_id, step, status, records, detail FROM ("
    "SELECT 1 AS o, 'extract' AS step, 'pass' AS status, (SELECT COUNT(*) FROM rows_in) AS records, "
    "'Close input rows read' AS detail "
    "UNION ALL SELECT 2, 'validate', CASE WHEN (SELECT COUNT(*) FROM issues) > 0 THEN 'review' ELSE 'pass' END, "
    "(SELECT COUNT(*) FROM issues), 'Quality issues found in the close input' "
    "UNION ALL SELECT 3, 'transform', 'pass', (SELECT COUNT(*) FROM report), 'Variance rows built' "
    "UNION ALL SELECT 4, 'publish', CASE WHEN (SELECT COUNT(*) FROM issues) > 0 THEN 'blocked' ELSE 'pass' END, "
    "(SELECT COUNT(*) FROM report), 'Close outputs written')"
)
