"""Data-quality checks over the raw extracts.

Checks run before any cleaning or typing and only report; a failing check
never stops later stages.  Row-level rules are data: a name, a table, a
severity and a boolean "is invalid" column.  All row-level rules of one table
are evaluated in a single aggregate over one scan and unpivoted into report
rows; key checks add one grouped count or one anti join each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import MISSING_TOKENS, parse_iso_date, round_half_even
from ledgerline.policy import DEFAULT_POLICY, Policy
from ledgerline.sources.schemas import CRITICAL_COLUMNS, EXPECTED_COLUMNS, KEYS, RECEIVABLES_TABLES

CHECK_COLUMNS = [
    "check_name",
    "table_name",
    "status",
    "records_checked",
    "failed_records",
    "failure_rate",
    "severity",
]


@dataclass(frozen=True)
class RowRule:
    """A row-level check: rows where ``invalid`` is true fail; NULL passes.

    ``needs`` names the columns the condition reads; when one is absent from
    the table every row fails, so a missing column is reported, not raised.
    """

    check_name: str
    table: str
    severity: str
    invalid: Column
    needs: tuple[str, ...] = ()


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    kind = dict(df.dtypes)[c]
    if kind == "string":
        return col.isNull() | col.isin(*MISSING_TOKENS)
    if kind in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _text(c: str) -> Column:
    col = F.col(c)
    return F.when(~col.isin(*MISSING_TOKENS), col)


def finish(df: DataFrame) -> DataFrame:
    """Add status and failure rate to rows of (check_name, table_name, records, failed, severity)."""
    records = F.col("records_checked").cast("long")
    failed = F.col("failed_records").cast("long")
    rate = F.when(records == 0, F.lit(0.0)).otherwise(
        round_half_even(F.try_divide(failed.cast("double"), records.cast("double")), 4)
    )
    return df.select(
        F.col("check_name"),
        F.col("table_name"),
        F.when(failed == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        records.alias("records_checked"),
        failed.alias("failed_records"),
        rate.alias("failure_rate"),
        F.col("severity"),
    )


def evaluate_rules(df: DataFrame, rules: list[RowRule]) -> DataFrame:
    """Evaluate row rules of one table in a single aggregate and return one row per rule."""
    present = set(df.columns)

    def condition(r: RowRule) -> Column:
        return r.invalid if all(c in present for c in r.needs) else F.lit(True)

    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(condition(r)).alias(f"_fail{i}") for i, r in enumerate(rules)
    ]
    totals = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(r.check_name).alias("check_name"),
                F.lit(r.table).alias("table_name"),
                F.col("_rows").alias("records_checked"),
                F.col(f"_fail{i}").cast("long").alias("failed_records"),
                F.lit(r.severity).alias("severity"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return finish(totals.select(F.inline(entries)))


def required_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per extract: how many expected columns are absent (records_checked counts columns)."""
    rows = []
    for name in RECEIVABLES_TABLES:
        expected = EXPECTED_COLUMNS[name]
        present = set(tables[name].columns)
        missing = sum(1 for c in expected if c not in present)
        rows.append((name, len(expected), missing))
    meta = spark.createDataFrame(rows, "table_name string, records_checked long, failed_records long")
    return finish(
        meta.select(
            F.lit("required_columns_exist").alias("check_name"),
            "table_name",
            "records_checked",
            "failed_records",
            F.lit("Critical").alias("severity"),
        )
    )


def not_null_rule(df: DataFrame, table: str) -> RowRule:
    present = [c for c in CRITICAL_COLUMNS[table] if c in df.columns]
    if present:
        invalid = None
        for c in present:
            m = _missing(df, c)
            invalid = m if invalid is None else invalid | m
    else:
        invalid = F.lit(True)
    return RowRule("critical_fields_not_null", table, "High", invalid)


def unique_key(df: DataFrame, table: str) -> DataFrame:
    """Rows whose key value occurs more than once, every copy counted; missing keys are one value."""
    key = KEYS[table]
    name = f"no_duplicate_{key}"
    if key not in df.columns:
        totals = df.agg(F.count(F.lit(1)).alias("records_checked")).withColumn(
            "failed_records", F.col("records_checked")
        )
    else:
        counts = df.groupBy(_text(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        totals = counts.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("records_checked"),
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("failed_records"),
        )
    return finish(
        totals.select(
            F.lit(name).alias("check_name"),
            F.lit(table).alias("table_name"),
            "records_checked",
            "failed_records",
            F.lit("Critical").alias("severity"),
        )
    )


def foreign_key(
    child: DataFrame, child_table: str, parent: DataFrame, key: str, check_name: str, severity: str,
    parent_key: str | None = None,
) -> DataFrame:
    """Child rows whose key equals no raw parent key (a missing key matches a missing key)."""
    parent_key = parent_key or key
    if key not in child.columns or parent_key not in parent.columns:
        totals = child.agg(F.count(F.lit(1)).alias("records_checked"), F.count(F.lit(1)).alias("failed_records"))
    else:
        # Rows are counted per key before keys are looked up, so a frequent key is a single row.
        c = child.groupBy(_text(key).alias("_ck")).agg(F.count(F.lit(1)).alias("_n"))
        p = parent.select(_text(parent_key).alias("_pk"), F.lit(True).alias("_known")).distinct()
        totals = c.join(p, c["_ck"].eqNullSafe(p["_pk"]), "left").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("records_checked"),
            F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).alias("failed_records"),
        )
    return finish(
        totals.select(
            F.lit(check_name).alias("check_name"),
            F.lit(child_table).alias("table_name"),
            "records_checked",
            "failed_records",
            F.lit(severity).alias("severity"),
        )
    )


def _accepted(c: str, values: tuple[str, ...]) -> Column:
    t = _text(c)
    return t.isNull() | ~t.isin(*values)


def _negative(c: str) -> Column:
    return F.col(c) < 0


def row_rules(tables: dict[str, DataFrame], policy: Policy = DEFAULT_POLICY) -> dict[str, list[RowRule]]:
    """Row-level rules per table, in report order within each table."""
    lo, hi = policy.payment_window
    inv_date = parse_iso_date(_text("invoice_date"))
    due_date = parse_iso_date(_text("due_date"))
    pay_date = parse_iso_date(_text("payment_date"))
    rate = F.col("target_collection_rate")
    rules = {
        "customers": [
            not_null_rule(tables["customers"], "customers"),
            RowRule("valid_active_flag", "customers", "High", _accepted("active_flag", policy.active_flags),
                    ("active_flag",)),
        ],
        "invoices": [
            not_null_rule(tables["invoices"], "invoices"),
            RowRule("invoice_amount_non_negative", "invoices", "Critical", _negative("invoice_amount"),
                    ("invoice_amount",)),
            RowRule("due_date_after_invoice_date", "invoices", "High", due_date < inv_date,
                    ("due_date", "invoice_date")),
            RowRule("valid_invoice_status", "invoices", "High", _accepted("status", policy.invoice_statuses),
                    ("status",)),
        ],
        "payments": [
            not_null_rule(tables["payments"], "payments"),
            RowRule("payment_amount_non_negative", "payments", "Critical", _negative("payment_amount"),
                    ("payment_amount",)),
            RowRule(
                "payment_date_reasonable",
                "payments",
                "Medium",
                (pay_date < F.lit(lo)) | (pay_date > F.lit(hi)),
                ("payment_date",),
            ),
        ],
        "contracts": [
            not_null_rule(tables["contracts"], "contracts"),
            RowRule(
                "valid_contract_status",
                "contracts",
                "Medium",
                _accepted("contract_status", policy.contract_statuses),
                ("contract_status",),
            ),
        ],
        "cases": [
            not_null_rule(tables["cases"], "cases"),
            RowRule("valid_case_status", "cases", "Medium", _accepted("case_status", policy.case_statuses),
                    ("case_status",)),
        ],
        "monthly_targets": [
            RowRule("target_revenue_non_negative", "monthly_targets", "High", _negative("target_revenue"),
                    ("target_revenue",)),
            RowRule(
                "target_collection_rate_valid",
                "monthly_targets",
                "High",
                rate.isNull() | F.isnan(rate) | (rate < 0) | (rate > 1),
                ("target_collection_rate",),
            ),
        ],
    }
    return rules


def foreign_keys(tables: dict[str, DataFrame]) -> list[DataFrame]:
    return [
        foreign_key(tables["invoices"], "invoices", tables["customers"], "customer_id",
                    "invoice_customer_exists", "Critical"),
        foreign_key(tables["contracts"], "contracts", tables["customers"], "customer_id",
                    "contract_customer_exists", "Critical"),
        foreign_key(tables["cases"], "cases", tables["customers"], "customer_id",
                    "case_customer_exists", "High"),
        foreign_key(tables["payments"], "payments", tables["invoices"], "invoice_id",
                    "payment_invoice_exists", "Critical"),
    ]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(
    spark: SparkSession, tables: dict[str, DataFrame], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The thirty-check suite, one row per check, stamped with the run's check timestamp."""
    rules = row_rules(tables, policy)
    parts = [required_columns(spark, tables)]
    parts += [unique_key(tables[t], t) for t in ["customers", "invoices", "payments", "contracts", "cases"]]
    parts += [evaluate_rules(tables[t], rules[t]) for t in RECEIVABLES_TABLES]
    parts += foreign_keys(tables)
    return _union(parts).withColumn("check_timestamp", F.lit(policy.check_timestamp))


def rule_checks(tables: dict[str, DataFrame], names: list[str], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Evaluate only the named row-level checks (one aggregate per table involved)."""
    parts = []
    for table, rules in row_rules(tables, policy).items():
        chosen = [r for r in rules if r.check_name in names]
        if chosen:
            parts.append(evaluate_rules(tables[table], chosen))
    return _union(parts)


def predicate_check(
    df: DataFrame, check_name: str, table: str, severity: str, invalid: Column | str
) -> DataFrame:
    """A caller-supplied check: rows where ``invalid`` (a Column or SQL text) is true fail."""
    cond = F.expr(invalid) if isinstance(invalid, str) else invalid
    return evaluate_rules(df, [RowRule(check_name, table, severity, cond)])
