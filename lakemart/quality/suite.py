"""Data quality checks that gate a build, and a runner that batches them into a single Spark query."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.packed_ids import packed
from lakemart.models.catalog import Catalog
from lakemart.models.marts import PRICE_BANDS, TOP_PRICE_BAND
from lakemart.operators.history import find_overlapping_versions
from lakemart.quality import assertions, rules


@dataclass(frozen=True)
class Check:
    """A data quality check on one model.

    A check is defined by one of: a SQL ``condition`` that no row may violate, a foreign key to ``parent_key`` in
    the model named by ``needs``, or a ``find`` function that takes the model and those in ``needs`` and returns
    the violations. A ``warn_only`` check is reported but does not fail the build.

    ``screen`` is a cheaper pre-check that may return false positives but no false negatives; ``find`` then runs
    only if it returns rows. A ``packable`` check only compares IDs for equality, so it receives packed IDs.
    """

    model: str
    column: str
    test: str
    condition: str | None = None
    find: Callable[..., DataFrame] | None = None
    needs: tuple[str, ...] = ()
    parent_key: str | None = None
    warn_only: bool = False
    screen: Callable[..., DataFrame] | None = None
    packable: bool = False

    def __str__(self) -> str:
        return f"{self.test} on {self.model}.{self.column}"


@dataclass(frozen=True)
class CheckResult:
    check: Check
    failures: int

    @property
    def blocks(self) -> bool:
        return self.failures > 0 and not self.check.warn_only

    @property
    def warns(self) -> bool:
        return self.failures > 0 and self.check.warn_only


def not_null(model: str, column: str) -> Check:
    return Check(model, column, "not_null", f"{column} IS NOT NULL")


def unique(model: str, column: str) -> Check:
    return Check(
        model,
        column,
        "unique",
        find=lambda df: assertions.find_duplicate_values(df, column),
        screen=lambda df: assertions.find_duplicate_hashes(df, column),
        packable=True,
    )


def primary_key(model: str, column: str) -> list[Check]:
    return [unique(model, column), not_null(model, column)]


def accepted_values(model: str, column: str, values: Sequence) -> Check:
    return Check(
        model,
        column,
        "accepted_values",
        f"{column} IN ({', '.join(map(repr, values))})",
    )


def row_condition(model: str, column: str) -> Check:
    return Check(model, column, "expression_is_true", rules.ROW_CONDITIONS[model])


def relationship(model: str, column: str, parent: str, parent_key: str) -> Check:
    return Check(model, column, "relationships", needs=(parent,), parent_key=parent_key)


def foreign_key(model: str, column: str, parent: str, parent_key: str) -> list[Check]:
    return [not_null(model, column), relationship(model, column, parent, parent_key)]


CHECKS = [
    *primary_key("stg_orders", "order_id"),
    not_null("stg_orders", "purchased_at"),
    accepted_values("stg_orders", "order_status", rules.ORDER_STATUSES),
    *primary_key("stg_order_items", "order_item_key"),
    relationship("stg_order_items", "order_id", "stg_orders", "order_id"),
    not_null("stg_order_items", "item_price"),
    row_condition("stg_order_items", "item_price"),
    *primary_key("stg_order_reviews", "order_id"),
    accepted_values("stg_order_reviews", "review_score", rules.REVIEW_SCORES),
    *primary_key("stg_customers", "customer_id"),
    not_null("stg_customers", "customer_unique_id"),
    *primary_key("stg_products", "product_id"),
    *primary_key("stg_sellers", "seller_id"),
    *primary_key("stg_geolocation", "zip_code_prefix"),
    *primary_key("dim_date", "date_key"),
    *primary_key("dim_product", "product_key"),
    *primary_key("dim_product", "product_id"),
    *primary_key("dim_seller", "seller_key"),
    *primary_key("dim_customer", "customer_sk"),
    Check(
        "dim_customer",
        "valid_from",
        "no_overlapping_ranges",
        find=lambda versions: find_overlapping_versions(
            versions.select("customer_unique_id", "valid_from", "valid_to"),
            "customer_unique_id",
        ),
        packable=True,
    ),
    Check(
        "dim_customer",
        "is_current",
        "one_current_version",
        find=lambda versions: assertions.find_multiple_current_versions(
            versions, "customer_unique_id"
        ),
        screen=lambda versions: assertions.find_duplicate_hashes(
            versions.filter("is_current"), "customer_unique_id"
        ),
    ),
    *primary_key("fct_order_items", "order_item_key"),
    *foreign_key("fct_order_items", "purchase_date_key", "dim_date", "date_key"),
    *foreign_key("fct_order_items", "product_key", "dim_product", "product_key"),
    *foreign_key("fct_order_items", "seller_key", "dim_seller", "seller_key"),
    *foreign_key("fct_order_items", "customer_sk", "dim_customer", "customer_sk"),
    Check(
        "fct_order_items",
        "customer_sk",
        "version_has_order_address",
        find=rules.orders_at_wrong_address,
        needs=("stg_orders", "stg_customers", "dim_customer"),
        screen=partial(rules.orders_at_wrong_address, matched_by=F.xxhash64),
        packable=True,
    ),
    Check(
        "fct_order_items",
        "item_price",
        "reconciles_to_raw",
        find=lambda fact, raw_lines: rules.fact_reconciliation(raw_lines, fact).filter(
            "NOT passed"
        ),
        needs=("order_items",),
    ),
    *primary_key("fct_orders", "order_id"),
    relationship("fct_orders", "purchase_date_key", "dim_date", "date_key"),
    Check(
        "fct_orders",
        "dq_payment_mismatch",
        "payment_mismatch_rate",
        find=lambda orders: rules.payment_mismatch_rate(orders).filter(
            "status = 'warn'"
        ),
        warn_only=True,
    ),
    row_condition("mart_category_monthly", "cancel_rate"),
    row_condition("mart_category_share_monthly", "gmv_share"),
    Check(
        "mart_category_share_monthly",
        "gmv_share",
        "shares_sum_to_one",
        find=lambda shares: rules.monthly_share_totals(shares).filter("NOT passed"),
    ),
    not_null("mart_category_price_bands", "price_band"),
    accepted_values(
        "mart_category_price_bands", "price_band", (*PRICE_BANDS, TOP_PRICE_BAND)
    ),
    *primary_key("mart_seller_performance", "seller_id"),
    *primary_key("mart_delivery_review_impact", "delivery_bucket"),
]


def get_checks_for_models(*models: str) -> list[Check]:
    """Return the checks declared for the given models."""
    return [check for check in CHECKS if check.model in models]


def run_checks(catalog: Catalog, checks: Sequence[Check]) -> list[CheckResult]:
    """Count violations for all checks in one query, then verify any failed pre-checks in a second query.

    A model's row conditions share one filtered scan, which skips files whose statistics rule out violations.
    Its relationship checks share another scan, and each distinct value is looked up once.
    """
    first_pass_checks = [
        replace(check, find=check.screen) if check.screen else check for check in checks
    ]
    failures = _count_violations(catalog, dict(enumerate(first_pass_checks)))
    flagged_checks = {
        index: check
        for index, check in enumerate(checks)
        if check.screen and failures[index]
    }
    failures |= _count_violations(catalog, flagged_checks)
    return [CheckResult(check, failures[index]) for index, check in enumerate(checks)]


def _count_violations(catalog: Catalog, checks: Mapping[int, Check]) -> dict[int, int]:
    if not checks:
        return {}
    row_checks: dict[str, dict[int, Check]] = defaultdict(dict)
    fk_checks: dict[str, dict[int, Check]] = defaultdict(dict)
    violations = []
    for index, check in checks.items():
        if check.find:
            inputs = [catalog[name] for name in (check.model, *check.needs)]
            failed_rows = check.find(
                *(map(packed, inputs) if check.packable else inputs)
            )
            violations.append(failed_rows.selectExpr(str(index), "1"))
        else:
            (row_checks if check.condition else fk_checks)[check.model][index] = check
    violations += [
        _find_condition_violations(catalog[model], group)
        for model, group in row_checks.items()
    ]
    violations += [
        _find_relationship_violations(catalog, model, group)
        for model, group in fk_checks.items()
    ]
    failures = dict(
        reduce(DataFrame.union, violations)
        .toDF("number", "rows")
        .groupBy("number")
        .sum("rows")
        .collect()
    )
    return {index: failures.get(index, 0) for index in checks}


def _find_condition_violations(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    failure_predicates = {
        index: f"NOT ({check.condition})" for index, check in checks.items()
    }
    index_exprs = ", ".join(
        f"if({predicate}, {index}, NULL)"
        for index, predicate in failure_predicates.items()
    )
    return df.filter(" OR ".join(failure_predicates.values())).selectExpr(
        f"explode(array({index_exprs}))", "1"
    )


def _find_relationship_violations(
    catalog: Catalog, model: str, checks: Mapping[int, Check]
) -> DataFrame:
    parent_keys = {
        check.column: catalog[check.needs[0]].select(check.parent_key)
        for check in checks.values()
    }
    when_clauses = " ".join(
        f"WHEN '{check.column}' THEN {index}" for index, check in checks.items()
    )
    dtypes = dict(catalog[model].dtypes)
    string_cols = [
        column
        for column, keys in parent_keys.items()
        if dtypes.get(column) == keys.dtypes[0][1] == "string"
    ]
    parent_keys |= {
        column: packed(parent_keys[column], parent_keys[column].columns)
        for column in string_cols
    }
    orphans = assertions.find_orphan_values(
        packed(catalog[model], string_cols), parent_keys
    )
    return orphans.selectExpr(f"CASE column_name {when_clauses} END", "occurrences")
