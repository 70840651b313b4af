"""Audits compared row for row with reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from plumbline.plans import dimensions, loads, quality
from tests.oracle import assert_same

CASES = [
    (quality.check_line_grain, quality.LINE_GRAIN_VIOLATIONS_SQL),
    (quality.find_unused_parents, quality.UNUSED_PARENTS_SQL),
    (quality.join_fanout_by_area, quality.FANOUT_BY_AREA_SQL),
    (quality.reconcile_invoice_totals, quality.INVOICE_RECONCILIATION_SQL),
    (quality.check_business_rules, quality.BUSINESS_RULE_COUNTS_SQL),
    (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    (quality.top_skewed_keys, quality.SKEWED_KEYS_SQL),
    (quality.find_orphan_references, quality.ORPHAN_REFERENCES_SQL),
    (quality.exact_duplicate_rows, quality.DUPLICATE_ROWS_SQL),
    (quality.sales_outside_store_life, quality.STORE_LIFE_VIOLATIONS_SQL),
    (quality.conflicting_reviews, quality.CONFLICTING_REVIEWS_SQL),
    (quality.budget_version_double_count, quality.BUDGET_DOUBLE_COUNT_SQL),
    (quality.fx_rate_gaps, quality.FX_RATE_GAPS_SQL),
    (quality.check_hierarchy_dependencies, quality.HIERARCHY_DEPENDENCIES_SQL),
    (quality.audit_text_types, quality.TEXT_TYPE_LOSSES_SQL),
    (quality.daily_volume_anomalies, quality.VOLUME_ANOMALIES_SQL),
    (quality.code_variants, quality.CODE_VARIANTS_SQL),
    (quality.natural_key_conflicts, quality.NATURAL_KEY_CONFLICTS_SQL),
    (dimensions.surrogate_keys_accounts, dimensions.ACCOUNT_KEYS_SQL),
    (dimensions.category_paths, dimensions.CATEGORY_PATHS_SQL),
    (dimensions.build_store_dimension, dimensions.STORE_DIMENSION_SQL),
    (dimensions.build_product_dimension, dimensions.PRODUCT_DIMENSION_SQL),
    (loads.nightly_audit_report, loads.AUDIT_CHECKS_SQL),
    (loads.load_raw_extracts, loads.RAW_LOAD_COUNTS_SQL),
    (dimensions.inferred_account_members, dimensions.INFERRED_MEMBERS_SQL),
    (dimensions.junk_dimension_sale_flags, dimensions.SALE_FLAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)
