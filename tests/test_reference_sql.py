"""Each job against its reference SQL over the same Parquet tables (DuckDB)."""

import os

import pytest

from replika import jobs
from replika.plans.sql import reference_sql
from tests.compare import assert_same_rows

CASES = {
    "normalize_values": jobs.normalize_values,
    "restore_blank_keys": jobs.restore_blank_keys,
    "shift_timestamps": jobs.shift_timestamps,
    "fill_defaults": jobs.fill_defaults,
    "latest_per_key": jobs.latest_per_key,
    "incremental_extract": jobs.incremental_extract_lines,
    "source_scan": jobs.source_scan,
    "bootstrap_load": jobs.bootstrap_orders,
    "replace_load": jobs.replace_purchase_lines,
    "sync_table": jobs.sync_sales_lines,
    "sync_log": jobs.sync_log,
    "material_requirements": jobs.material_requirements,
    "sales_backlog": jobs.sales_backlog,
    "required_stock": jobs.required_stock,
    "purchase_supply": jobs.purchase_supply,
    "open_sales_operations": jobs.open_sales_operations,
    "reported_hours": jobs.reported_hours,
    "operation_progress": jobs.operation_progress,
    "feed_tdsls400": jobs.feed_tdsls400,
    "feed_tdsls401": jobs.feed_tdsls401,
    "feed_tisfc001": jobs.feed_tisfc001,
    "feed_tisfc010": jobs.feed_tisfc010,
    "feed_tcibd001": jobs.feed_tcibd001,
    "feed_tccom100": jobs.feed_tccom100,
    "feed_tdpur400": jobs.feed_tdpur400,
    "feed_tdpur401": jobs.feed_tdpur401,
    "feed_tbptmm120": jobs.feed_tbptmm120,
    "feed_freshness": jobs.feed_freshness,
    "key_version_report": jobs.key_version_report,
    "stream_upsert": jobs.stream_upsert,
    "work_centre_load": jobs.work_centre_load,
    "labour_hours_daily": jobs.labour_hours_daily,
    "employee_hours_monthly": jobs.employee_hours_monthly,
    "material_shortage": jobs.material_shortage,
    "stock_by_warehouse": jobs.stock_by_warehouse,
    "sales_backlog_by_customer": jobs.sales_backlog_by_customer,
    "overdue_sales_lines": jobs.overdue_sales_lines,
    "overdue_purchase_lines": jobs.overdue_purchase_lines,
    "orphan_references": jobs.orphan_references,
    "source_quality_check": jobs.source_quality_check,
    "missing_unit_factors": jobs.missing_unit_factors,
    "item_code_variants": jobs.item_code_variants,
    "production_orders_fixed": jobs.production_orders_fixed,
    "stock_allocation": jobs.stock_allocation,
    "projected_stock": jobs.projected_stock,
    "sales_order_history": jobs.sales_order_history,
    "employee_work_periods": jobs.employee_work_periods,
    "purchase_price_at_order": jobs.purchase_price_at_order,
    "backlog_history": jobs.backlog_history,
    "capacity_plan": jobs.capacity_plan,
    "partner_groups": jobs.partner_groups,
    "stream_work_sessions": jobs.stream_work_sessions,
}


@pytest.mark.parametrize("name", ["reported_hours", "feed_tdsls401", "material_shortage", "key_version_report", "stock_allocation", "backlog_history"])
def test_job_matches_reference_sql_on_larger_data(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    assert_same_rows(CASES[name](spark, folder), reference_sql(name), folder)
