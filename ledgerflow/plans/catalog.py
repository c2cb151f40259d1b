"""Every runnable job by name, for the command line runner and the tests."""

from __future__ import annotations

from ledgerflow.plans import clients, feeds, publish, quality, reports, state, sync_jobs

JOBS = {
    "sales_record_all": feeds.sales_record_all,
    "returns_record_all": feeds.returns_record_all,
    "sales_extract_full": feeds.sales_extract_full,
    "returns_extract_full": feeds.returns_extract_full,
    "sales_extract_incremental": feeds.sales_extract_incremental,
    "returns_extract_incremental": feeds.returns_extract_incremental,
    "sales_extract_backfill": feeds.sales_extract_backfill,
    "returns_extract_backfill": feeds.returns_extract_backfill,
    "sales_extract_all_stores": feeds.sales_extract_all_stores,
    "returns_extract_all_stores": feeds.returns_extract_all_stores,
    "allowed_products": feeds.allowed_products_job,
    "sale_lines_unmatched": quality.sale_lines_unmatched,
    "return_rows_unmatched": quality.return_rows_unmatched,
    "price_conflicts": quality.price_conflicts,
    "return_invoice_conflicts": quality.return_invoice_conflicts,
    "cross_store_line_headers": quality.cross_store_line_headers,
    "redelivered_source_rows": quality.redelivered_source_rows,
    "invalid_date_keys": quality.invalid_date_keys,
    "sku_padding_mismatches": quality.sku_padding_mismatches,
    "sku_code_anomalies": quality.sku_code_anomalies,
    "duplicate_customers_by_tax_id": quality.duplicate_customers_by_tax_id,
    "customer_contact_normalized": quality.customer_contact_normalized,
    "order_codes_from_doc": quality.order_codes_from_doc,
    "order_codes_from_invoice": quality.order_codes_from_invoice,
    "return_amounts": quality.return_amounts,
    "date_key_forms": quality.date_key_forms,
    "cursor_blocking_future_rows": quality.cursor_blocking_future_rows,
    "store_feed_freshness": quality.store_feed_freshness,
    "validate_source_schema": quality.validate_source_schema,
    "cursor_read": state.cursor_read,
    "cursor_init": state.cursor_init,
    "cursor_history_audit": state.cursor_history_audit,
    "high_water_mark_by_feed": state.high_water_mark_by_feed,
    "high_water_mark_by_store": state.high_water_mark_by_store,
    "headers_after_cursor": state.headers_after_cursor,
    "daily_sales_by_category": reports.daily_sales_by_category,
    "returns_by_sku_month": reports.returns_by_sku_month,
    "net_quantity_by_sku": reports.net_quantity_by_sku,
    "customer_activity_summary": reports.customer_activity_summary,
    "top_customers_by_sales_value": reports.top_customers_by_sales_value,
    "approx_distinct_customers_by_store_month": reports.approx_distinct_customers_by_store_month,
    "approx_return_amount_quantiles": reports.approx_return_amount_quantiles,
    "returns_matched_to_sales": reports.returns_matched_to_sales,
    "union_feeds_ordered": reports.union_feeds_ordered,
    "sku_demand_forecast": reports.sku_demand_forecast,
    "sku_forecast_backtest": reports.sku_forecast_backtest,
    "sales_value_by_store_month": reports.sales_value_by_store_month,
    "return_rate_by_sku_month": reports.return_rate_by_sku_month,
    "customer_identities": clients.customer_identities,
    "client_contacts": clients.client_contacts,
    "client_retention_by_cohort": clients.client_retention_by_cohort,
    "return_reconciliation": quality.return_reconciliation,
    "invoice_number_gaps": quality.invoice_number_gaps,
    "products_bought_together": reports.products_bought_together,
    "export_chunks": publish.export_feed_chunks,
    "publish_sales_batch": publish.publish_sales_batch,
    "publish_returns_batch": publish.publish_returns_batch,
    "sync_initial_load": sync_jobs.sync_initial_load,
    "sync_incremental": sync_jobs.sync_incremental,
    "cursor_commit": sync_jobs.cursor_commit,
    "sync_nothing_new": sync_jobs.sync_nothing_new,
    "sync_backfill": sync_jobs.sync_backfill,
    "sync_backfill_rerun": sync_jobs.sync_backfill_rerun,
    "sync_retry_after_crash": sync_jobs.sync_retry_after_crash,
    "backfill_monthly_series": sync_jobs.backfill_monthly_series,
    "sync_catchup_bounded_batches": sync_jobs.sync_catchup_bounded_batches,
    "sync_replay_snapshots": sync_jobs.sync_replay_snapshots,
    "destination_repaired": sync_jobs.destination_repaired,
    "feed_delivery_log": sync_jobs.feed_delivery_log,
    "late_rows_missed": sync_jobs.late_rows_missed,
}
