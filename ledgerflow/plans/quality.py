"""Data-quality jobs over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import quality, reconciliation
from ledgerflow.plans.feeds import sources
from ledgerflow.session import new_work_folder
from ledgerflow.sources.files import read_table
from ledgerflow.sources.schemas import ERP_TABLES, SOURCE_TABLES


def write_quarantine(spark: SparkSession, rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write quarantined rows as a table beside the feed and read them back."""
    target = f"{folder or new_work_folder(spark, 'quarantine')}/{name}"
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def sale_lines_unmatched(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Quarantine of sale lines the enriched sales record drops, with the reason.

    It is written to ``folder``, such as the feed's own, or else to a new work folder.
    """
    rows = quality.sale_lines_unmatched(sources(spark, source_dir))
    return write_quarantine(spark, rows, "sale_lines_unmatched", folder)


def return_rows_unmatched(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Quarantine of returns the enriched return record drops, with the reason.

    It is written to ``folder``, such as the feed's own, or else to a new work folder.
    """
    rows = quality.return_rows_unmatched(sources(spark, source_dir))
    return write_quarantine(spark, rows, "return_rows_unmatched", folder)


def price_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale-line keys with two or more price rows, which multiply extract rows."""
    return quality.price_conflicts(sources(spark, source_dir))


def return_invoice_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative-movement transactions without exactly one invoice in their store."""
    return quality.return_invoice_conflicts(sources(spark, source_dir))


def cross_store_line_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale lines under a header of another store, which enter that store's feed."""
    return quality.cross_store_line_headers(sources(spark, source_dir))


def redelivered_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct whole rows and extra copies of every source table."""
    src = sources(spark, source_dir)
    return quality.redelivered_rows({name: src.table(name) for name in SOURCE_TABLES})


def invalid_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw date keys that are not real calendar days; such rows publish a null date."""
    return quality.invalid_date_keys(sources(spark, source_dir))


def sku_padding_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line and movement codes that match a product only after trimming."""
    return quality.sku_padding_mismatches(sources(spark, source_dir))


def sku_code_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product codes the integer allow-list test treats specially."""
    return quality.sku_code_anomalies(sources(spark, source_dir).prd)


def duplicate_customers_by_tax_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax ids, digits only, registered on two or more customers."""
    return quality.duplicate_customers_by_tax_id(sources(spark, source_dir).custp)


def customer_contact_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer part of the published record for every customer."""
    return quality.customer_contact_normalized(sources(spark, source_dir).custp)


def order_codes_from_doc(spark: SparkSession, source_dir: str) -> DataFrame:
    """The return order code of every distinct document text."""
    return quality.order_codes_from_doc(sources(spark, source_dir).xalog2)


def order_codes_from_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales order code of every distinct invoice number and series."""
    return quality.order_codes_from_invoice(sources(spark, source_dir).pxa)


def return_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both sign conventions of the return amount for every negative movement."""
    return quality.return_amounts(sources(spark, source_dir).xalog2)


def date_key_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw date key with its parsed date, ISO and compact texts."""
    return quality.date_key_forms(sources(spark, source_dir))


def cursor_blocking_future_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows dated after their load day, which would block a cursor."""
    return quality.cursor_blocking_future_rows(sources(spark, source_dir))


def store_feed_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late each store's headers and movements reach the landing tables."""
    return quality.store_feed_freshness(sources(spark, source_dir))


def validate_source_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the eight ERP tables with their declared schemas (failing on a
    mismatch) and profile nulls and blanks of every column."""
    sources(spark, source_dir)
    tables = {name: read_table(spark, source_dir, name, validate=True, recheck=True) for name in ERP_TABLES}
    return quality.source_profiles(tables)


def return_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every return against the sale invoice it names: was that much of the product sold there?"""
    return reconciliation.return_reconciliation(sources(spark, source_dir))


def invoice_number_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice numbers missing from a store's sequence, with the days to fetch again."""
    return reconciliation.invoice_number_gaps(sources(spark, source_dir).pxa)
