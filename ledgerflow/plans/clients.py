"""Jobs on clients: who is who, how to reach them, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import clients
from ledgerflow.plans.feeds import sources


def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers registered several times, united through shared tax ids and e-mails."""
    return clients.customer_identities(sources(spark, source_dir).custp)


def client_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One contact record per client, merged from all registrations."""
    src = sources(spark, source_dir)
    return clients.client_contacts(src.custp, src.pxa)


def client_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the clients of each first month that buy again in later months."""
    src = sources(spark, source_dir)
    return clients.client_retention(src.pxa, src.custp)
