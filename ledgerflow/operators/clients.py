"""Clients: customers registered several times, united by shared tax ids and e-mails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import date_from_key
from ledgerflow.functions.text import digits_only, format_phone
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.work_tables import passing_tables, written


def identifying_tax_id() -> Column:
    """The digits of ``cpf_cgc``, or null unless there are 11 or 14 that aren't all the same."""
    digits = digits_only("cpf_cgc")
    return F.when(F.length(digits).isin(11, 14) & ~digits.rlike(r"^(.)\1*$"), digits)


def identifying_email() -> Column:
    """``email`` in lower case without outer spaces, or null if it has no ``@``."""
    return F.when(F.contains("email", F.lit("@")), F.lower(F.trim("email")))


def customer_identities(custp: DataFrame) -> DataFrame:
    """Every customer row with its ``client_id`` and that client's number of ``registrations``.

    Rows that share a tax id or an e-mail, directly or through others, are one client, named
    by its least customer number; so are rows with the same number. A row without a number
    is a client of its own, with a null id. Each value links its rows to the least of them only, so a
    value that very many rows share makes no more links than rows.
    """
    keys = F.array(F.concat(F.lit("t"), identifying_tax_id()), F.concat(F.lit("e"), identifying_email()))
    held = custp.where("no is not null").select("no", F.explode(keys).alias("key")).where("key is not null")
    least = held.groupBy("key").agg(F.min("no").alias("least"), F.max("no").alias("most")).where("least < most")
    links = held.join(least.drop("most"), "key").where("no > least").select("no", "least")
    with passing_tables(custp.sparkSession) as write:
        united = written(connected_components(links, write), "clients")
    rows = custp.select("no").join(united, F.col("no") == F.col("id"), "left")
    rows = rows.select(F.col("no").alias("client_internal_code"), F.coalesce("component", "no").alias("client_id"))
    sizes = rows.groupBy("client_id").agg(F.count("*").alias("registrations"))
    return rows.join(sizes, "client_id", "left").select(
        "client_internal_code", "client_id", F.coalesce("registrations", F.lit(1).cast("long")).alias("registrations")
    )


def client_contacts(custp: DataFrame, pxa: DataFrame) -> DataFrame:
    """One contact record per client, each value from the registration that bought last and has it.

    Registrations without sales come last, ties go to the smaller customer number. A name of
    spaces, a tax id or e-mail that identifies nobody and a phone number without a digit do not count.
    """
    last_sale = pxa.groupBy(F.col("custno").alias("no")).agg(F.max("loaded_at").alias("last_sale"))
    clients = customer_identities(custp).distinct().withColumnRenamed("client_internal_code", "no")
    rows = custp.join(clients, "no").join(last_sale, "no", "left")
    rank = F.struct("last_sale", -F.col("no"))

    def first_of(value: Column, counts: Column) -> Column:
        return F.max_by(value, F.when(counts, rank))

    number = format_phone("ddd", "tel")
    return rows.groupBy("client_id", "registrations").agg(
        first_of(F.col("name"), F.trim("name") != "").alias("client_name"),
        first_of(F.col("cpf_cgc"), identifying_tax_id().isNotNull()).alias("document"),
        first_of(F.col("email"), identifying_email().isNotNull()).alias("email"),
        first_of(number, number.isNotNull() & F.col("tel").rlike("[0-9]")).alias("number"),
    )


def client_retention(pxa: DataFrame, custp: DataFrame) -> DataFrame:
    """By month of first purchase: how many clients buy again in each later month.

    A purchase needs a customer and a real day no later than the day it was loaded. Purchases
    are reduced to one row per customer and month before clients are looked up, so an internal account
    with very many sales costs no more than others.
    """
    day = date_from_key("date")
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    bought = pxa.where(F.col("custno").isNotNull() & (day <= F.to_date("loaded_at"))).select("custno", month).distinct()
    clients = customer_identities(custp).where("client_internal_code is not null").distinct()
    bought = bought.join(clients, F.col("custno") == F.col("client_internal_code"), "left")
    bought = bought.groupBy(F.coalesce("client_id", "custno").alias("client")).agg(F.collect_set("month").alias("months"))
    first = F.array_min("months").alias("first")
    counts = written(
        bought.select(first, F.explode("months").alias("month"))
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_later"))
        .agg(F.count("*").alias("clients")),
        "retention",
    )
    last = counts.agg(F.max(F.col("first") + F.col("months_later"))).first()[0]
    later = F.explode(F.sequence(F.lit(0), F.lit(last).cast("int") - F.col("first"))).alias("months_later")
    grid = counts.where("months_later = 0").select("first", F.col("clients").alias("cohort_clients"), later)
    clients = F.coalesce("clients", F.lit(0).cast("long"))
    return grid.join(counts, ["first", "months_later"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        "months_later",
        clients.alias("clients"),
        "cohort_clients",
        (clients / F.col("cohort_clients")).alias("share"),
    )
