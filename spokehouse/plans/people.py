"""People behind the customers: one id for all registrations that share contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.joins import lookup
from ..session import join_path
from ..sources.scratch import Scratch
from .warehouse import warehouse_for

CONTACTS = "crm_cust_contacts"


def contact_values(contacts: DataFrame) -> DataFrame:
    """Each customer's comparable details: addresses trimmed and in lower case, numbers as digits."""
    lower = F.translate(F.trim("cct_value"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    value = F.when(F.col("cct_kind") == "email", lower).when(F.col("cct_kind") == "phone", F.regexp_replace("cct_value", "[^0-9]", ""))
    return contacts.select(F.col("cct_cust_id").alias("cst_id"), F.concat("cct_kind", F.lit(":"), F.nullif(value, F.lit(""))).alias(
        "contact")).where("cst_id IS NOT NULL AND contact IS NOT NULL").distinct()


def unify(customers: DataFrame, contacts: DataFrame, scratch: Scratch) -> DataFrame:
    """Give each customer id a ``person_id``, the smallest id reachable through shared details.

    Everyone with a detail is linked to the smallest id that has it, so a
    detail that very many customers share costs one link for each of them.
    """
    ids = customers.select("cst_id").distinct()
    known = scratch.keep(contact_values(contacts).join(ids, "cst_id", "left_semi"), "contacts")
    first = known.groupBy("contact").agg(F.min("cst_id").alias("first_id"))
    links = lookup(known, first, "contact", "contact", [("first_id", "first_id")])
    groups = connected_components(links.select(F.col("cst_id").alias("a"), F.col("first_id").alias("b")), scratch)
    people = scratch.keep(ids.join(groups, F.col("cst_id") == F.col("node"), "left").select(
        "cst_id", F.coalesce("component", "cst_id").alias("person_id")), "people")
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_customers"))
    return lookup(people, sizes, "person_id", "person_id", [("person_customers", "person_customers")])


def unify_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with the person behind it and how many customers that person is."""
    customers = warehouse_for(spark, source_dir).silver("crm_cust_info")
    with Scratch(spark) as scratch:
        return scratch.result(unify(customers, spark.read.parquet(join_path(source_dir, f"{CONTACTS}.parquet")), scratch))
