"""The customer's side: the companies a customer is connected to, their services and what is shared with them.

Several columns have an older name beside the current one; the first that is neither null nor empty counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.functions.parse import first_non_empty


def load_customer_connections(connections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Connected companies with their profile, and one row per service link; both carry ``seq``, the list position."""
    companies = connections.select(
        "seq",
        first_non_empty("id", "company_connection_id").alias("connection_id"),
        first_non_empty("company_user_id", "company.user_id").alias("company_user_id"),
        first_non_empty("company_name", "company.display_name").alias("company_name"),
        first_non_empty("company_code", "company.share_code").alias("company_code"),
        "customer_type",
        "company_profile",
    )
    links = connections.select("seq", F.posexplode("services").alias("service_pos", "s")).select(
        "seq",
        "service_pos",
        first_non_empty("s.service_link_id", "s.id").alias("service_link_id"),
        first_non_empty("s.service_id").alias("service_id"),
        first_non_empty("s.service_name", "s.name").alias("service_name"),
        first_non_empty("s.service_code", "s.share_code").alias("service_code"),
        "s.shared",
        "s.pending_consent",
    )
    return companies, links


def customer_shared_values(connections: DataFrame) -> DataFrame:
    """Every value shared with each service, with the consent still pending; a service without any keeps one row."""
    companies, links = load_customer_connections(connections)
    names = companies.select("seq", "connection_id", "company_user_id", "company_name")
    entries = links.select("*", F.posexplode_outer("shared").alias("pos", "entry"))
    return entries.join(names, "seq").select(
        "seq", "service_pos", F.coalesce("pos", F.lit(0)).alias("shared_pos"), "connection_id", "company_user_id", "company_name",
        "service_link_id", "service_name", "service_code", "entry.slug", "entry.value", "pending_consent",
    )
