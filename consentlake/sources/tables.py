"""Reading the landed tables.

Each table is one Parquet dataset under a data folder. Readers pass explicit schemas so a
drifting writer fails loudly instead of silently changing types, and the connections
listing carries its stored position, which decides ties between snapshot rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored listing position of a connections row: its file, then its row within the file.
LISTING_POS = "listing_pos"
LISTING_POS_TYPE = "struct<file_path:string,row_index:bigint>"

_VALUE_ENTRY = (
    "struct<value:string,value_url:string,live:string,updatedAt:string,updated_at:string,"
    "verified_hash:string,verified_salt:string>"
)

SCHEMAS: dict[str, str] = {
    "field_catalog": (
        "slug string, pos int, label string, type string, one_time string, mandatory_provide string, "
        "mandatory_connected string, audience string, flow_id string, flow_name string, flow_version string"
    ),
    "connections": (
        "connection_id string, id string, user_id string, person_id string, person_user_id string, "
        "display_name string, connected_at string, customer_type string, share_code string, "
        f"values map<string,{_VALUE_ENTRY}>"
    ),
    "field_changes": (
        "seq bigint, ingested_at timestamp, id string, event string, person_user_id string, "
        "person_id string, share_code string, customer_type string, at string, slug string, value string, "
        "value_url string, live string, verified_hash string, verified_salt string, document_id string, "
        "status string, action string, note string, method string, content_sha256 string, "
        "signed_at string, cancel_effective_date string, request_id string, challenge_id string, "
        "completed_at string, public_key_sha256 string, company_share_code string, "
        "service_share_code string"
    ),
    "webhook_deliveries": (
        "seq bigint, ingested_at timestamp, webhook_id string, body binary, "
        "headers array<struct<name:string,value:string>>"
    ),
    "webhook_auth": (
        "webhook_id string, method string, header_name string, secret string, is_default boolean"
    ),
    "flow_definitions": (
        "flow_id string, flow_version string, flow_name string, output_mode string, "
        "parties array<string>, nodes array<struct<key:string,party:string,"
        "elements:array<struct<kind:string,slug:string,field_type:string,type:string>>>>, "
        "edges array<struct<from:string,to:string,sort:string,condition:string>>, constants string"
    ),
    "flow_runs": (
        "id string, flow_id string, flow_version string, service_id string, connection_id string, "
        "company_user_id string, bindings map<string,string>, status string, current_node string, "
        "document_id string, output_mode string, reference_date string, created_at string, "
        "updated_at string, answers array<struct<slug:string,for_user_id:string,value:string>>"
    ),
    "company_documents": (
        "id string, person_user_id string, kind string, name string, description string, status string, "
        "payload_kind string, is_private string, value string, metadata string, created_at string, "
        "updated_at string, requires_signature string, requires_acceptance string, "
        "signatures array<struct<action:string,method:string>>"
    ),
    "file_responses": (
        "value_url string, status int, content_type string, content_sha256 string, expired_at string, "
        "body binary"
    ),
    "activity_logs": (
        "seq bigint, type string, message string, metadata string, at string, created_at string"
    ),
    "document_requests": (
        "seq bigint, kind string, name string, description string, payload_kind string, json_value string, "
        "file_bytes binary, file_name string, file_mime string, is_private boolean, requires_signature boolean, "
        "requires_acceptance boolean, connection_id string, person_user_id string, share_code string"
    ),
    "document_edits": (
        "seq bigint, document_id string, action string, status string, name string, description string, metadata string"
    ),
    "customer_connections": (
        "seq bigint, id string, company_connection_id string, company_user_id string, company_name string, "
        "company_code string, company struct<user_id:string,display_name:string,share_code:string>, "
        "customer_type string, company_profile array<struct<slug:string,value:string>>, "
        "services array<struct<service_link_id:string,id:string,service_id:string,service_name:string,name:string,"
        "service_code:string,share_code:string,shared:array<struct<slug:string,value:string>>,pending_consent:string>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema.

    The connections listing gains ``listing_pos`` from the scan's file metadata, which is
    stable across task retries (unlike a generated id).
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    if name == "connections":
        df = df.withColumn(
            LISTING_POS,
            F.struct(
                F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.row_index").alias("row_index"),
            ),
        )
    return df


def with_listing_pos(df: DataFrame, order_col: str) -> DataFrame:
    """Give an in-memory connections frame a listing position from an explicit order column."""
    return df.withColumn(
        LISTING_POS,
        F.struct(F.lit("").alias("file_path"), F.col(order_col).cast(T.LongType()).alias("row_index")),
    )
