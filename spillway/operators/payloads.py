"""Payload decoding: gzip inflation and UTF-8 text.

Inflation is the one Python step of the loader; it sees only the gzip rows
(plain rows pass a null), and its result is computed once as a struct column.
UTF-8 decoding is JVM-side: invalid sequences become U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.functions.gzip_codec import STATUS_OK, inflate
from spillway.operators.routing import CODEC_GZIP, CODEC_NONE


def with_inflated(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add status, body_bytes, wire_bytes, gz_members and gz_trailing.

    Requires ``codec``. Plain rows get status ok and their payload as body. A
    message without payload counts as one with an empty payload.
    """
    gz = F.col("codec") == F.lit(CODEC_GZIP)
    payload = F.coalesce(F.col("payload"), F.lit("").cast("binary"))
    inflated = df.withColumn("_inflated", inflate(F.when(gz, payload), max_bytes))
    plain = F.col("codec") == F.lit(CODEC_NONE)
    too_large = F.lit(False) if max_bytes is None else (F.octet_length(payload) > F.lit(max_bytes))
    return inflated.withColumns(
        {
            "status": F.when(plain & too_large, F.lit("payload_too_large"))
            .when(plain, F.lit(STATUS_OK))
            .otherwise(F.col("_inflated.status")),
            "body_bytes": F.when(plain & ~too_large, payload).otherwise(F.col("_inflated.body")),
            "wire_bytes": F.octet_length(payload).cast("bigint"),
            "gz_members": F.col("_inflated.members"),
            "gz_trailing": F.col("_inflated.trailing"),
        }
    ).drop("_inflated")


def decompress_payloads(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    return with_inflated(df, max_bytes).select(
        "message_id", "received_at", "codec", "status", "body_bytes", "wire_bytes"
    )


def with_text(df: DataFrame) -> DataFrame:
    """Add body (UTF-8 text, invalid bytes replaced) and had_invalid."""
    raw = F.col("body_bytes").cast("string")
    return df.withColumns(
        {
            "body": F.make_valid_utf8(raw),
            "had_invalid": ~F.is_valid_utf8(raw),
        }
    )


def decode_payloads(df: DataFrame) -> DataFrame:
    return with_text(df).select("message_id", "received_at", "body", "had_invalid")
