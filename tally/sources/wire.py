"""Framed binary messages: header split, registry lookup and body codec.

A message value is one magic byte (0), a 4-byte big-endian writer schema id,
and an Avro binary body written with that schema.  The header is split with
built-in binary expressions; only bodies go through an Arrow-batched UDF, and only for messages whose header already checks out.

Writer schemas come from the registry table, which does not grow with the
data; it is read once, its size checked, and shipped to tasks with the UDF.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally import schema as S
from tally.functions import avro
from tally.session import ship_package

# The registry is a lookup table; refuse to ship one larger than this.
MAX_REGISTRY_SCHEMAS = 10_000

# Decode failure reasons, in the order they are tested.
REASONS = ("null_value", "empty_value", "short_header", "bad_magic",
           "unknown_schema", "wrong_subject", "bad_body")

# The typed transaction fields a body is resolved into, by name.
DECODED = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("transaction_time", T.LongType()),
    T.StructField("channel", T.StringType()),
])
DECODED_FIELDS = [f.name for f in DECODED.fields if f.name != "ok"]
DECODED_ARROW = pa.struct([
    ("ok", pa.bool_()), ("transaction_type", pa.string()), ("customer_id", pa.string()),
    ("amount", pa.float64()), ("is_fraud", pa.bool_()), ("transaction_time", pa.int64()),
    ("channel", pa.string())])


def _byte_value(b: Column) -> Column:
    return F.conv(F.hex(b), 16, 10).cast("long")


def magic_byte(value: str | Column = "msg_value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.length(v) >= 1, _byte_value(F.substring(v, 1, 1)).cast("int"))


def header_schema_id(value: str | Column = "msg_value") -> Column:
    """Bytes 1 to 4 as a big-endian signed int; null when the value is shorter than 5 bytes."""
    v = F.col(value) if isinstance(value, str) else value
    u = _byte_value(F.substring(v, 2, 4))
    signed = F.when(u >= F.lit(1 << 31), u - F.lit(1 << 32)).otherwise(u)
    return F.when(F.length(v) >= 5, signed.cast("int"))


def body(value: str | Column = "msg_value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.length(v) >= 5, F.substring(v, 6, 1 << 30))


def load_registry(registry: DataFrame) -> dict[int, tuple[str, str]]:
    """schema_id -> (subject, schema_text), after checking the table is small."""
    n = registry.count()
    if n > MAX_REGISTRY_SCHEMAS:
        raise ValueError(f"schema registry has {n} rows; more than {MAX_REGISTRY_SCHEMAS}")
    return {r.schema_id: (r.subject, r.schema_text)
            for r in registry.select("schema_id", "subject", "schema_text").collect()}


def _decoder(schemas: dict[int, str]):
    # Arrow arrays keep a NaN amount apart from a missing one; pandas would not.
    def decode_batch(ids: pa.Array, bodies: pa.Array) -> pa.Array:
        rows = []
        for sid, b in zip(ids.to_pylist(), bodies.to_pylist(), strict=True):
            row = {"ok": False}
            text = schemas.get(sid)
            if text is not None and b is not None:
                try:
                    rec = avro.decode(avro.parse_schema(text), b)
                    row = {"ok": True} | {name: rec.get(name) for name in DECODED_FIELDS}
                except avro.AvroError:
                    pass
            rows.append(row)
        return pa.array(rows, DECODED_ARROW)

    return F.arrow_udf(decode_batch, DECODED)


def decode_transactions(wire: DataFrame, registry: dict[int, tuple[str, str]],
                        subject: str = S.TRANSACTION_SUBJECT) -> DataFrame:
    """Every message with ``magic``, ``schema_id``, ``reason`` (null when it
    decodes) and the typed fields (null unless it decodes)."""
    ship_package(wire.sparkSession)
    tx_schemas = {i: text for i, (subj, text) in registry.items() if subj == subject}
    known = list(registry)
    v = F.col("msg_value")
    sid = F.col("schema_id")
    header_reason = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.length(v) == 0, F.lit("empty_value"))
        .when(F.length(v) < 5, F.lit("short_header"))
        .when(F.col("magic") != 0, F.lit("bad_magic"))
        .when(~sid.isin(*known) if known else F.lit(True), F.lit("unknown_schema"))
        .when(~sid.isin(*tx_schemas) if tx_schemas else F.lit(True), F.lit("wrong_subject"))
    )
    framed = wire.select("*", magic_byte().alias("magic"), header_schema_id().alias("schema_id"))
    framed = framed.withColumn("_header_reason", header_reason)
    decoder = _decoder(tx_schemas)
    # Python UDFs run on every row, whatever condition surrounds them, so
    # messages already rejected by the header pass a null body and cost nothing.
    to_decode = F.when(F.col("_header_reason").isNull(), body())
    out = framed.withColumn("_rec", decoder(sid, to_decode))
    reason = F.coalesce(F.col("_header_reason"),
                        F.when(~F.col("_rec.ok"), F.lit("bad_body")))
    return out.select(
        *wire.columns, "magic", "schema_id", reason.alias("reason"),
        *[F.when(reason.isNull(), F.col(f"_rec.{n}")).alias(n) for n in DECODED_FIELDS])


def _encoder(schema_id: int, schema_text: str, names: list[str]):
    fields = avro.parse_schema(schema_text)

    def encode_batch(rows: pd.DataFrame) -> pd.Series:
        out = []
        for rec in rows.itertuples(index=False, name=None):
            out.append(avro.frame(schema_id, avro.encode(fields, dict(zip(names, rec)))))
        return pd.Series(out, dtype=object)

    return F.pandas_udf(encode_batch, T.BinaryType())


def encode_value(schema_id: int, schema_text: str, columns: dict[str, Column]) -> Column:
    """A framed message value encoding ``columns`` (field name -> value) under the schema.

    Call :func:`tally.session.ship_package` on the session first, so workers
    can import the codec.
    """
    names = list(columns)
    enc = _encoder(schema_id, schema_text, names)
    return enc(F.struct(*[c.alias(n) for n, c in columns.items()]))


def as_transaction_log(decoded: DataFrame) -> DataFrame:
    """Decoded messages in the transaction log's schema, ready for the
    conformance and balance jobs (undecodable messages are left out)."""
    ok = decoded.where(F.col("reason").isNull())
    return ok.select(
        "src_partition", "src_offset", "log_time",
        F.col("msg_key").cast("string").alias("record_key"),
        "transaction_type", "customer_id", "amount", "is_fraud", "transaction_time")
