"""Change feed: capture, split, parse, quarantine and flatten change records.

Landed lines may hold several records back to back (``{...}{...}``).  They are
cut where the depth of brackets outside strings returns to zero, so ``}{``
inside a JSON string never cuts a record, and a record cut off at the end of a
line stays whole as the last piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelake.functions import json as jf
from triagelake.functions.text import day_from_path
from triagelake.session import spread_for_cpu

# Text up to and with the next bracket outside strings, or the rest of the line.
# A string's closing quote may be missing when a line is cut off.
_NO_BRACKET = r'(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+"?)'
TO_BRACKET_RE = rf"(?s){_NO_BRACKET}*+[{{}}\[\]]|{_NO_BRACKET}++"
# A complete record that follows the one before, unless its brackets nest very deeply.
RECORD_RE = rf"(?s)\G[ \t\r\n]*+\{{{jf.enclosed_re()}*+\}}"
JSON_WS_EDGES_RE = r"^[ \t\r\n]+|[ \t\r\n]+$"


IMAGE_FIELDS = ("id", "client_id", "event_id", "event_type", "payload", "created_at")
OPERATION_RANK = {"REMOVE": 3, "MODIFY": 2, "INSERT": 1}


def _record_spans(parts: Column) -> Column:
    """First part and number of parts of each record, from a line's parts that end in brackets."""

    def span(start: Column, end: Column) -> Column:
        return F.array(F.struct(start.alias("start"), (end - start + 1).alias("size")))

    def step(seen: Column, part: Column) -> Column:
        at, depth = seen["at"] + 1, seen["depth"]
        opens = part.endswith("{") | part.endswith("[")
        closes = part.endswith("}") | part.endswith("]")
        complete = part.endswith("}") & (depth == 1)
        return F.struct(
            at.alias("at"),
            F.when(opens, depth + 1).when(closes, F.greatest(depth - 1, F.lit(0))).otherwise(depth).alias("depth"),
            F.when(complete, at + 1).otherwise(seen["start"]).alias("start"),
            F.when(complete, F.concat(seen["spans"], span(seen["start"], at))).otherwise(seen["spans"]).alias("spans"),
        )

    nothing = F.struct(
        F.lit(0).alias("at"),
        F.lit(0).alias("depth"),
        F.lit(1).alias("start"),
        F.array().cast("array<struct<start:int,size:int>>").alias("spans"),
    )
    return F.aggregate(
        parts,
        nothing,
        step,
        lambda seen: F.when(
            seen["start"] <= seen["at"], F.concat(seen["spans"], span(seen["start"], seen["at"]))
        ).otherwise(seen["spans"]),
    )


def split_concatenated_json(lines: DataFrame) -> DataFrame:
    """One row per record piece of each line: ``path, line_no, seq, record``.

    A record ends at the ``}`` that closes its top-level object; what never
    closes is kept whole as the last piece.  One pattern takes all complete records
    from the start of a line; only what it leaves (a cut or oddly nested record and
    what follows) is cut by counting brackets.
    """
    whole = lines.select(
        "path", "line_no", "value", F.regexp_extract_all("value", F.lit(RECORD_RE), F.lit(0)).alias("whole")
    )
    rest = F.substring("value", F.length(F.array_join("whole", "")) + 1, F.length("value"))
    parts = whole.select(
        "path", "line_no", "whole", F.regexp_extract_all(rest, F.lit(TO_BRACKET_RE), F.lit(0)).alias("parts")
    )
    others = F.transform(
        _record_spans(F.col("parts")), lambda s: F.array_join(F.slice("parts", s["start"], s["size"]), "")
    )
    pieces = F.when(F.size("parts") == 0, F.col("whole")).otherwise(F.concat("whole", others))
    trimmed = F.filter(
        F.transform(pieces, lambda p: F.regexp_replace(p, JSON_WS_EDGES_RE, "")), lambda p: p != ""
    )
    return parts.select(
        "path", "line_no", F.posexplode(trimmed).alias("pos", "record")
    ).select("path", "line_no", (F.col("pos") + 1).cast("int").alias("seq"), "record")


def _image_text(parsed: Column, image: str, name: str) -> Column:
    return F.try_variant_get(parsed, f"$.dynamodb.{image}.{name}.S", "string")


def change_json_parse(records: DataFrame) -> DataFrame:
    """Parse each record with its declared fields; keeps the parsed VARIANT in ``doc``.

    ``parsed`` is true when the record is exactly one complete JSON object.
    """
    doc = jf.strict_parse(F.col("record"))
    staged = records.withColumn("__doc", doc).withColumn(
        "parsed", F.col("__doc").isNotNull() & (jf.root_kind(F.col("record")) == "object")
    )
    d = F.when(F.col("parsed"), F.col("__doc"))
    dyn = F.try_variant_get(d, "$.dynamodb", "variant")

    def has(name: str) -> Column:
        return F.when(F.col("parsed"), F.coalesce(jf.value_kind(jf.member(dyn, name)) == "object", F.lit(False)))

    return staged.select(
        *[c for c in records.columns],
        "parsed",
        F.try_variant_get(d, "$.eventName", "string").alias("event_name"),
        F.try_variant_get(d, "$.dynamodb.ApproximateCreationDateTime", "bigint").alias("creation_ms"),
        has("Keys").alias("has_keys"),
        has("NewImage").alias("has_new_image"),
        has("OldImage").alias("has_old_image"),
        F.coalesce(*[_image_text(d, img, "id") for img in ("Keys", "NewImage", "OldImage")]).alias("id"),
        F.coalesce(*[_image_text(d, img, "event_id") for img in ("Keys", "NewImage", "OldImage")]).alias("event_id"),
        *[_image_text(d, "NewImage", f).alias(f"new_{f}") for f in ("client_id", "payload", "event_type")],
        _image_text(d, "OldImage", "client_id").alias("old_client_id"),
    )


def record_tenant() -> Column:
    """Whose record it is: the tenant of the new image, else of the old one."""
    return F.coalesce("new_client_id", "old_client_id")


def quarantine_reason() -> Column:
    return F.when(~F.col("parsed"), F.lit("unparsable")).when(F.col("id").isNull(), F.lit("no_key"))


def parsed_changes(lines: DataFrame) -> DataFrame:
    """Split and parse every line once; each record with its quarantine reason."""
    parsed = change_json_parse(split_concatenated_json(spread_for_cpu(lines)))
    return parsed.withColumn("error_type", quarantine_reason())


def raw_quarantine(changes: DataFrame) -> DataFrame:
    """Records that cannot be parsed or have no key, by landing day and error type."""
    bad = changes.where(F.col("error_type").isNotNull())
    return bad.select(
        "path", "line_no", "seq", day_from_path(F.col("path")).alias("landing_day"), "error_type", "record"
    )


def change_flatten(changes: DataFrame) -> DataFrame:
    """Flat columns of every usable record; repeated records are kept."""
    good = changes.where(F.col("error_type").isNull())
    return good.select(
        "path",
        "line_no",
        "seq",
        "id",
        "event_id",
        F.col("new_client_id").alias("client_id"),
        F.col("new_payload").alias("payload"),
        F.col("new_event_type").alias("event_type"),
        "event_name",
        F.col("creation_ms").alias("event_timestamp"),
        "record",
    )


def operation_rank(event_name: Column) -> Column:
    """REMOVE over MODIFY over INSERT over a null or unknown operation."""
    out = F.lit(0)
    for name, rank in OPERATION_RANK.items():
        out = F.when(event_name == name, F.lit(rank)).otherwise(out)
    return out


def change_feed_capture(before: DataFrame, after: DataFrame, change_ms: DataFrame) -> DataFrame:
    """One change record per key that differs between two store snapshots.

    ``change_ms`` gives the change time per key (``id, event_id, change_ms``).
    A key only in ``after`` is an INSERT, only in ``before`` a REMOVE, in both
    with any column different a MODIFY; unchanged keys give no row.
    """
    cols = list(IMAGE_FIELDS)
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in cols], F.col("id").alias("k_id"), F.col("event_id").alias("k_event_id"))
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in cols], F.col("id").alias("k_id"), F.col("event_id").alias("k_event_id"))
    joined = b.join(a, ["k_id", "k_event_id"], "full_outer")
    in_b = F.col("b_id").isNotNull() | F.col("b_event_id").isNotNull()
    in_a = F.col("a_id").isNotNull() | F.col("a_event_id").isNotNull()
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    name = (
        F.when(in_a & ~in_b, F.lit("INSERT"))
        .when(in_b & ~in_a, F.lit("REMOVE"))
        .when(differs, F.lit("MODIFY"))
    )
    new_image = F.to_json(F.struct(*[F.struct(F.col(f"a_{c}").alias("S")).alias(c) for c in cols]))
    old_image = F.to_json(F.struct(*[F.struct(F.col(f"b_{c}").alias("S")).alias(c) for c in cols]))
    out = joined.withColumn("event_name", name).where(F.col("event_name").isNotNull())
    times = change_ms.select(F.col("id").alias("k_id"), F.col("event_id").alias("k_event_id"), "change_ms")
    out = out.join(times, ["k_id", "k_event_id"], "left")
    return out.select(
        "event_name",
        F.col("k_id").alias("keys_id"),
        F.col("k_event_id").alias("keys_event_id"),
        F.when(in_a, new_image).alias("new_image"),
        F.when(in_b, old_image).alias("old_image"),
        F.col("change_ms").cast("bigint").alias("change_ms"),
    )


def change_record_json(event_name: Column, keys_id: Column, keys_event_id: Column, new_image_cols: list[Column] | None,
                       change_ms: Column) -> Column:
    """A change record as landed JSON text, shaped like the store's change feed."""
    dynamodb = [
        change_ms.alias("ApproximateCreationDateTime"),
        F.struct(F.struct(keys_id.alias("S")).alias("id"), F.struct(keys_event_id.alias("S")).alias("event_id")).alias("Keys"),
    ]
    if new_image_cols is not None:
        dynamodb.append(F.struct(*new_image_cols).alias("NewImage"))
    dynamodb.append(F.lit("NEW_AND_OLD_IMAGES").alias("StreamViewType"))
    return F.to_json(F.struct(event_name.alias("eventName"), F.struct(*dynamodb).alias("dynamodb")))
