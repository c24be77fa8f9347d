"""Clustering of dead letters by fault signature, so that each player bug is reported once.

Payloads from the same bug differ in IDs and timestamps but fail in the same way. Each rejected
record is reduced to a signature (the `form` column), and records that share one make up a family.
The signature of free text is its template, and templates that differ by one word are merged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import ALLOWED_VALUES, ARRIVAL_ORDER, EVENT_FIELDS
from playhead.functions.json_values import (
    tagged_to_int,
    is_container,
    json_type,
    parse_tagged_fields,
    untag_scalar,
)
from playhead.functions.times import parse_iso_timestamp
from playhead.operators.graphs import connected_components
from playhead.operators.joins import with_group_totals
from playhead.operators.validation import classify_records
from playhead.runtime import spill
from playhead.sources.tables import read_table

_DEVICE_PATTERN = rf"""device\W+({"|".join(ALLOWED_VALUES["device"])})\W"""

# Patterns that classify payloads that are not JSON objects. The first match takes precedence.
_SYNTAX_FAULT_PATTERNS = {
    "blank payload": r"\A\s*\z",
    "object in single quotes": r"\A\s*\{\s*'",
    "object with broken syntax": r"(?s)\A\s*\{.*\}\s*\z",
    "object cut off": r"\A\s*\{",
    "array instead of object": r'\A\s*\[\s*([\[\]{"]|[-\d.]+\s*[,\]])',
    "single value instead of object": r'\A\s*(null|true|false|[-\d.]+|".*")\s*\z',
    "markup": r"(?i)\A\s*<(html|!doctype|\?xml)",
    "binary data": r"[\x00-\x08\x{FFFD}]",
}

# Tokens that vary between messages with the same template: values after "=", tokens containing a
# digit, hexadecimal IDs that happen to have no digits, and device and region names.
_VARIABLE_TOKEN_PATTERN = "|".join(
    [
        r"(?<==)\S+",
        r"(?<![\w#./:+-])(?=[\w#./:+-]*\d)[\w#./:+-]++",
        r"#\p{XDigit}+\b|\b\p{XDigit}{8,}+\b",
        rf"\b(?:{'|'.join([*ALLOWED_VALUES['device'], *ALLOWED_VALUES['region']])})\b",
    ]
)
_TEXT_TEMPLATE_PREFIX = "text: "

# In templates with fewer distinct words than this, a one-word difference means a different fault.
MIN_WORDS_FOR_INSERTION = 4
MIN_WORDS_FOR_SUBSTITUTION = 10


def dead_letter_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reject reason and fault family, with its record count and first example.

    `main_device` is the most frequent device in the family's payloads, including non-JSON ones.
    """
    return build_fault_families(read_table(spark, data_dir, "playback_records"))


def gateway_fault_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a faulty gateway's rejected records, which are mostly error messages, by template."""
    return build_fault_families(read_table(spark, data_dir, "gateway_records"))


def build_fault_families(records: DataFrame) -> DataFrame:
    """Build the `dead_letter_families` report for any raw log."""
    field_faults = (
        F.concat(F.lit(f"{name} "), _classify_field_fault(name))
        for name in EVENT_FIELDS
    )
    signature = F.when(F.isnull("sent"), _classify_syntax_fault()).otherwise(
        F.concat_ws("; ", *field_faults)
    )
    device = F.nullif(F.regexp_extract("record_value", _DEVICE_PATTERN, 1), F.lit(""))
    rejects = (
        classify_records(records)
        .filter("reason IS NOT NULL")
        .withColumn("sent", F.expr(parse_tagged_fields("record_value", EVENT_FIELDS)))
        .select(
            "reason",
            signature.alias("form"),
            device.alias("device"),
            F.lit(1).alias("records"),
            F.struct(*ARRIVAL_ORDER, "record_value").alias("first"),
            F.col("record_ts").alias("last"),
        )
    )
    agg_funcs = {"records": F.sum, "first": F.min, "last": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    signatures = spill(rejects.groupBy("reason", "form", "device").agg(*agg_exprs))
    device_sort_key = F.struct(F.isnull("device"), -F.col("records"), "device")
    return (
        signatures.join(_cluster_templates(signatures), "form", "left")
        .groupBy("reason", F.coalesce("family", "form").alias("family"), "device")
        .agg(*agg_exprs)
        .groupBy("reason", "family")
        .agg(*agg_exprs, F.min_by("device", device_sort_key).alias("main_device"))
        .selectExpr(
            "reason",
            "family",
            "records",
            "main_device",
            "first.record_ts AS first_seen",
            "last AS last_seen",
            "first.seq AS example_seq",
            "first.record_value AS example",
        )
    )


def _cluster_templates(signatures: DataFrame) -> DataFrame:
    """Map each template to its `family`: the most frequent template connected by one-word edits.

    A template's blocking keys are the hashes of its word set and of each leave-one-out subset.
    Templates that differ by one word share a key, which avoids pairwise comparison.
    """
    words = F.array_distinct(
        F.split(F.substr("form", F.lit(len(_TEXT_TEMPLATE_PREFIX) + 1)), " ")
    )
    templates = spill(
        signatures.filter(F.col("form").startswith(_TEXT_TEMPLATE_PREFIX))
        .groupBy("form")
        .agg(F.sum("records").alias("records"))
        .withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn(
            "node", F.expr("aggregate(hashes, 0L, (total, each) -> total ^ each)")
        )
    )
    blocking_keys = templates.selectExpr(
        "node", "size(hashes) AS words", "explode(array_append(hashes, 0L)) AS omitted"
    ).withColumn("key", F.expr("node ^ omitted"))
    allows_insertion = (F.col("omitted") == 0) & (
        F.col("words") >= MIN_WORDS_FOR_INSERTION
    )
    should_merge = F.bool_or(
        allows_insertion | (F.col("words") >= MIN_WORDS_FOR_SUBSTITUTION)
    )
    candidates = with_group_totals(
        blocking_keys, ["key"], "node", least=F.min("node"), joins=should_merge
    )
    components = connected_components(
        candidates.filter("joins").selectExpr("node AS a", "least AS b")
    )
    clustered = templates.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    most_frequent = F.max_by("form", F.struct("records", "form"))
    return with_group_totals(clustered, ["root"], "form", family=most_frequent).select(
        "form", "family"
    )


def _classify_syntax_fault() -> Column:
    """Return the fault signature of a payload that is not a JSON object.

    Free text is reduced to a template by masking its variable tokens.
    """
    payload = F.col("record_value")
    fault = F.when(payload.isNull(), "no payload")
    for description, pattern in _SYNTAX_FAULT_PATTERNS.items():
        fault = fault.when(payload.rlike(pattern), description)
    words = F.regexp_extract_all(
        F.regexp_replace(payload, _VARIABLE_TOKEN_PATTERN, "#"), F.lit(r"\p{L}+|#"), 0
    )
    return fault.otherwise(
        F.concat(F.lit(_TEXT_TEMPLATE_PREFIX), F.array_join(words, " "))
    )


def _classify_field_fault(name: str) -> Column:
    """Return the fault description for a field of a well-formed payload, or null if it is valid."""
    field_path = f"sent.{name}"
    text = F.expr(untag_scalar(field_path))
    actual_type = F.expr(json_type(field_path))
    fault = F.when(
        F.isnull(field_path), None if name == "bitrate_kbps" else "is missing"
    )
    fault = fault.when(
        F.expr(is_container(field_path)), F.format_string("is an %s", actual_type)
    )
    if EVENT_FIELDS[name] == "int":
        int_value = F.expr(tagged_to_int(field_path))
        if name == "position_seconds":
            fault = fault.when(text == "", "is empty").when(
                int_value < 0, "is negative"
            )
        cast_failed = (text != "") & int_value.isNull()
        return fault.when(
            cast_failed, F.format_string("is an unusable %s", actual_type)
        )
    if name == "timestamp":
        masked_text = F.regexp_replace(
            F.regexp_replace(text, r"\d", "9"), r"\p{L}{2,}", "word"
        )
        return fault.when(
            parse_iso_timestamp(text).isNull(),
            F.format_string('looks like "%s"', masked_text),
        )
    if allowed := ALLOWED_VALUES.get(name):
        return (
            fault.when(text.isin(*allowed), None)
            .when(F.trim(text) == "", "is empty")
            .when(F.trim(text).isin(*allowed), "is padded")
            .when(F.upper(F.trim(text)).isin(*allowed), "has the wrong case")
            .otherwise("is unknown")
        )
    return fault
