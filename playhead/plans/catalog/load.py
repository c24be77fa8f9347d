"""Jobs that build catalog tables from the change log."""

import logging

from pyspark.sql import DataFrame, SparkSession

from playhead.operators.catalog import (
    catalog_changes,
    decode_catalog,
    item_versions,
    latest_items,
    unreadable_items,
)
from playhead.runtime import cached, resolve_output_dir
from playhead.sinks.tables import publish
from playhead.sources.tables import read_table

log = logging.getLogger(__name__)


def catalog_current(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the `catalog` table, with the current item for each content ID.

    Unreadable records go to `catalog_quarantine` and never update or delete an item.
    """
    target = resolve_output_dir(spark, target)
    with cached(
        decode_catalog(read_table(spark, data_dir, "catalog_records"))
    ) as decoded:
        publish(unreadable_items(decoded), target, "catalog_quarantine")
        return publish(latest_items(catalog_changes(decoded)), target, "catalog")


def catalog_strict_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite `catalog` only if every record is readable, and return any unreadable records.

    If the load is rejected, any existing catalog is left unchanged.
    """
    target = resolve_output_dir(spark, target)
    decoded = decode_catalog(read_table(spark, data_dir, "catalog_records"))
    unreadable = publish(unreadable_items(decoded), target, "catalog_blockers")
    if unreadable_count := unreadable.count():
        log.warning(
            "catalog refused: see %d records in %s/catalog_blockers",
            unreadable_count,
            target,
        )
    else:
        publish(latest_items(catalog_changes(decoded)), target, "catalog")
    return unreadable


def catalog_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return `catalog_versions`, with every item version and its validity period."""
    changes = catalog_changes(
        decode_catalog(read_table(spark, data_dir, "catalog_records"))
    )
    return publish(item_versions(changes), target, "catalog_versions")
