"""Normalize, validate, diff and group company registry records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.columns import COMPANY_DETAIL_COLUMNS
from quarterbook.distributed.graphs import connected_components
from quarterbook.distributed.joins import lookup_join
from quarterbook.functions.text import extract_digits, empty_to_null, is_blank, strip

TAX_ID_DIGITS = 14


def normalize_key(df: DataFrame) -> DataFrame:
    """Trim the ``reg_id`` join key. It stays an unpadded string, so leading zeros are significant."""
    return df.withColumn("reg_id", strip(F.col("reg_id").cast("string")))


def conform_registry(registry: DataFrame) -> DataFrame:
    """Select the normalized join key and the four company detail columns used for enrichment."""
    return normalize_key(registry.select("reg_id", *COMPANY_DETAIL_COLUMNS))


def flag_company_details(df: DataFrame) -> DataFrame:
    """Add ``tax_id_digits`` and the flags for a missing or malformed tax id and a blank name.

    Tax ids are validated by digit count only; check digits are not verified.
    """
    flags = {
        "flag_unregistered": F.col("tax_id").isNull(),
        "flag_tax_id_invalid": ~F.length("tax_id_digits").eqNullSafe(TAX_ID_DIGITS),
        "flag_name_blank": is_blank("legal_name"),
    }
    return df.withColumn("tax_id_digits", extract_digits("tax_id")).withColumns(flags)


def flag_duplicate_keys(conformed: DataFrame) -> DataFrame:
    """Add ``flag_duplicate_key``: true for keys in multiple rows, even identical ones, and false for null keys."""
    duplicate_keys = (
        conformed.groupBy("reg_id")
        .agg((F.count("*") > 1).alias("flag_duplicate_key"))
        .where("flag_duplicate_key")
    )
    return lookup_join(conformed, duplicate_keys, "reg_id", "left").fillna(
        {"flag_duplicate_key": False}
    )


def diff_registries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between two snapshots, with their row counts in each.

    A key has changed if its set of distinct details differs; duplicate rows are not a change. Empty strings are
    treated as null, since the two are indistinguishable in a downloaded file.
    """

    def prepare_snapshot(registry, is_after):
        cleaned = registry.withColumns(
            {
                column: empty_to_null(column)
                for column in ("reg_id", *COMPANY_DETAIL_COLUMNS)
            }
        )
        return conform_registry(cleaned).withColumn("is_after", F.lit(is_after))

    version_counts = (
        prepare_snapshot(before, False)
        .union(prepare_snapshot(after, True))
        .dropna(subset="reg_id")
        .groupBy("reg_id", *COMPANY_DETAIL_COLUMNS)
        .agg(
            F.count_if(~F.col("is_after")).alias("before"),
            F.count_if("is_after").alias("after"),
        )
    )
    change_kind = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "removed")
        .otherwise("changed")
    )
    return (
        version_counts.groupBy("reg_id")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.bool_or(F.least("before", "after") == 0).alias("differs"),
        )
        .where("differs")
        .select("reg_id", change_kind.alias("change_kind"), "rows_before", "rows_after")
    )


def group_registrations(registry: DataFrame) -> DataFrame:
    """Assign each distinct key a ``group_id``: the minimum key in its connected component of shared tax ids.

    Malformed and all-zero tax ids create no edges. Keys that share a tax id are each linked to their minimum,
    which gives the same components without generating all pairs.
    """
    registrations = conform_registry(registry).dropna(subset="reg_id")
    nodes = (
        flag_company_details(registrations)
        .where(
            ~F.col("flag_tax_id_invalid")
            & (F.col("tax_id_digits") != "0" * TAX_ID_DIGITS)
        )
        .select("tax_id_digits", F.col("reg_id").alias("node"))
    )
    shared_tax_ids = (
        nodes.groupBy("tax_id_digits")
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("greatest"))
        .where(F.col("neighbour") != F.col("greatest"))
        .drop("greatest")
    )
    components = connected_components(
        lookup_join(nodes, shared_tax_ids, "tax_id_digits")
    ).toDF("reg_id", "group_id")
    keys = registrations.select("reg_id").distinct()
    return keys.join(components, "reg_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "reg_id")
    )
