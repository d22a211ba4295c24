"""A persisted registry, kept up to date by upserting each new download."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.operators.registry import conform_registry
from quarterbook.sinks.commits import CommitFolder

_REGISTRATIONS_SCHEMA = """
    reg_id string, tax_id string, legal_name string, modality string, state_code string, updated_on date"""
_FILES_SCHEMA = "file_id bigint, downloaded_on date"

# Commit number of the initial load. A download's keyless rows and files are committed under its date ordinal.
_SEED = 0


class StoredRegistry:
    """A versioned registry. Each merge writes a full new snapshot, since a download covers nearly every key.

    Readers use the latest complete version, which an interrupted merge leaves intact. A run that merges many
    dates retains only its last two versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = CommitFolder(spark, f"{path}/versions", _REGISTRATIONS_SCHEMA)
        self._keyless = CommitFolder(spark, f"{path}/keyless", _REGISTRATIONS_SCHEMA)
        self._files = CommitFolder(spark, f"{path}/files", _FILES_SCHEMA)

    def read(self) -> DataFrame:
        """Read the latest snapshot. ``updated_on`` is the date of the latest download containing the key, if any."""
        return self._versions.read(self._versions.numbers()[-1:])

    def keyless(self) -> DataFrame:
        """Return the rows quarantined for having a null key, with their download date."""
        return self._keyless.read()

    def days_to_merge(self, files: DataFrame) -> list[date]:
        """Return the download dates that have files not yet passed to ``record_files``, in ascending order."""
        new_files = files.join(
            self._files.read(), ["file_id", "downloaded_on"], "left_anti"
        )
        return sorted(
            download_date
            for (download_date,) in new_files.select("downloaded_on")
            .distinct()
            .collect()
        )

    def seed(self, registry: DataFrame) -> None:
        """Write the initial snapshot if no version exists yet."""
        if not self._versions.numbers():
            keyed_rows, keyless_rows = _split_by_key_presence(registry, None)
            self._keyless.write(_SEED, keyless_rows)
            self._versions.write(_SEED, keyed_rows)

    def merge(self, download: DataFrame, download_date: date) -> None:
        """Upsert a download, replacing all stored rows for each key it contains. Other keys are unchanged.

        Keys already updated by a later download are skipped, so replaying any date is idempotent.
        """
        existing = self.read()
        is_newer = F.coalesce(F.col("updated_on") > F.lit(download_date), F.lit(False))
        newer_rows = existing.where(is_newer)
        replaceable_rows = existing.where(~is_newer)
        keyed_rows, keyless_rows = _split_by_key_presence(download, download_date)
        upserts = lookup_join(keyed_rows, newer_rows, "reg_id", "left_anti")
        unchanged_rows = lookup_join(
            replaceable_rows, keyed_rows, "reg_id", "left_anti"
        )
        version = self._versions.next_number()
        self._versions.write(
            version, newer_rows.unionByName(unchanged_rows).unionByName(upserts)
        )
        self._versions.discard_before(version - 1)
        self._keyless.write(download_date.toordinal(), keyless_rows)

    def record_files(self, files: DataFrame, download_date: date) -> None:
        """Mark all the files of one download date as merged."""
        self._files.write(download_date.toordinal(), files)


def _split_by_key_presence(
    registrations: DataFrame, updated_on: date | None
) -> tuple[DataFrame, DataFrame]:
    """Conform the registrations and split them into rows with and without a ``reg_id``."""
    conformed = conform_registry(registrations).withColumn(
        "updated_on", F.lit(updated_on).cast("date")
    )
    return conformed.where(F.col("reg_id").isNotNull()), conformed.where(
        F.col("reg_id").isNull()
    )
