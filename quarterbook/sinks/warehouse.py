"""The three typed warehouse tables, registered in the catalog so they can be queried by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.sinks.output import OutputFolder
from quarterbook.sources.stage_files import load_by_position

DATABASE = "quarterbook"

TABLES = {
    "expenses": """
        reg_id string, tax_id string, legal_name string, modality string, state_code string,
        period_label string, amount_raw string, amount decimal(18,2), flag_amount_invalid boolean,
        flag_amount_nonpositive boolean, flag_unregistered boolean, flag_duplicate_key boolean,
        flag_tax_id_invalid boolean, flag_name_blank boolean, fiscal_year int""",
    "registrations": """
        reg_id string, tax_id string, legal_name string, trade_name string, modality string,
        state_code string""",
    "aggregates": """
        legal_name string, state_code string, total decimal(18,2), mean decimal(18,2), stddev decimal(18,2)""",
}

# Period labels come from file names and can be arbitrary text, so only the year is safe in a partition path.
PARTITION_COLUMNS = {"expenses": ("fiscal_year",)}

# Separator and column order of each table's stage files.
STAGE_LAYOUTS = {
    "expenses": (
        ",",
        """reg_id amount_raw fiscal_year period_label ledger_flag_nonpositive tax_id legal_name modality
        state_code flag_unregistered flag_duplicate_key amount flag_amount_invalid flag_amount_nonpositive
        tax_id_digits flag_tax_id_invalid flag_name_blank""".split(),
    ),
    "registrations": (
        ";",
        """reg_id tax_id legal_name trade_name modality street street_no complement district city
        state_code""".split(),
    ),
    "aggregates": (",", "legal_name state_code total mean stddev".split()),
}


class Warehouse:
    """A database in the session catalog, created if missing, with external tables in a job's output folder.

    Other sessions can query the tables by name only with a shared metastore, but can always read the Parquet files.
    """

    def __init__(self, output: OutputFolder, database: str = DATABASE):
        self.output = output
        self.spark = output.spark
        self.database = database
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
            {"name": database, "path": output.path("warehouse")},
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Drop and recreate the table from ``df``, and return the stored data.

        Columns not in the table schema are dropped, and values that overflow their column type become null.
        """
        qualified_name = f"{self.database}.{table}"
        schema = StructType.fromDDL(TABLES[table])
        typed_df = df.select(
            *(F.col(field.name).try_cast(field.dataType) for field in schema)
        )
        partition_columns = PARTITION_COLUMNS.get(table, ())
        self.spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": qualified_name}
        )
        stored_df = self.output.write_table(
            f"warehouse/{table}",
            typed_df,
            partition_columns,
            counts={f"{table}_rows": F.count("*")},
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({TABLES[table]}) USING parquet {partition_clause} LOCATION :path",
            {"name": qualified_name, "path": self.output.path(f"warehouse/{table}")},
        )
        if partition_columns:
            self.spark.catalog.recoverPartitions(qualified_name)
        return stored_df

    def stage(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as gzipped stage files in the layout that ``load`` expects, and return their path."""
        separator, layout = STAGE_LAYOUTS[table]
        return self.output.write_stage(f"stage/{table}", df.select(*layout), separator)

    def load(self, table: str, stage_path: str) -> DataFrame:
        """Drop and recreate the table from stage files, mapping columns by position, and return the stored data."""
        separator, layout = STAGE_LAYOUTS[table]
        schema = StructType.fromDDL(TABLES[table])
        return self.replace(
            table, load_by_position(self.spark, stage_path, layout, schema, separator)
        )
