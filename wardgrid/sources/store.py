"""Storage for the jobs' tables, as partitioned managed tables in one Spark catalog database.

The catalog manages the files. The store modifies tables only by overwriting or dropping partitions,
both of which are idempotent, and it refuses to modify a table that it did not create.
It can also define views, which let readers switch to new versions of several tables atomically.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.operators.staging import observe
from wardgrid.session import new_scratch_path, task_count
from wardgrid.sources.tables import Table

# The values of a table's partition columns, as represented in the catalog.
Partition = tuple[str, ...]
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Sentinel for an empty district code, which Spark would otherwise convert to null.
EMPTY_PARTITION = "__EMPTY__"

OWNER_COMMENT = "Maintained by wardgrid"
VIEW_COMMENT = "Defined by wardgrid"
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "nullValue": r"\N",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
# Parquet statistics can skip only whole row groups and pages, so keep both small in sorted files.
CLUSTER_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.page.row.count.limit": 1_000}
# Finished steps are stored as empty partitions, so recording one is a single catalog operation.
PROGRESS = Table(
    "progress", "note string, task string, step string", partition_by=("task", "step")
)


@dataclass(frozen=True)
class Store:
    """A database in the Spark session's catalog."""

    spark: SparkSession
    database: str

    @classmethod
    def open(
        cls, spark: SparkSession, store: "StoreLike", location: str | None = None
    ) -> "Store":
        """Open the named store, creating its database if it does not exist.

        If `store` is None, create a scratch store in the session's shared directory.
        """
        if isinstance(store, Store):
            return store
        if store is None:
            store = f"wardgrid_scratch_{uuid.uuid4().hex}"
            location = new_scratch_path(spark)
        location_clause = f" LOCATION {_sql_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{check_store_name(store)}`{location_clause}"
        )
        return cls(spark, store)

    @property
    def location(self) -> str:
        return self.spark.catalog.getDatabase(self.database).locationUri

    def name(self, table: Table) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"`{self.database}`.`{table.name}`"

    def has(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def is_view(self, table: Table) -> bool:
        """Return whether the table's name refers to a view defined by this library."""
        return self.has(table) and self._comment(table) == VIEW_COMMENT

    def read(self, table: Table) -> DataFrame:
        """Refresh and read the table, or return an empty DataFrame if it does not exist."""
        if not self.has(table):
            return table.empty(self.spark)
        self.spark.catalog.refreshTable(self.name(table))
        df = table.conform(self.spark.table(self.name(table)))
        return _replace_area_partition_value(table, df, EMPTY_PARTITION, "")

    def partitions(self, table: Table, **values: str) -> set[Partition]:
        """List the partitions that match the given column values, without reading any files."""
        if not self.has(table):
            return set()
        spec = _partition_spec(values) if values else ""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name(table)} {spec}"
        ).collect()
        return {
            tuple(
                unquote(segment.partition("=")[2])
                for segment in row.partition.split("/")
            )
            for row in partition_rows
        }

    def replace(
        self, table: Table, rows: DataFrame, arranged: bool = False
    ) -> set[Partition]:
        """Overwrite only the partitions present in `rows`, and return those partitions.

        New files become visible only after all tasks have succeeded. Set `arranged` if the rows are
        already repartitioned. Otherwise they are rebalanced, which writes one file per small
        partition and splits large ones. A bucketed table gets one file per partition and bucket.
        """
        partition_key = F.array_join(F.array(*table.partition_by), "\0", NULL_PARTITION)
        _, metrics = observe(
            self._prepared(table, rows, arranged),
            lambda observed_df: self._insert(table, observed_df),
            label=f"written to {table.name}",
            written=F.collect_set(partition_key),
        )
        return {tuple(key.split("\0")) for key in metrics["written"]}

    def write(self, table: Table, rows: DataFrame) -> None:
        """Like `replace`, but without the per-row cost of tracking the written partitions."""
        observe(
            self._prepared(table, rows, arranged=False),
            lambda observed_df: self._insert(table, observed_df),
            label=f"written to {table.name}",
        )

    def replace_all(
        self, table: Table, rows: DataFrame, arranged: bool = False
    ) -> set[Partition]:
        """Overwrite the entire table with `rows`, and return the written partitions."""
        written = self.replace(table, rows, arranged)
        self.drop(table, self.partitions(table) - written)
        return written

    def drop(self, table: Table, partitions: Collection[Partition]) -> None:
        """Drop the given partitions and their data."""
        if partitions:
            self.create(table)
            specs = (
                _partition_spec(dict(zip(table.partition_by, values)))
                for values in sorted(partitions)
            )
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} DROP IF EXISTS {', '.join(specs)}"
            )

    def finished(self, task: str) -> set[str]:
        """Return the steps of a task that are marked as finished."""
        return {step for _, step in self.partitions(PROGRESS, task=task)}

    def finish(self, task: str, step: str) -> None:
        """Mark a step as finished so that it is skipped on restart."""
        self.create(PROGRESS)
        spec = _partition_spec({"task": task, "step": step})
        self.spark.sql(f"ALTER TABLE {self.name(PROGRESS)} ADD IF NOT EXISTS {spec}")

    def forget(self, task: str, steps: Collection[str]) -> None:
        """Delete the completion markers of the given steps."""
        self.drop(PROGRESS, {(task, step) for step in steps})

    def create(self, table: Table) -> None:
        """Create the table, or verify that the existing table is owned by this library.

        A bucketed table's bucket count is fixed at the task count of the session that creates it.
        """
        name = self.name(table)
        if not self.has(table):
            options = {
                "partitionOverwriteMode": "dynamic",
                **FORMAT_OPTIONS[table.format],
            }
            options |= CLUSTER_OPTIONS if table.cluster_by else {}
            options_sql = ", ".join(
                f"{_sql_literal(key)} {_sql_literal(value)}"
                for key, value in options.items()
            )
            key = table.bucket_by
            num_buckets = task_count(self.spark)
            bucket_sql = (
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
                if key
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING {table.format}"
                f" OPTIONS ({options_sql}) PARTITIONED BY ({', '.join(table.partition_by)}) {bucket_sql}"
                f" COMMENT {_sql_literal(OWNER_COMMENT)}"
            )
        if self._comment(table) != OWNER_COMMENT:
            raise PermissionError(
                f"{name} is not a table of this library and is left as it is"
            )

    def define(self, view: Table, query: str) -> None:
        """Create a view, or replace its query in a single catalog operation."""
        create_sql = (
            f"CREATE VIEW {self.name(view)} COMMENT {_sql_literal(VIEW_COMMENT)}"
        )
        statement = (
            f"ALTER VIEW {self.name(view)}" if self.is_view(view) else create_sql
        )
        self.spark.sql(f"{statement} AS {query}")

    def set_aside(self, table: Table, new_name: str) -> None:
        """Rename the table, if it exists, so that its name can be reused. Its data is preserved."""
        if self.has(table):
            self.create(table)
            qualified_name = f"`{self.database}`.`{new_name}`"
            self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {qualified_name}")

    def _comment(self, table: Table) -> str | None:
        return self.spark.catalog.getTable(self.name(table)).description

    def _prepared(self, table: Table, rows: DataFrame, arranged: bool) -> DataFrame:
        self.create(table)
        data_cols = [name for name in table.columns if name not in table.partition_by]
        rows = _replace_area_partition_value(
            table, table.conform(rows), "", EMPTY_PARTITION
        )
        rows = rows.select(*data_cols, *table.partition_by)
        return rows if arranged else self._arranged(table, rows)

    def _insert(self, table: Table, rows: DataFrame) -> None:
        if table.cluster_by:
            rows = rows.sortWithinPartitions(*table.partition_by, *table.cluster_by)
        rows.write.insertInto(self.name(table), overwrite=True)

    def _arranged(self, table: Table, rows: DataFrame) -> DataFrame:
        if table.bucket_by is None:
            return rows.hint("rebalance", *table.partition_by, *table.cluster_by)
        metadata = self.spark.sql(f"DESCRIBE EXTENDED {self.name(table)}").collect()
        num_buckets = next(
            int(row.data_type) for row in metadata if row.col_name == "Num Buckets"
        )
        return rows.repartition(num_buckets, table.bucket_by)


# The type of every job's `store` argument: a Store, a database name, or None for a scratch store.
StoreLike = Store | str | None


def check_store_name(name: str) -> str:
    """Validate and return a store name. Raises ValueError if it is not a valid database name."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a database name of letters, digits and underscores"
        )
    return name


def build_partition_predicate(
    columns: Sequence[str], partitions: Collection[Partition]
) -> str:
    """Build a SQL predicate that tests whether the string `columns` match any of `partitions`."""
    in_list = ", ".join(
        _sql_literal("/".join(partition)) for partition in sorted(partitions)
    )
    key_expr = (
        f"array_join(array({', '.join(columns)}), '/', {_sql_literal(NULL_PARTITION)})"
    )
    return f"{key_expr} IN ({in_list})" if partitions else "false"


def _replace_area_partition_value(
    table: Table, rows: DataFrame, old: str, new: str
) -> DataFrame:
    return (
        rows.replace(old, new, [table.area])
        if table.area in table.partition_by
        else rows
    )


def _sql_literal(value: str) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _partition_spec(values: dict[str, str]) -> str:
    pairs = ", ".join(
        f"{name} = {_sql_literal(value)}" for name, value in values.items()
    )
    return f"PARTITION ({pairs})"
