"""JDBC access to a relational warehouse, for reading source tables and publishing marts."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardgrid.functions.periods import check_day
from wardgrid.operators.staging import stage
from wardgrid.sources.tables import Table

# Maps the Spark column types in use to standard SQL types.
SQL_TYPES = {
    "string": "VARCHAR(8000)",
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database whose table and column names match the table definitions, in lower case.

    `properties` are connection properties such as `user` and `password`. `connections` limits the
    parallel reads or writes per table, and `slice_rows` is the target row count per read partition.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    slice_rows: int = 1_000_000

    def read(
        self, spark: SparkSession, table: Table, districts: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table in parallel, partitioned by district and days, with filter pushdown."""
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        predicates = (
            (self._slices(spark, table, districts) or ["1 = 0"])
            if table.area
            else ["1 = 1"]
        )
        df = spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=options
        )
        return table.conform(df).coalesce(self.connections)

    def _slices(
        self, spark: SparkSession, table: Table, districts: Sequence[str] | None
    ) -> list[str]:
        """Build non-overlapping JDBC partition predicates that cover the requested rows.

        Row counts are computed in the database and used to split large districts.
        """
        district_expr = (
            f'SUBSTR("{table.area}", 1, 5)'
            if table.area == "admd_cd"
            else f'"{table.area}"'
        )
        day_col = f'"{table.day or table.area}"'
        district_filter = (
            "1 = 1"
            if districts is None
            else _build_in_predicate(district_expr, list(districts))
        )
        count_query = (
            "(SELECT area, stamp, COUNT(*) AS row_cnt"
            f" FROM (SELECT {district_expr} AS area, {day_col} AS stamp FROM {table.name} WHERE {district_filter}) dated"
            " GROUP BY area, stamp) counted"
        )
        running_total = F.sum("row_cnt").over(
            Window.partitionBy("area").orderBy("stamp")
        )
        partitions_df = (
            spark.read.jdbc(self.url, count_query, properties=dict(self.properties))
            .toDF("area", "stamp", "row_cnt")
            .withColumn(
                "slice", F.floor((running_total - F.col("row_cnt")) / self.slice_rows)
            )
            .groupBy("area", "slice")
            .agg(F.collect_list(F.struct("stamp")).stamp.alias("stamps"))
        )
        return [
            f"{_build_in_predicate(district_expr, [row.area])} AND {_build_in_predicate(day_col, row.stamps)}"
            for row in partitions_df.collect()
        ]

    def has(self, spark: SparkSession, table: Table) -> bool:
        """Return whether the table exists in the connection's schema."""
        with closing(self._connect(spark)) as connection:
            metadata = connection.getMetaData()
            table_name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            return metadata.getTables(
                None, connection.getSchema(), table_name, None
            ).next()

    def create(self, spark: SparkSession, table: Table) -> None:
        """Create a table, indexed for reads and deletes by district and day."""
        column_defs = ", ".join(
            f'"{name}" {SQL_TYPES[dtype]}' for name, dtype in table.types.items()
        )
        statements = [f"CREATE TABLE {table.name} ({column_defs})"]
        if index_cols := ", ".join(
            f'"{name}"' for name in (table.area, table.day) if name
        ):
            statements.append(
                f"CREATE INDEX {table.name}_area ON {table.name} ({index_cols})"
            )
        self.execute(spark, statements)

    def publish(
        self,
        table: Table,
        df: DataFrame,
        run_day: str,
        last_expired_day: str,
        whole_day: bool = False,
    ) -> None:
        """Atomically replace the run day's mart rows and delete expired rows.

        Executors load a per-call staging table in parallel, then a single transaction swaps its
        rows in. A mart partitioned by district changes only for the districts in `df`, except that
        `whole_day` deletes all existing rows for the run day. Rows get a unique ID before loading,
        so duplicates written by task retries can be removed without dropping genuine duplicates.
        """
        spark = df.sparkSession
        staging_table = f"incoming_{uuid.uuid4().hex}"
        day_col = f'"{table.day}"'
        delete_predicate = f"({day_col} = '{check_day(run_day)}' OR {day_col} <= '{check_day(last_expired_day)}')"
        df = stage(
            table.conform(df).withColumn("row_id", F.monotonically_increasing_id())
        )
        if "gu_cd" in table.partition_by:
            districts = [row.gu_cd for row in df.select("gu_cd").distinct().collect()]
            delete_predicate += " AND " + _build_in_predicate('"gu_cd"', districts)
        if whole_day:
            delete_predicate += f" OR {day_col} = '{run_day}'"
        column_list = ", ".join(f'"{name}"' for name in table.columns)
        cast_exprs = ", ".join(
            f'CAST("{name}" AS {SQL_TYPES[dtype]}) AS "{name}"'
            for name, dtype in table.types.items()
        )
        swap_statements = [
            f"DELETE FROM {table.name} WHERE {delete_predicate}",
            f"INSERT INTO {table.name} ({column_list})"
            f' SELECT {column_list} FROM (SELECT DISTINCT "row_id", {cast_exprs} FROM {staging_table}) numbered',
        ]
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        df.filter("false").write.jdbc(self.url, staging_table, "error", options)
        try:
            df.write.jdbc(self.url, staging_table, "append", options)
            self.execute(spark, swap_statements)
        finally:
            self.execute(spark, [f"DROP TABLE {staging_table}"])

    def execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Run statements in a single transaction, which Spark's JDBC writer does not support."""
        connection = self._connect(spark)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self, spark: SparkSession) -> JavaObject:
        properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)


def _build_in_predicate(column: str, values: list[str | None]) -> str:
    literals = ", ".join(
        "'" + v.replace("'", "''") + "'" for v in values if v is not None
    )
    conditions = [f"{column} IN ({literals})"] if literals else []
    if None in values:
        conditions.append(f"{column} IS NULL")
    return f"({' OR '.join(conditions) or '1 = 0'})"
