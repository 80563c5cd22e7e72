"""Read and write the star schema in a SQL database over JDBC.

Connection settings come from the session config: `spark.tillstar.jdbc.url`, plus any other Spark JDBC
option under the same prefix, such as `spark.tillstar.jdbc.user` and `spark.tillstar.jdbc.password`.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from functools import partial
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.joins import anti_join_null_safe
from tillstar.schemas import MONEY_SUM, STAR_SCHEMA_TABLES, TableSpec
from tillstar.session import is_local_mode
from tillstar.sources.folders import Folder
from tillstar.sources.snapshot import Snapshot
from tillstar.steps import run_concurrently

SETTINGS_PREFIX = "spark.tillstar.jdbc."

# `numpartitions` is the number of connections opened per read or write.
DEFAULT_OPTIONS = {
    "numpartitions": "8",
    "batchsize": "5000",
    "fetchsize": "5000",
    "preferTimestampNTZ": "true",
}

# Tune Derby for bulk loads. Its defaults target a few small transactions.
EMBEDDED_PROPERTIES = {
    "derby.storage.pageCacheSize": "20000",
    "derby.storage.logBufferSize": str(2**20),
    "derby.storage.logSwitchInterval": str(64 * 2**20),
    "derby.storage.checkpointInterval": str(128 * 2**20),
}


class Database:
    """JDBC client for a database that follows standard SQL, such as PostgreSQL."""

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.options = {**DEFAULT_OPTIONS, **(options or {})}
        self._dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(url)

    def quote(self, identifier: str) -> str:
        return self._dialect.quoteIdentifier(identifier)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", properties=self.options
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a full table in parallel, partitioned by numeric key range or by a string key's last digit."""
        table = self.quote(spec.name)
        key = self.quote(spec.key_column)
        read_jdbc = partial(
            self.spark.read.jdbc, self.url, table, properties=self.options
        )
        if spec.columns[spec.key_column] == "string":
            digit_predicates = [f"{key} LIKE '%{digit}'" for digit in range(10)]
            df = read_jdbc(
                predicates=[*digit_predicates, f"NOT ({' OR '.join(digit_predicates)})"]
            )
        else:
            min_key, max_key = self.query(
                f"SELECT min({key}) AS low, max({key}) AS high FROM {table}"
            ).first()
            df = read_jdbc(
                spec.key_column,
                min_key or 0,
                max_key or 0,
                int(self.options["numpartitions"]),
            )
        cast_exprs = [
            f"CAST(`{column}` AS {sql_type}) AS `{column}`"
            for column, sql_type in spec.columns.items()
        ]
        return df.selectExpr(*cast_exprs)

    def snapshot(self) -> Snapshot:
        """Return the star schema tables as a `Snapshot` that any report can use as its source."""
        return Snapshot(
            self.spark, **{spec.name: self.read(spec) for spec in STAR_SCHEMA_TABLES}
        )

    def create(self, spec: TableSpec, parents: Sequence[TableSpec] = ()) -> bool:
        """Create a table with length limits, a primary key and a foreign key per parent. Return False if it exists."""
        clauses = [
            f"{self.quote(column)} {sql_type}"
            for column, sql_type in self._column_types(spec, parents).items()
        ]
        clauses.append(f"PRIMARY KEY ({self._key_list(spec)})")
        for parent in parents:
            key = self._key_list(parent)
            clauses.append(
                f"FOREIGN KEY ({key}) REFERENCES {self.quote(parent.name)} ({key})"
            )
        with closing(self._connect()) as connection:
            with closing(
                connection.getMetaData().getTables(
                    None, connection.getSchema(), spec.name, None
                )
            ) as tables:
                if tables.next():
                    return False
            with closing(connection.createStatement()) as statement:
                statement.execute(
                    f"CREATE TABLE {self.quote(spec.name)} ({', '.join(clauses)})"
                )
        return True

    def insert_absent(
        self, spec: TableSpec, df: DataFrame, parents: Sequence[TableSpec] = ()
    ) -> None:
        """Create the table if needed and insert the rows whose key is not already present.

        Each task runs in one transaction. If a retried task has already committed its rows, the write fails
        with a primary key violation. Calling this method again inserts only the remaining rows.
        """
        created = self.create(spec, parents)
        self._insert(
            spec,
            df if created else anti_join_null_safe(df, self.read(spec), spec.key),
            parents,
        )

    def _insert(
        self, spec: TableSpec, df: DataFrame, parents: Sequence[TableSpec]
    ) -> None:
        """Insert one sorted key range per connection to avoid index page contention."""
        sorted_df = df.repartitionByRange(
            int(self.options["numpartitions"]), *spec.key
        ).sortWithinPartitions(*spec.key)
        sorted_df.write.jdbc(self.url, self.quote(spec.name), "append", self.options)

    def _column_types(
        self, spec: TableSpec, parents: Sequence[TableSpec]
    ) -> dict[str, str]:
        types = {
            column: sql_type.upper().removesuffix("_NTZ")
            for column, sql_type in spec.columns.items()
        }
        return {
            **types,
            **{column: f"VARCHAR({limit})" for column, limit in spec.limits.items()},
        }

    def _key_list(self, spec: TableSpec) -> str:
        return self.quote(spec.key_column)

    def _connect(self):
        jvm = self.spark._jvm
        options_class = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        jdbc_options = options_class(
            self.url, "unused", jvm.PythonUtils.toScalaMap(self.options)
        )
        return self._dialect.createConnectionFactory(jdbc_options).apply(-1)


class Derby(Database):
    """JDBC client for Apache Derby, which ships with Spark. Handles four dialect differences.

    - String comparisons ignore trailing spaces, so string keys are stored together with their length.
    - String lengths are measured in UTF-16 code units, and one character can take two.
    - Decimal precision is limited to 31 digits.
    - The JDBC type Spark uses for null strings is rejected, so null string columns are omitted from the insert.
    """

    def _insert(
        self, spec: TableSpec, df: DataFrame, parents: Sequence[TableSpec]
    ) -> None:
        length_columns = self._key_lengths(spec, *parents)
        df = df.selectExpr(
            "*", *[f"length({key}) AS {alias}" for key, alias in length_columns.items()]
        )
        null_cols_expr = (
            "concat_ws(' ', "
            + ", ".join(f"nvl2({col}, NULL, '{col}')" for col in spec.limits)
            + ")"
        )
        insert = super()._insert
        steps = {
            null_cols: partial(
                insert,
                spec,
                df.filter(f"{null_cols_expr} = '{null_cols}'").drop(*null_cols.split()),
                parents,
            )
            for null_cols in df.selectExpr(f"collect_set({null_cols_expr})").first()[0]
        }
        run_concurrently(self.spark, steps)

    def _column_types(
        self, spec: TableSpec, parents: Sequence[TableSpec]
    ) -> dict[str, str]:
        varchar_types = {
            column: f"VARCHAR({2 * limit})" for column, limit in spec.limits.items()
        }
        length_types = dict.fromkeys(self._key_lengths(spec, *parents).values(), "INT")
        decimal_types = {
            column: "DECIMAL(31,2)"
            for column, sql_type in spec.columns.items()
            if sql_type == MONEY_SUM
        }
        return {
            **super()._column_types(spec, parents),
            **varchar_types,
            **length_types,
            **decimal_types,
        }

    def _key_list(self, spec: TableSpec) -> str:
        return ", ".join(
            map(self.quote, [spec.key_column, *self._key_lengths(spec).values()])
        )

    @staticmethod
    def _key_lengths(*specs: TableSpec) -> dict[str, str]:
        return {
            spec.key_column: f"{spec.key_column}_length"
            for spec in specs
            if spec.key_column in spec.limits
        }


def is_configured(spark: SparkSession) -> bool:
    return bool(spark.conf.get(f"{SETTINGS_PREFIX}url", None))


@contextmanager
def open_database(
    spark: SparkSession, embedded_folder: str | None = None
) -> Iterator[Database]:
    """Open the configured database. In local mode, fall back to embedded Derby in `embedded_folder` if none is set."""
    conf = spark.conf.getAll
    options = {
        key.removeprefix(SETTINGS_PREFIX): conf[key]
        for key in conf
        if key.startswith(SETTINGS_PREFIX)
    }
    if url := options.pop("url", None):
        yield (Derby if url.startswith("jdbc:derby:") else Database)(
            spark, url, options
        )
        return
    location = urlsplit(Folder(spark, embedded_folder).uri) if embedded_folder else None
    if not (location and location.scheme == "file" and is_local_mode(spark)):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    Folder(spark, embedded_folder).make()
    path = unquote(location.path)
    system = spark._jvm.System
    for name, value in {
        **EMBEDDED_PROPERTIES,
        "derby.stream.error.file": f"{path}/derby.log",
    }.items():
        system.setProperty(name, system.getProperty(name, value))
    try:
        yield Derby(spark, f"jdbc:derby:{path}/database;create=true", options)
    finally:
        # Derby signals a successful shutdown by raising an exception.
        with suppress(Py4JJavaError):
            Derby(
                spark, f"jdbc:derby:{path}/database;shutdown=true", options
            )._connect()
