"""A warehouse layer: named tables that are derived lazily and can be written to storage."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.storage.tables import for_each_table, is_complete, write_table


class Layer(Mapping[str, DataFrame]):
    """DataFrames by table name. Each is a lazy query until written, then is read from storage."""

    def __init__(
        self,
        spark: SparkSession,
        names: Iterable[str],
        derive: Callable[[str], DataFrame],
        year_columns: Mapping[str, str] | None = None,
    ):
        """`year_columns` maps each partitioned table to its year partition column."""
        self._spark = spark
        self._locks = {name: Lock() for name in names}
        self._derive = derive
        self._year_columns = year_columns or {}
        self._tables: dict[str, DataFrame] = {}
        self._paths: dict[str, str] = {}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._tables:
                load_table = self._read if self.is_stored(name) else self._derive
                self._tables[name] = load_table(name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)

    def is_stored(self, name: str) -> bool:
        """Return whether the table is read from storage."""
        return name in self._paths

    def store(self, layer_dir: str, name: str) -> DataFrame:
        """Write a table under `layer_dir` and use the written copy for subsequent reads."""
        path = f"{layer_dir}/{name}"
        self._tables[name] = write_table(
            self._derive(name), path, self._year_columns.get(name)
        )
        self._paths[name] = path
        return self._tables[name]

    def store_all(self, layer_dir: str) -> None:
        """Write all tables under `layer_dir` concurrently."""
        for_each_table(self._spark, lambda name: self.store(layer_dir, name), self)

    def attach(self, layer_dir: str, name: str) -> None:
        """Register a table that an earlier run wrote under `layer_dir`."""
        self._tables.pop(name, None)
        self._paths[name] = f"{layer_dir}/{name}"

    def _read(self, name: str) -> DataFrame:
        path = self._paths[name]
        if not is_complete(self._spark, path):
            raise FileNotFoundError(f"{path} is missing or was not written to its end")
        df = self._spark.read.parquet(path)
        year_column = self._year_columns.get(name)
        return (
            df.withColumn(year_column, col(year_column).cast("int"))
            if year_column
            else df
        )
