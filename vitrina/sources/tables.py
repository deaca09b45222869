"""Loading the shop tables with fixed types.

Each table is read from ``{root}/{name}.parquet`` with its raw schema, never
inferred, and converted to its typed form:

* ``price`` becomes an exact ``decimal(18,2)`` in products, and in the change feed
  once it is written (loaded requests keep the price as sent, to be checked);
* ``order_date`` and ``delivery_date`` become dates when their first ten
  characters are a real ``yyyy-MM-dd`` date, else NULL;
* ``product_logs.action_time`` becomes a timestamp without zone when the text
  reads ``yyyy-MM-dd HH:mm:ss``, else NULL;
* a ``discount`` column that is missing from the files loads as 0, while an
  explicit NULL stays NULL.

Nothing is filtered: every stored row is kept, duplicates included.  All
frames are lazy, so a job only scans the tables and columns it uses.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_prefix, strict_datetime
from .schemas import MONEY, RAW, TABLES, TYPED, WRITTEN


class Shop:
    """The typed shop tables, each a lazy DataFrame made on first use.

    A table is given either as a DataFrame or as a function that makes one;
    jobs that use three tables never open the other nine.
    """

    def __init__(self, tables: dict[str, DataFrame | Callable[[], DataFrame]]):
        missing = set(TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing tables: {sorted(missing)}")
        self._sources = dict(tables)
        self._frames: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            source = self._sources[name]
            self._frames[name] = source if isinstance(source, DataFrame) else source()
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._sources:
            raise AttributeError(name)
        return self.table(name)

    def derived(self, name: str, build: Callable[["Shop"], DataFrame]) -> DataFrame:
        """A frame computed from the tables, built once per shop and then shared.

        Jobs that run several reports persist such a frame (see ``share``) so
        the reports reuse it instead of recomputing it.
        """
        if name not in self._derived:
            self._derived[name] = build(self)
        return self._derived[name]

    def share(self, name: str, frame: DataFrame) -> None:
        self._derived[name] = frame

    def with_products(self, products: DataFrame) -> "Shop":
        """The same shop with another catalog snapshot."""
        return Shop({**self._sources, **self._frames, "products": products})

    def items(self):
        for name in TABLES:
            yield name, self.table(name)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table as stored, with its fixed raw schema."""
    return spark.read.schema(RAW[name]).parquet(table_path(root, name))


def _typed_columns(name: str) -> dict[str, Column]:
    if name == "products":
        return {"price": F.col("price").try_cast(MONEY)}
    if name == "shop_orders":
        return {"order_date": date_prefix(F.col("order_date")),
                "delivery_date": date_prefix(F.col("delivery_date"))}
    if name == "product_logs":
        return {"action_time": strict_datetime(F.col("action_time"))}
    return {}


def typed(frame: DataFrame, name: str) -> DataFrame:
    """A raw table converted to its typed schema, column order kept."""
    converted = _typed_columns(name)
    return frame.select([converted.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
                         for f in TYPED[name].fields])


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return typed(read_raw(spark, root, name), name)


def load_shop(spark: SparkSession, root: str) -> Shop:
    """All typed tables from ``root``."""
    return Shop({name: partial(load_table, spark, root, name) for name in RAW})


def write_shop(shop: Shop, folder: str) -> dict[str, str]:
    """Write typed copies of all tables under a new ``folder``.

    Fails rather than overwrite when a table folder already exists.  Returns
    the written path of each table.
    """
    written = {}
    for name, frame in shop.items():
        path = f"{folder.rstrip('/')}/{name}"
        frame = frame.select([F.col(f.name).try_cast(f.dataType).alias(f.name)
                              for f in WRITTEN[name]])
        frame.write.mode("errorifexists").parquet(path)
        written[name] = path
    return written


def read_written_shop(spark: SparkSession, written: dict[str, str]) -> Shop:
    """A shop read back from the typed copies made by ``write_shop``."""
    return Shop({name: partial(spark.read.schema(WRITTEN[name]).parquet, path)
                 for name, path in written.items()})
