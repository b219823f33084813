"""A warehouse over one delivery of raw extracts, with each gold table written when first needed.

Dimension keys are renumbered on every build, so the dimensions and the fact
must come from the same build.  ``StoredGold`` writes a gold table as Parquet
into a run folder the first time it is read; the fact alone needs both
dimensions.  Later queries of the session over the same input files read the
written tables.  The input is looked up anew on every call, so files that land
later are never missed.  Silver stays lazy: every silver table is a cheap
projection or a single shuffle of one bronze table.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesstar.plans.gold import Gold, dim_customers, dim_products, fact_sales
from salesstar.plans.silver import build_silver
from salesstar.schemas import BRONZE
from salesstar.session import require_checkpoint_dir
from salesstar.sources import read_raw_tables
from salesstar.sources.tables import new_run_id, table_path

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


def resolve_as_of(as_of: _dt.date | str | None) -> _dt.date:
    """The reference date of a run: the given date, or today."""
    if as_of is None:
        return _dt.date.today()
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    return as_of


def default_root(spark: SparkSession) -> str:
    """Run folders go under the cluster's shared checkpoint folder unless a root is given."""
    return require_checkpoint_dir(spark).rstrip("/") + "/salesstar-warehouse"


class StoredGold:
    """The gold tables of one build, each written on first use and read back from storage."""

    def __init__(self, spark: SparkSession, silver: dict[str, DataFrame], folder: str):
        self._spark, self._silver, self._folder = spark, silver, folder
        self._lock = threading.RLock()

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        # a new folder for each attempt, so a failed write never stands in the way of the next
        path = f"{self._folder}/{name}/{uuid.uuid4().hex[:8]}"
        df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.parquet(path)

    @cached_property
    def _customers(self) -> DataFrame:
        s = self._silver
        return self._stored("dim_customers", dim_customers(s["silver_customers"], s["silver_demographics"], s["silver_locations"]))

    @cached_property
    def _products(self) -> DataFrame:
        return self._stored("dim_products", dim_products(self._silver["silver_products"], self._silver["silver_categories"]))

    @cached_property
    def _sales(self) -> DataFrame:
        return self._stored("fact_sales", fact_sales(self._silver["silver_sales"], self.products, self.customers))

    @property
    def customers(self) -> DataFrame:
        with self._lock:
            return self._customers

    @property
    def products(self) -> DataFrame:
        with self._lock:
            return self._products

    @property
    def sales(self) -> DataFrame:
        with self._lock:
            return self._sales


_GOLD: dict[tuple, Gold | StoredGold] = {}
_GOLD_LOCK = threading.Lock()


class Warehouse:
    """Bronze, silver and gold views of one raw delivery folder, as its files are now."""

    def __init__(self, spark: SparkSession, raw_dir: str, as_of: _dt.date | str | None = None,
                 root: str | None = None):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self.as_of = resolve_as_of(as_of)
        self.root = root

    @cached_property
    def bronze(self) -> dict[str, DataFrame]:
        """The raw tables as bronze."""
        return read_raw_tables(self.spark, self.raw_dir)

    @cached_property
    def landing(self) -> DataFrame:
        """Landed CSV text lines of the delivery (``landing_lines``)."""
        return self.spark.read.parquet(table_path(self.raw_dir, "landing_lines"))

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        """The six silver tables as lazy plans over ``bronze``."""
        return build_silver(self.bronze, self.as_of)

    def _state(self) -> tuple:
        """Size, number and last change of each raw table's files."""
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        state = []
        for name in BRONZE:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(table_path(self.raw_dir, name))
            fs = path.getFileSystem(conf)
            content = fs.getContentSummary(path)
            state.append((content.getLength(), content.getFileCount(), fs.getFileStatus(path).getModificationTime()))
        return tuple(state)

    @cached_property
    def _key(self) -> tuple:
        return self.spark.sparkContext.applicationId, self.raw_dir, self.as_of, self._state()

    def adopt_gold(self, gold: Gold) -> None:
        """Use the gold tables that a refresh of this delivery and date has just written."""
        with _GOLD_LOCK:
            _GOLD[self._key] = gold

    @property
    def gold(self) -> Gold | StoredGold:
        """The gold tables of these input files, shared by the session's queries."""
        with _GOLD_LOCK:
            if self._key not in _GOLD:
                root = (self.root or default_root(self.spark)).rstrip("/")
                _GOLD[self._key] = StoredGold(self.spark, self.silver, f"{root}/{new_run_id()}/gold")
            return _GOLD[self._key]


def open_warehouse(spark: SparkSession, raw_dir: str, as_of: _dt.date | str | None = None) -> Warehouse:
    """The warehouse over ``raw_dir`` as it stands now."""
    return Warehouse(spark, raw_dir, as_of)
