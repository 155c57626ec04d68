"""Gold that grows month by month, with record ids that stay valid.

Each load takes the records that first landed in one UTC calendar month and adds
its own ``load_month=`` folder to Silver, the quarantine and Gold.  Which records
are new is settled once for all months that wait, not again for every load, so
the work follows the rows and not the number of months.  Ids go on from the last
one given out.  A load counts as
done once its last id stands in the ``loads`` table, which is written last: a
stopped load is run again and replaces its own folders, a finished one is skipped.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import RecordContract
from ..functions.text import utc_date
from ..operators.assertions import enforce
from ..operators.dedup import keep_first
from ..operators.features import add_features, feature_names
from ..operators.ids import DEFAULT_BUCKET, dense_positions
from ..operators.quality import add_rejection_reason, split_valid_rejected
from ..presets import CARDIAC
from ..session import run_dir, run_time
from . import records, silver
from .gold import GOLD_TIME, assertion_report

MONTH = "load_month"


class MonthlyLoads:
    """Silver, quarantine and Gold under ``root``, loaded one month at a time."""

    def __init__(self, spark: SparkSession, root: str, contract: RecordContract = CARDIAC):
        self.spark = spark
        self.root = root
        self.contract = contract
        self.file, self.row, self.time = contract.order_columns

    def layer(self, name: str) -> DataFrame:
        """A layer over all loads, with the month of each row."""
        df = self.spark.read.option("basePath", f"{self.root}/{name}").parquet(f"{self.root}/{name}")
        return df.withColumn(MONTH, F.col(MONTH).cast("date"))

    def finished(self) -> dict[date, int]:
        """The last record id after each finished load (one row a month)."""
        try:
            loads = self.layer("loads")
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return {}
        return {r[MONTH]: r["last_id"] for r in loads.collect()}

    def _write(self, df: DataFrame, name: str, month: date) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/{MONTH}={month}")

    def _unseen(self, checked: DataFrame, last: date) -> DataFrame:
        """Records that no load up to the month ``last`` has; NULL fields compare as equal."""
        names = self.contract.names
        loaded = F.col(MONTH) <= F.lit(last)
        seen = self.layer("silver").where(loaded).select(*names).unionByName(
            self.layer("quarantine").where(loaded).select(*names)
        ).toDF(*[f"_seen_{n}" for n in names])
        same = reduce(and_, [F.col(n).eqNullSafe(F.col(f"_seen_{n}")) for n in names])
        return checked.join(seen, same, "left_anti")

    def landing_month(self) -> Column:
        return F.trunc(utc_date(F.col(self.time)), "month")

    def typed_by_month(self, bronze: DataFrame) -> DataFrame:
        """The earliest row of every record that no finished load has, stored by the month it landed in.

        The rows are typed and have their failed rules.
        """
        typed = add_rejection_reason(silver.typed_records(bronze, self.contract), self.contract)
        new = keep_first(typed, self.contract.names, [self.time, self.file, self.row])
        finished = self.finished()
        if finished:
            new = self._unseen(new, max(finished))
        path = run_dir(self.spark, "typed-by-month")
        new.withColumn(MONTH, self.landing_month()).write.partitionBy(MONTH).parquet(path)
        return self.spark.read.schema(typed.schema.add(MONTH, "date")).parquet(path)

    def load_records(self, typed: DataFrame, month: date, run_ts: datetime) -> None:
        """Add the month's new records to Silver and the quarantine."""
        valid, rejected = split_valid_rejected(typed.where(F.col(MONTH) == F.lit(month)).drop(MONTH))
        self._write(valid.withColumn(silver.SILVER_TIME, F.lit(run_ts)), "silver", month)
        self._write(rejected, "quarantine", month)

    def load_gold(self, month: date, last_id: int, run_ts: datetime) -> int:
        """Number the month's Silver rows after ``last_id``, check and add them; the new last id."""
        c = self.contract
        valid = self.spark.read.parquet(f"{self.root}/silver/{MONTH}={month}").withColumn(MONTH, F.lit(month))
        numbered = dense_positions(
            valid, c.id_column, prefix_columns=[self.time, self.file],
            bucket_expr=F.floor(F.col(self.row) / F.lit(DEFAULT_BUCKET)), inner_order=[self.row],
            group_columns=[MONTH],
        ).withColumn(c.id_column, F.col(c.id_column) + F.lit(last_id))
        gold = add_features(numbered, c).select(
            c.id_column, *c.names, *feature_names(c), F.lit(run_ts).alias(GOLD_TIME)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            enforce(assertion_report(gold, c), f"gold assertions of {month}")
            self._write(gold, "gold", month)
            return last_id + gold.count()
        finally:
            gold.unpersist()

    def load(self, typed: DataFrame, month: date) -> None:
        """Run the load of one month of :meth:`typed_by_month`, or skip it when it is finished.

        Loads of other rows since ``typed`` was made would go unnoticed: make it anew after them.
        """
        finished = self.finished()
        if month in finished:
            return
        if finished and month < max(finished):
            raise ValueError(f"load {month} comes after {max(finished)}; loads run oldest first")
        run_ts = run_time()
        self.load_records(typed, month, run_ts)
        last_id = self.load_gold(month, max(finished.values(), default=0), run_ts)
        self._write(self.spark.range(0, 1, 1, 1).select(F.lit(last_id).cast("bigint").alias("last_id")),
                    "loads", month)

    def load_all(self, bronze: DataFrame) -> None:
        """Every month that has landed rows, oldest first."""
        typed = self.typed_by_month(bronze)
        for row in bronze.select(self.landing_month().alias(MONTH)).distinct().orderBy(MONTH).collect():
            self.load(typed, row[MONTH])

    def gold(self) -> DataFrame:
        c = self.contract
        return self.layer("gold").select(c.id_column, MONTH, *c.names, *feature_names(c), GOLD_TIME)


def gold_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed snapshot month by month; the Gold layer after the last load."""
    loads = MonthlyLoads(spark, run_dir(spark, "monthly-loads"))
    loads.load_all(records.raw(spark, data_dir))
    return loads.gold()
