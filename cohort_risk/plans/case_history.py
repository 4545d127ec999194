"""A versioned case history, merged from the dated exports of regional registries.

Each delivery is the full state of one registry at a date, ``as_of``. Deliveries come late
and out of order, and a later delivery for the same date replaces the earlier one. The
history holds one row for each stretch of dates in which a record kept its values, so the
cohort of any past date can be read from it.

Two tables under one root keep it: ``deliveries``, every row taken in, and ``history``, where
each delivery adds its registry's corrected versions as a new edition. Nothing is changed in
place: readers take each registry's newest edition. Each registry has its own folder in both, so
the deliveries of several registries can be taken in side by side.
"""

from __future__ import annotations

import datetime
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cohort_risk.session import run_path
from cohort_risk.sources.tables import read_table

DELIVERY = ("registry_id", "as_of", "delivered_at")
RECORD = ("registry_id", "record_id")
VALUES = ("edad", "tamano_tumoral", "grado", "recidiva")
REGISTRIES_AT_ONCE = 8


def versions(deliveries: DataFrame) -> DataFrame:
    """One row per record and stretch of consecutive valid deliveries with equal values.

    ``valid_to`` is the registry's next date after the stretch, null while it lasts. Repeated
    rows count once; nulls are equal to each other, and so are NaNs.
    """
    by_date = Window.partitionBy("registry_id").orderBy("as_of")
    valid = (deliveries.groupBy("registry_id", "as_of")
             .agg(F.max("delivered_at").alias("delivered_at"))
             .withColumn("position", F.row_number().over(by_date))
             .withColumn("next_as_of", F.lead("as_of").over(by_date)))
    # Dealt by record once, which serves all steps below.
    states = (deliveries.select(*DELIVERY, "record_id", *VALUES).join(F.broadcast(valid), list(DELIVERY))
              .repartition(*RECORD).distinct())
    # Within equal values, the position less the count so far is constant over a stretch.
    alike = Window.partitionBy(*RECORD, *VALUES).orderBy("position")
    return (states.withColumn("stretch", F.col("position") - F.row_number().over(alike))
            .groupBy(*RECORD, *VALUES, "stretch")
            .agg(F.min("as_of").alias("valid_from"),
                 F.max_by("next_as_of", "position").alias("valid_to"))
            .select(*RECORD, "valid_from", "valid_to", *VALUES))


def take_in(delivery: DataFrame, registry_id: int, root: str) -> None:
    """Add one registry's delivery and write its corrected versions.

    The versions follow from the set of deliveries held, so their order does not matter, and
    taking one in again, as after a failure, changes nothing.
    """
    own = f"registry={registry_id}"
    delivery.write.mode("append").parquet(f"{root}/deliveries/{own}")
    held = delivery.sparkSession.read.schema(delivery.schema).parquet(f"{root}/deliveries/{own}")
    (versions(held).withColumn("edition", F.lit(time.time_ns()))
     .write.mode("append").parquet(f"{root}/history/{own}"))


def history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every registry, as its newest edition has them."""
    editions = spark.read.parquet(f"{root}/history").drop("registry")
    newest = editions.groupBy("registry_id").agg(F.max("edition").alias("edition"))
    return editions.join(F.broadcast(newest), ["registry_id", "edition"]).drop("edition")


def cohort_as_of(versions: DataFrame, date: datetime.date) -> DataFrame:
    """The records and their values as the registries knew them at a date."""
    day = F.lit(date)
    return versions.filter((F.col("valid_from") <= day)
                           & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))


def versioned_case_history(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the registry exports as they came, one delivery at a time, into a new history.

    Registries don't depend on each other, so several are followed at once.
    """
    exports = read_table(spark, folder, "registry_exports")
    root = run_path(spark, "case_history")
    arrived: dict[int, list[Row]] = {}
    for d in (exports.select("registry_id", "as_of", F.unix_micros("delivered_at").alias("at"))
              .distinct().orderBy("at", "registry_id", "as_of").collect()):
        arrived.setdefault(d["registry_id"], []).append(d)

    def follow(registry_id: int) -> None:
        for d in arrived[registry_id]:
            take_in(exports.filter((F.col("registry_id") == registry_id)
                                   & (F.col("as_of") == F.lit(d["as_of"]))
                                   & (F.col("delivered_at") == F.timestamp_micros(F.lit(d["at"])))),
                    registry_id, root)

    with ThreadPoolExecutor(max_workers=REGISTRIES_AT_ONCE) as pool:
        list(pool.map(follow, arrived))
    if not arrived:
        return versions(exports)
    return history(spark, root)
