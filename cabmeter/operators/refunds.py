"""Match refunds to the trips they cancel, one to one.

A refund repeats a trip with its fare negated.  Trips and refunds are counted
per trip first, so only the few trips that have both meet the raw table again.
Where one side has more rows than the other, its rows are ranked: dealt to
lanes, numbered within each lane and offset by the lanes before it, so a trip
that is repeated very often is not ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.operators.trip_sql import WITH_RAW
from cabmeter.schema import DROPOFF, PICKUP, RAW_COLUMNS

TRIP_KEY = ("VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID")
LANES = 1024
SETTLED = ("matched", "cancelled")


def settle_refunds(raw: DataFrame, working_uri: str) -> DataFrame:
    """All raw trips with ``settlement``: matched or unmatched refunds, cancelled or kept trips.

    A refund (negative fare) cancels a trip of the same vendor, times and zones
    with the opposite fare.  As many as possible are paired, each at most once.
    Rows with a null among these values pair with nothing.  What must not change
    between reads is stored under ``working_uri``.
    """
    key, fare = [*TRIP_KEY, "fare"], F.abs("fare_amount").alias("fare")
    counts = raw.groupBy(*TRIP_KEY, fare).agg(F.count_if(F.col("fare_amount") < 0).alias("refunds"), F.count_if(F.col("fare_amount") > 0).alias("trips"))
    paired = counts.where("refunds > 0 and trips > 0").withColumn("pairs", F.least("refunds", "trips"))
    is_refund = F.coalesce(F.col("fare_amount") < 0, F.lit(False))
    both = raw.withColumn("fare", F.abs("fare_amount")).withColumn("is_refund", is_refund).join(paired, key, "left")
    own = F.when(F.col("is_refund"), F.col("refunds")).otherwise(F.col("trips"))
    lane = F.when(own > F.col("pairs"), F.pmod(F.monotonically_increasing_id(), F.lit(LANES)))
    both.select(*RAW_COLUMNS, "fare", "is_refund", "pairs", lane.alias("lane")).write.mode("overwrite").parquet(working_uri)
    both = raw.sparkSession.read.parquet(working_uri)

    side = [*key, "is_refund"]
    crowded = both.where("lane is not null")
    before = Window.partitionBy(*side).orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = crowded.groupBy(*side, "lane").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    nth = F.row_number().over(Window.partitionBy(*side, "lane").orderBy(F.xxhash64(*RAW_COLUMNS)))
    crowded = crowded.withColumn("nth", nth).join(lanes, [*side, "lane"])

    settlement = lambda paired: F.when(F.col("is_refund"), F.when(paired, "matched").otherwise("unmatched")).otherwise(F.when(paired, "cancelled").otherwise("kept")).alias("settlement")
    certain = both.where("lane is null").select(*RAW_COLUMNS, settlement(F.col("pairs").isNotNull()))
    return certain.unionByName(crowded.select(*RAW_COLUMNS, settlement(F.col("before") + F.col("nth") <= F.col("pairs"))))


# SQL statement of the same result, over the plain tables (DuckDB dialect).
REFUND_SETTLEMENT_SQL = WITH_RAW + (
    ", r AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, row_number() OVER "
    "(PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount) AS i FROM raw_trips) "
    "SELECT a.VendorID, a.tpep_pickup_datetime, a.tpep_dropoff_datetime, a.PULocationID, a.DOLocationID, a.fare_amount, "
    "CASE WHEN a.fare_amount < 0 THEN CASE WHEN b.i IS NULL THEN 'unmatched' ELSE 'matched' END "
    "WHEN b.i IS NULL THEN 'kept' ELSE 'cancelled' END AS settlement "
    "FROM r a LEFT JOIN r b ON a.fare_amount <> 0 AND b.fare_amount = -a.fare_amount AND b.i = a.i AND b.VendorID = a.VendorID "
    "AND b.tpep_pickup_datetime = a.tpep_pickup_datetime AND b.tpep_dropoff_datetime = a.tpep_dropoff_datetime "
    "AND b.PULocationID = a.PULocationID AND b.DOLocationID = a.DOLocationID"
)
