"""Declared schemas of raw and cleaned trip tables."""

from pyspark.sql import types as T

# The 19 columns of a monthly trip export, in export order, then the name of
# the file each row came from.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
# Provenance column; not one of the exported data columns.
SOURCE_FILE = "source_file"
RAW_DATA_COLUMNS = [c for c in RAW_COLUMNS if c != SOURCE_FILE]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Columns that cleaning appends, in order.
DERIVED_SCHEMA = T.StructType(
    [
        T.StructField("trip_duration_minutes", T.DoubleType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("pickup_day", T.IntegerType()),
        T.StructField("pickup_month", T.IntegerType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("fare_per_mile", T.DoubleType()),
    ]
)
CLEAN_SCHEMA = T.StructType(RAW_SCHEMA.fields + DERIVED_SCHEMA.fields)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Numeric raw columns (int, bigint, double): everything but the two
# timestamps, the store-and-forward flag and the provenance column.
NUMERIC_COLUMNS = [
    f.name
    for f in RAW_SCHEMA.fields
    if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))
]
TIMESTAMP_COLUMNS = [PICKUP, DROPOFF]

# Fare model: features in model order (codes enter as plain numbers) and label.
FEATURE_COLUMNS = [
    "trip_distance",
    "trip_duration_minutes",
    "passenger_count",
    "pickup_hour",
    "pickup_day",
    "pickup_month",
    "is_weekend",
    "payment_type",
    "PULocationID",
    "DOLocationID",
]
LABEL_COLUMN = "fare_amount"


def type_name(data_type: T.DataType) -> str:
    """Spark's short SQL name of a type: int, bigint, double, string, timestamp_ntz."""
    return data_type.simpleString()
