"""Column expressions: exact means and time conversions."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from cabmeter.functions.rounding import grouped_exact_means
from cabmeter.functions.time import duration_minutes, utc_wall_clock


def test_exact_means_match_decimal_arithmetic(spark):
    rnd = random.Random(11)
    rows = []
    for g in range(300):
        for _ in range(rnd.randint(1, 12)):
            cents = rnd.choice([rnd.randint(-5000, 5000), rnd.randint(0, 9), 5, -5, 15])
            rows.append((g, cents / 100.0))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {
        r["g"]: (r["m"], r["u"])
        for r in grouped_exact_means(df, ["g"], [("m", "v", 100, True), ("u", "v", 100, False)]).collect()
    }
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(Decimal(round(v * 100)))
    for g, values in groups.items():
        mean = sum(values) / Decimal(len(values)) / 100
        want = float(mean.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(mean))
        assert got[g][0] == want, (g, values, got[g])
        assert abs(got[g][1] - float(mean)) <= 1e-12 * max(1.0, abs(float(mean)))


def test_instants_read_as_utc_wall_clock_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 2024-03-10 07:30 UTC lies just after the New York spring-forward change.
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 7, 30, tzinfo=dt.timezone.utc),)], "ts timestamp"
        )
        row = df.select(utc_wall_clock("ts").alias("w")).first()
        assert row["w"] == dt.datetime(2024, 3, 10, 7, 30)
        ntz = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 3, 10))],
            "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
        )
        # Wall-clock minutes: 80, whatever the zone says elapsed.
        assert ntz.select(duration_minutes().alias("d")).first()["d"] == 80.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_cents_ignore_nan_and_null(spark):
    df = spark.createDataFrame([(1, 1.0), (1, None), (2, float("nan")), (2, 2.0)], "g int, v double")
    out = {r["g"]: r["m"] for r in grouped_exact_means(df, ["g"], [("m", "v", 100, True)]).collect()}
    assert out[1] == 1.0
    assert out[2] != out[2]
