"""Plan shape: filters reach the Parquet scans, audits scan once, no Python UDFs."""

import pytest

from cabmeter.operators import cleaning, quality, stats
from cabmeter.plans.tables import cleaned_trips, raw_trips, taxi_zones, trip_listing
from cabmeter.sources.trips import read_month


def formatted(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def final_plan(df) -> str:
    """The formatted plan after execution; each scan node's details appear once."""
    df.collect()
    return formatted(df)


def scans(plan: str) -> int:
    return plan.count("Scan parquet")


def test_cleaning_filters_reach_both_exports(spark, sf01):
    plan = formatted(cleaned_trips(spark, sf01))
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert len(pushed) == 2
    for line in pushed:
        assert "GreaterThan(fare_amount,0.0)" in line
        assert "LessThanOrEqual(total_amount,600.0)" in line
    assert "tpep_pickup_datetime,2024-01-01" in pushed[0]


def test_month_filter_is_pushed(spark, sf01):
    plan = formatted(read_month(raw_trips(spark, sf01)))
    assert "EqualTo(source_file,yellow_tripdata_2024-01.parquet)" in plan


def test_column_pruning(spark, sf01):
    plan = formatted(stats.hourly_stats(cleaned_trips(spark, sf01)))
    read_schema = [line for line in plan.split("\n") if "ReadSchema" in line][0]
    assert "tip_amount" not in read_schema and "fare_amount" in read_schema


@pytest.mark.parametrize(
    "build",
    [
        lambda r, lst: quality.quality_report(r, lst),
        lambda r, lst: quality.null_counts(r),
        lambda r, lst: quality.invalid_value_counts(r),
        lambda r, lst: cleaning.cleaning_funnel(r),
        lambda r, lst: quality.threshold_counts(cleaning.valid_trips(r)),
    ],
)
def test_audits_scan_each_export_once(spark, sf01, build):
    plan = final_plan(build(raw_trips(spark, sf01), trip_listing(spark, sf01)))
    locations = [line for line in plan.split("\n") if line.startswith("Location:")]
    assert sum("/older_trip_records.parquet" in line for line in locations) == 1
    assert sum("/trip_records.parquet" in line for line in locations) == 1


def test_borough_join_sees_zone_summary_not_trips(spark, sf01):
    plan = final_plan(stats.borough_demand(cleaned_trips(spark, sf01), taxi_zones(spark, sf01)))
    join_lines = [line for line in plan.split("\n") if "Join" in line]
    assert join_lines
    # The trips are aggregated per zone before the lookup join.
    assert plan.index("HashAggregate") < plan.rindex("Join") or "BroadcastHashJoin" in plan


def test_no_python_evaluation(spark, sf01):
    clean = cleaned_trips(spark, sf01)
    for df in [
        stats.monthly_stats(clean),
        stats.payment_breakdown(raw_trips(spark, sf01)),
        quality.describe_columns(raw_trips(spark, sf01)),
    ]:
        plan = formatted(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_month_partitions_are_pruned(spark, sf01):
    from cabmeter.plans import queries

    df = queries.cleaned_month_partitions(spark, sf01)
    plan = formatted(df)
    assert "PartitionFilters: [isnotnull(pickup_month" in plan and "(pickup_month" in plan
