"""Structured Streaming jobs over trip files as they arrive."""

from cabmeter.streaming.landing import LandingTables, land_trip_files, read_landed
from cabmeter.streaming.live_demand import DemandTables, follow_zone_demand, read_zone_demand

__all__ = ["DemandTables", "LandingTables", "follow_zone_demand", "land_trip_files", "read_landed", "read_zone_demand"]
