"""cabmeter: Spark DataFrame operators for metered taxi-trip analytics.

The library ingests monthly trip files, audits their quality, cleans them with
configurable rules, derives time and fare features, computes demand and fare
statistics, and fits a linear fare model with Spark MLlib.  Every operator is a
function from DataFrame to DataFrame (or a small report DataFrame), so work is
planned by Catalyst and distributed by Spark; nothing collects fact rows to the
driver.
"""

from cabmeter.rules import CleaningRules, DEFAULT_RULES
from cabmeter.schema import CLEAN_COLUMNS, FEATURE_COLUMNS, RAW_COLUMNS, RAW_SCHEMA

__all__ = [
    "CleaningRules",
    "DEFAULT_RULES",
    "RAW_SCHEMA",
    "RAW_COLUMNS",
    "CLEAN_COLUMNS",
    "FEATURE_COLUMNS",
]
