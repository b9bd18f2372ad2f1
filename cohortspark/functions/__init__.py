"""Column expressions: native Spark SQL functions only, so they stay in whole-stage codegen."""

from cohortspark.functions.parsing import event_time, icd9_category, us_number

__all__ = ["event_time", "us_number", "icd9_category"]
