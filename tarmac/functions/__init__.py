"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they run inside whole-stage code generation."""

from tarmac.functions.columns import (
    MILE_TO_KM,
    DEPARTURE_SPLITS,
    LATE_THRESHOLD_MINUTES,
    bucket_index,
    indicator_array,
    keyed_hash,
    keyed_split,
    late_label,
    miles_to_km,
    valid_hour,
)
