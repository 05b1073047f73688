"""Declared schemas of every table and message the jobs read.

Declaring them once keeps the readers free of type inference (an extra pass
over the data and a source of drift between files).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(spec: str) -> list[StructField]:
    kinds = {
        "double": DoubleType(),
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "binary": BinaryType(),
        "timestamp": TimestampType(),
    }
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(StructField(name, kinds[kind], True))
    return out


# Wide telemetry: one row per vehicle per simulated second, 27 columns.
WIDE = StructType(
    _fields(
        "timestep_time double, vehicle_acceleration double, vehicle_angle double, "
        "vehicle_distance double, vehicle_id string, vehicle_lane string, "
        "vehicle_odometer double, vehicle_pos double, vehicle_posLat double, "
        "vehicle_signals int, vehicle_slope double, vehicle_speed double, "
        "vehicle_type string, vehicle_x double, vehicle_y double, vehicle_CO double, "
        "vehicle_CO2 double, vehicle_HC double, vehicle_NOx double, vehicle_PMx double, "
        "vehicle_eclass string, vehicle_electricity double, vehicle_fuel double, "
        "vehicle_noise double, vehicle_route string, vehicle_waiting double, hour double"
    )
)

# Compact telemetry: 12 columns, speed in km/h, grid cell instead of lane.
COMPACT = StructType(
    _fields(
        "timestep_time int, vehicle_id string, vehicle_speed double, vehicle_x double, "
        "vehicle_y double, vehicle_CO double, vehicle_CO2 double, vehicle_HC double, "
        "vehicle_PMx double, vehicle_noise double, vehicle_waiting double, location_id string"
    )
)
COMPACT_COLUMNS = [f.name for f in COMPACT.fields]

# Labelled telemetry: compact plus the pollution class 0, 1 or 2.
LABELLED = StructType(COMPACT.fields + _fields("pollution_index int"))
LABELLED_COLUMNS = [f.name for f in LABELLED.fields]

# Message envelope, the subset of a broker record the jobs use.
MESSAGE = StructType(
    _fields(
        "offset bigint, partition int, timestamp timestamp, key binary, value binary, "
        "topic string, timestampType int"
    )
)

# Every compact field travels as JSON text; it is converted after decoding.
MESSAGE_TEXT = StructType([StructField(name, StringType(), True) for name in COMPACT_COLUMNS])

# Simulator motion trace: one row per step with its vehicle records.
FCD_VEHICLE = StructType(
    _fields(
        "id string, x double, y double, angle double, type string, speed double, pos double, "
        "lane string, slope double, signals int, acceleration double, distance double, "
        "odometer double, posLat double"
    )
)
FCD_TRACE = StructType(
    [
        StructField("timestep_time", DoubleType(), True),
        StructField("vehicle", ArrayType(FCD_VEHICLE, True), True),
    ]
)

# Simulator emission trace, same steps and vehicles as the motion trace.
EMISSION_VEHICLE = StructType(
    _fields(
        "id string, eclass string, CO2 double, CO double, HC double, NOx double, PMx double, "
        "fuel double, electricity double, noise double, route string, waiting double"
    )
)
EMISSION_TRACE = StructType(
    [
        StructField("timestep_time", DoubleType(), True),
        StructField("vehicle", ArrayType(EMISSION_VEHICLE, True), True),
    ]
)
