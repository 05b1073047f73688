"""Column helpers: grid cells, row keys, coercion, the command line, the console output."""

from __future__ import annotations

from pyspark.sql import functions as F

from citytrace import schemas
from citytrace.functions.columns import coerce, grid_cell, half_width, text_to_double, text_to_int, with_row_key


def test_grid_cell_edges_and_negatives(spark):
    df = spark.createDataFrame(
        [(21.90, 43.28), (21.8799, 43.2799), (21.88, 43.30), (None, 43.3)], "vehicle_x double, vehicle_y double"
    )
    got = [r.c for r in df.select(grid_cell().alias("c")).collect()]
    assert got == ["1_0", "-1_-1", "0_1", None]


def test_half_width_fallback():
    assert half_width("LARGE") == 0.02 and half_width("large") == 0.005 and half_width(0.3) == 0.3


def test_row_keys(spark):
    df = spark.createDataFrame([("a", 1), (None, 1), ("a", 1)], "cell string, w long")
    keyed = with_row_key(df, ["cell", "w"]).collect()
    assert keyed[0].partition_key == keyed[2].partition_key != keyed[1].partition_key
    random = with_row_key(df).select("partition_key").distinct().count()
    assert random == 3


def test_coerce(spark):
    df = spark.createDataFrame([("1.5", "x", "7"), ("bad", "y", None)], "vehicle_speed string, location_id string, timestep_time string")
    out = coerce(df, schemas.COMPACT, keep=("location_id",)).collect()
    assert out[0].vehicle_speed == 1.5 and out[1].vehicle_speed is None
    assert out[0].timestep_time == 7 and out[0].location_id == "x"


def test_numbers_in_text(spark):
    # Made-up texts: numbers in every notation, with white space, beyond their type's range, and junk.
    wanted = {
        "1": (1.0, 1), " -3\n": (-3.0, -3), "\x0b+4.\f": (4.0, 4), ".5": (0.5, None), "1e3": (1000.0, 1000), "2147483647": (2147483647.0, 2147483647),
        "2147483648": (2147483648.0, None), "-2147483648.5": (-2147483648.5, None), "1e400": (None, None), "-1e400": (None, None), "1e-400": (0.0, 0),
        "": (None, None), " ": (None, None), "NaN": (None, None), "Infinity": (None, None), "1.5d": (None, None), "1 2": (None, None), "9\x1f": (None, None), None: (None, None),
    }
    texts = spark.createDataFrame([(text,) for text in wanted], "text string")
    found = texts.select("text", text_to_double(F.col("text")).alias("d"), text_to_int(F.col("text")).alias("i")).collect()
    assert {r.text: (r.d, r.i) for r in found} == wanted


def test_command_line_lists_and_runs(spark, sf001, capsys):
    from citytrace.__main__ import jobs, main

    assert {"congestion_report", "lane_report", "stream_cell_statistics"} <= set(jobs())
    main(["lane_load", sf001, "--show", "3"])
    assert "row_count" in capsys.readouterr().out


def test_console_output(spark, capsys):
    from citytrace.streaming.cells import Console

    df = spark.createDataFrame([(1, "0_0", 3)], "s long, location_id string, count long").withColumn(
        "start_time", F.timestamp_seconds("s")
    )
    Console().write(df, 4)
    out = capsys.readouterr().out
    assert "batch 4" in out and "0_0" in out
