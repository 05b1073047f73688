"""Live jobs: the final tables equal the SQL statement over the whole message log."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from citytrace.plans import streams as S
from tests.conftest import assert_same_rows, duck

CASES = [
    (S.stream_cell_statistics, S.LIVE_STATISTICS_SQL),
    (S.stream_cell_visits, S.LIVE_VISITS_SQL),
    (S.stream_cell_pollution, S.LIVE_POLLUTION_SQL),
    (S.stream_min_speed_records, S.LIVE_MIN_RECORDS_SQL),
    (S.stream_max_speed_records, S.LIVE_MAX_RECORDS_SQL),
    (S.stream_top_visited, S.LIVE_TOP_VISITED_SQL),
    (S.stream_top_polluted, S.LIVE_TOP_POLLUTED_SQL),
    (S.stream_top_visited_overall, S.LIVE_TOP_VISITED_OVERALL_SQL),
    (S.stream_pollution_alerts, S.POLLUTION_ALERTS_SQL),
    (S.stream_top_visited_closed, S.TOP_VISITED_CLOSED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_live_job_matches_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_live_pollution_of_odd_numbers(spark, tmp_path):
    from citytrace import schemas
    from citytrace.sources.messages import read_message_log
    from citytrace.streaming.jobs import DecodedMessages

    # Made-up messages: numbers with white space, junk that counts as 0, a missing cell, and a text that is no record.
    texts = [
        '{"location_id": "a", "vehicle_CO2": " 1.5 ", "vehicle_CO": "1e1", "vehicle_noise": "NaN"}', '{"location_id": "a", "vehicle_CO2": "1e400"}',
        '{"location_id": " ", "vehicle_HC": 12, "vehicle_PMx": ""}', '{"location_id": "b", "vehicle_CO2": "2.5d"}', '{"location_id": "c"} 7', None,
    ]
    rows = [(i, 0, None, None, text and bytearray(text.encode()), "cars", 0) for i, text in enumerate(texts)]
    log = spark.createDataFrame(rows, schemas.MESSAGE).withColumn("timestamp", F.timestamp_seconds(F.lit(20)))
    log.write.parquet(str(tmp_path / "telemetry_messages.parquet"))
    ranked = S.stream_top_polluted(spark, str(tmp_path)).orderBy("rank").collect()
    assert [(r.location_id, r.pollution) for r in ranked] == [(None, 12.0), ("a", 11.5), ("b", 0.0)]

    decoding = DecodedMessages(str(tmp_path / "kept")).start(read_message_log(spark, str(tmp_path), True), str(tmp_path / "ck"), {"availableNow": True})
    decoding.awaitTermination()
    plan = decoding._jsq.streamingQuery().lastExecution().executedPlan()
    stages = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(plan)
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) <= 8000  # the JVM only interprets longer methods


def test_flow_keys_are_stable(spark, sf001):
    a = S.stream_cell_flow(spark, sf001)
    b = S.stream_cell_flow(spark, sf001)
    assert a.count() == a.select("partition_key").distinct().count()
    assert a.select("partition_key", "location_id", "start_time").exceptAll(
        b.select("partition_key", "location_id", "start_time")
    ).count() == 0
    assert a.filter("partition_key IS NULL").count() == 0
    assert_same_rows(a.drop("partition_key"), S.LIVE_FLOW_FIGURES_SQL, sf001)


def _split_log(spark, data_dir, folder, files, order=("offset", "partition")):
    """Write the message log as ``files`` parquet files in offset order (a replayed topic)."""
    log = spark.read.parquet(f"{data_dir}/telemetry_messages.parquet")
    log.repartitionByRange(files, *order).write.parquet(folder)
    names = sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))
    # The file source reads files by modification time; make that the range order.
    for i, name in enumerate(names):
        os.utime(os.path.join(folder, name), (1_000_000 + i, 1_000_000 + i))
    return names


def test_many_batches_and_restart(spark, odd, tmp_path):
    from citytrace.sources.messages import read_messages
    from citytrace.streaming.jobs import CellJob

    whole = tmp_path / "whole"
    names = _split_log(spark, odd, str(whole), 6)
    landing = tmp_path / "landing"
    landing.mkdir()
    root = str(tmp_path / "job")

    def job():
        return CellJob(S.city_monitor_outputs(root) | S.visits_monitor_outputs(root), checkpoint=f"{root}/ck")

    def source():
        return read_messages(spark, str(landing), streaming=True, max_files_per_trigger=1)

    # First run sees half the files, one batch each; then the job stops.
    for n in names[:3]:
        (landing / n).write_bytes((whole / n).read_bytes())
    first = job()
    first.run_available(source())
    # More messages arrive; a restart from the same checkpoint resumes after the last batch.
    for n in names[3:]:
        (landing / n).write_bytes((whole / n).read_bytes())
    second = job()
    second.run_available(source())
    out = second.outputs
    assert_same_rows(out["statistics"].read(spark), S.LIVE_STATISTICS_SQL, odd)
    assert_same_rows(out["min_data"].read(spark), S.LIVE_MIN_RECORDS_SQL, odd)
    assert_same_rows(out["max_data"].read(spark), S.LIVE_MAX_RECORDS_SQL, odd)
    assert_same_rows(out["visits_data"].read(spark), S.LIVE_TOP_VISITED_SQL, odd)
    assert_same_rows(out["pollution_data"].read(spark), S.LIVE_TOP_POLLUTED_SQL, odd)
    assert_same_rows(out["visits_snapshot"].read(spark), S.LIVE_TOP_VISITED_OVERALL_SQL, odd)
    flow = out["avg_data"].read(spark)
    assert flow.count() == flow.select("partition_key").distinct().count()
    batches = out["statistics"].table.rows(spark).select("batch_id").distinct().count()
    assert batches == 6


def test_restart_between_decoding_and_aggregating(spark, odd, tmp_path):
    from citytrace.sources.messages import read_messages
    from citytrace.streaming import cells as CE
    from citytrace.streaming.jobs import CellJob, DecodedMessages

    whole, landing, root = tmp_path / "whole", tmp_path / "landing", str(tmp_path / "job")
    names = _split_log(spark, odd, str(whole), 4)
    landing.mkdir()
    source = lambda: read_messages(spark, str(landing), streaming=True, max_files_per_trigger=1)
    job = CellJob({"visits": CE.Visits(f"{root}/visits")}, checkpoint=f"{root}/ck", messages=f"{root}/messages")
    for part in (names[:2], names[2:]):
        for name in part:
            (landing / name).write_bytes((whole / name).read_bytes())
        # Decoding ends before the aggregation has seen anything.
        DecodedMessages(job.messages).start(source(), f"{root}/ck/cells-messages", {"availableNow": True}).awaitTermination()
        job.run_available(source())
    assert_same_rows(job.outputs["visits"].read(spark), S.LIVE_VISITS_SQL, odd)
    kept = spark.read.parquet(job.messages)
    assert kept.count() == spark.read.parquet(f"{odd}/telemetry_messages.parquet").count()
    assert job.quarantined(spark).count() == kept.where("not decoded").count() > 0


def test_a_late_message_reads_only_its_hour(spark, tmp_path, monkeypatch):
    from citytrace.streaming import cells as CE
    from citytrace.streaming.tables import ResultTable

    def batch(hours):
        rows = spark.createDataFrame([(hour, cell, n) for hour in hours for cell, n in (("0_0", 1 + hour), ("1_0", 3))], "hour long, location_id string, count long")
        start = F.timestamp_seconds(F.col("hour") * 3600)
        return rows.select(start.alias("start_time"), (start + F.expr("INTERVAL 10 SECONDS")).alias("end_time"), "location_id", "count")

    out, read, rows = CE.TopPerWindow(str(tmp_path), "count", "count", n=1), [], ResultTable.rows
    monkeypatch.setattr(ResultTable, "rows", lambda self, *given: read.append(rows(self, *given)) or read[-1])
    out.write(batch(range(12)), 0)
    read.clear()
    out.write(batch([1]).withColumn("count", F.lit(9)), 1)
    folders = {path.split("totals/")[1].rsplit("/", 1)[0] for frame in read for path in frame.inputFiles()}
    assert folders == {"hour=1/batch_id=0", "hour=1/batch_id=1"}
    best = {row.start_time.minute * 60 + row.start_time.hour: (row.location_id, row["count"]) for row in out.read(spark).collect()}
    assert len(best) == 12 and ("0_0", 9) in best.values()


def test_retried_batch_adds_no_rows(spark, sf001, tmp_path):
    from citytrace.streaming import cells as CE

    out = CE.Visits(str(tmp_path / "visits"))
    rows = spark.createDataFrame(
        [("1_1", 3, 0), (None, 2, 0)], "location_id string, count long, t long"
    ).select("location_id", "count", F.timestamp_seconds("t").alias("start_time"), F.timestamp_seconds(F.col("t") + 10).alias("end_time"))
    out.write(rows, 0)
    out.write(rows, 0)
    assert out.read(spark).count() == 2
    assert out.table.rows(spark).count() == 2
    out.write(rows.withColumn("count", F.col("count") + 1), 1)
    got = {r.location_id: r.visited_count for r in out.read(spark).collect()}
    assert got == {"1_1": 4, None: 3}


def test_scoring_stream_equals_batch_scoring(spark, sf001):
    from citytrace.ml import classifier as C
    from citytrace.plans.models import saved_classifier
    from citytrace.plans.preparation import decode_messages

    points = S.stream_score_pollution(spark, sf001)
    model = saved_classifier(spark, sf001)
    decoded = decode_messages(spark, sf001).filter("corrupt_record IS NULL").drop("corrupt_record")
    batch = C.score(model, decoded).select(*points.columns)
    assert points.count() == decoded.count()
    assert points.filter("prediction IS NULL").count() == 0
    assert points.exceptAll(batch).count() == 0 and batch.exceptAll(points).count() == 0


def test_processing_time_clock(spark, sf001, tmp_path):
    from citytrace.streaming import cells as CE
    from citytrace.sources.messages import read_message_log
    from citytrace.streaming.jobs import CellJob

    root = str(tmp_path / "pt")
    job = CellJob({"visits": CE.Visits(f"{root}/visits")}, checkpoint=f"{root}/ck", clock="processing")
    job.run_available(read_message_log(spark, sf001, streaming=True))
    total = job.outputs["visits"].read(spark).agg(F.sum("visited_count")).first()[0]
    decodable = duck(sf001).execute(f"SELECT count(*) FROM ({S.LIVE_VISITS_SQL}) AS q").fetchone()[0]
    per_window = duck(sf001).execute(f"SELECT sum(visited_count) FROM ({S.LIVE_VISITS_SQL}) AS q").fetchone()[0]
    assert total == per_window and decodable > 0


def test_city_monitor_summary(spark, odd):
    got = {r.output: r.rows for r in S.stream_city_monitor(spark, odd).collect()}
    con = duck(odd)

    def rows(sql):
        return con.execute(f"SELECT count(*) FROM ({sql}) AS q").fetchone()[0]

    quarantined = con.execute(
        f"SELECT (SELECT count(*) FROM ({S.DECODED_MESSAGES_SQL}) AS q WHERE corrupt_record IS NOT NULL) "
        "+ (SELECT count(*) FROM telemetry_messages WHERE value IS NULL)"
    ).fetchone()[0]
    assert quarantined > 0
    assert got == {
        "quarantine": quarantined,
        "min_data": rows(S.LIVE_MIN_RECORDS_SQL),
        "max_data": rows(S.LIVE_MAX_RECORDS_SQL),
        "avg_data": rows(S.LIVE_FLOW_FIGURES_SQL),
        "visits_data": rows(S.LIVE_TOP_VISITED_SQL),
        "pollution_data": rows(S.LIVE_TOP_POLLUTED_SQL),
    }
    visits = {r.output: r.rows for r in S.stream_visits_monitor(spark, odd).collect()}
    assert visits == {"statistics": rows(S.LIVE_STATISTICS_SQL), "visits_snapshot": 3, "quarantine": quarantined}


def test_unfinished_batches_are_ignored(spark, tmp_path):
    from citytrace.streaming.tables import ResultTable

    rows = spark.createDataFrame([("a", 1), (None, 2)], "k string, v long")
    table = ResultTable(str(tmp_path / "table"), rows.schema, ["k"])
    assert table.read(spark).count() == 0
    table.write(rows, 0)
    # What a write leaves behind that stopped before its end.
    rows.withColumn("v", F.lit(7)).write.parquet(str(tmp_path / "table" / ".spark-staging-1" / "batch_id=1"))
    assert {(r.k, r.v) for r in table.read(spark).collect()} == {("a", 1), (None, 2)}
    table.write(rows.limit(1).withColumn("v", F.lit(5)), 1)
    assert {(r.k, r.v) for r in table.read(spark).collect()} == {("a", 5), (None, 2)}


def test_write_table_with_any_stream(spark, sf001, tmp_path):
    from citytrace.sources.messages import decode_messages, read_message_log, valid_messages
    from citytrace.streaming.sinks import ExternalTable, write_table
    from citytrace.streaming.tables import ResultTable

    decoded = valid_messages(decode_messages(read_message_log(spark, sf001, streaming=True)))
    per_vehicle = decoded.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("messages"))
    table = ResultTable(str(tmp_path / "per_vehicle"), per_vehicle.schema, ["vehicle_id"])
    q = write_table(per_vehicle, table, str(tmp_path / "ck"), trigger={"availableNow": True})
    q.awaitTermination()
    batch = valid_messages(decode_messages(read_message_log(spark, sf001))).groupBy("vehicle_id").count()
    got = {r.vehicle_id: r.messages for r in table.read(spark).collect()}
    assert got == {r.vehicle_id: r["count"] for r in batch.collect()}

    external = ExternalTable("parquet", {"path": str(tmp_path / "external")}, keys=["vehicle_id"], key_column="partition_key")
    q = write_table(per_vehicle, external, str(tmp_path / "ck2"), mode="complete", trigger={"availableNow": True})
    q.awaitTermination()
    out = spark.read.parquet(str(tmp_path / "external"))
    assert out.count() == len(got) and out.select("partition_key").distinct().count() == len(got)


def test_scoring_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    from citytrace.plans.models import saved_classifier
    from citytrace.sources.messages import decode_messages, read_message_log, read_messages, valid_messages
    from citytrace.streaming.scoring import points_table, start_scoring

    whole = tmp_path / "whole"
    names = _split_log(spark, sf001, str(whole), 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    model = saved_classifier(spark, sf001)
    points, ck = str(tmp_path / "points"), str(tmp_path / "ck")

    def run():
        q = start_scoring(
            decode_messages(read_messages(spark, str(landing), streaming=True, max_files_per_trigger=1)),
            model,
            points,
            ck,
            trigger={"availableNow": True},
        )
        q.awaitTermination()

    for n in names[:2]:
        (landing / n).write_bytes((whole / n).read_bytes())
    run()
    for n in names[2:]:
        (landing / n).write_bytes((whole / n).read_bytes())
    run()
    got = points_table(points).read(spark)
    want = valid_messages(decode_messages(read_message_log(spark, sf001))).count()
    assert got.count() == want
    assert got.select("partition", "offset").distinct().count() == want


@pytest.mark.parametrize("figure,sql", [("count", S.LIVE_TOP_VISITED_SQL), ("pollution", S.LIVE_TOP_POLLUTED_SQL)])
def test_closed_windows_are_emitted_once_over_restarts(spark, odd, tmp_path, figure, sql):
    from citytrace.sources.messages import decode_messages, read_messages
    from citytrace.streaming.closed import closed_windows_table, start_closed_ranking

    # Files in arrival-time order: messages are then at most 15 minutes late, within the watermark.
    whole, landing = tmp_path / "log", tmp_path / "landing"
    names = _split_log(spark, odd, str(whole), 4, order=("timestamp", "partition", "offset"))
    landing.mkdir()
    for part in (names[:2], names[2:]):
        for name in part:
            (landing / name).write_bytes((whole / name).read_bytes())
        decoded = decode_messages(read_messages(spark, str(landing), streaming=True, max_files_per_trigger=1))
        start_closed_ranking(
            decoded, str(tmp_path / "out"), str(tmp_path / "ck"), "20 minutes", figure,
            decimals=4 if figure == "pollution" else None, trigger={"availableNow": True},
        ).awaitTermination()
    got = closed_windows_table(str(tmp_path / "out"), figure).read(spark)
    assert got.groupBy("start_time", "rank").count().filter("count > 1").count() == 0
    last = f"(SELECT max(\"timestamp\") FROM ({S.DECODED_MESSAGES_SQL} WHERE \"value\" IS NOT NULL) AS d WHERE corrupt_record IS NULL)"
    assert_same_rows(got, f"SELECT * FROM ({sql}) AS r WHERE end_time + INTERVAL 20 MINUTE <= {last}", odd)


def test_published_points(spark, odd, tmp_path, capfd):
    from citytrace.plans.models import saved_classifier

    with pytest.raises(FileNotFoundError):
        S.publish_predictions(spark, odd, str(tmp_path))
    saved_classifier(spark, odd)
    scored = {(r.partition, r.offset, r.prediction) for r in S.stream_score_pollution(spark, odd).collect()}
    capfd.readouterr()
    lines = S.publish_predictions(spark, odd, measurement="pollution").collect()
    assert "|partition|offset|" in capfd.readouterr().out
    assert {(r.partition, r.offset, int(r.line.split("prediction=")[1].split("i ")[0])) for r in lines} == scored
    assert all(r.line.startswith(f"pollution,partition={r.partition},offset={r.offset} ") for r in lines)


def test_jobs_with_their_own_state_partitions(spark, sf001, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    from citytrace.sources.messages import read_message_log
    from citytrace.streaming import cells as CE
    from citytrace.streaming.jobs import CellJob, job_session

    before = dict(spark.conf.getAll)

    def run(parts: int) -> int:
        root = tmp_path / f"job{parts}"
        job = CellJob({"visits": CE.Visits(f"{root}/visits")}, checkpoint=f"{root}/ck")
        job.run_available(read_message_log(job_session(spark, parts), sf001, streaming=True), name=f"visits{parts}")
        return len([p for p in (root / "ck" / f"visits{parts}" / "state" / "0").iterdir() if p.name.isdigit()])

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(run, (2, 3, 4, 5))) == [2, 3, 4, 5]
    assert dict(spark.conf.getAll) == before


def test_messages_without_value_count_nowhere(spark, odd):
    visits = S.stream_cell_visits(spark, odd)
    assert visits.groupBy().sum("visited_count").first()[0] == 4134


def test_start_and_drain_on_processing_trigger(spark, sf001, tmp_path):
    from citytrace.sources.messages import read_message_log
    from citytrace.streaming import cells as CE
    from citytrace.streaming.jobs import CellJob

    root = str(tmp_path / "live")
    job = CellJob({"statistics": CE.Statistics(f"{root}/statistics")}, checkpoint=f"{root}/ck", messages=f"{root}/q")
    queries = job.start(read_message_log(spark, sf001, streaming=True), name="live_statistics")
    assert len(queries) == 2 and all(q.isActive for q in queries)
    job.drain()
    assert not any(q.isActive for q in queries)
    assert_same_rows(job.outputs["statistics"].read(spark), S.LIVE_STATISTICS_SQL, sf001)
