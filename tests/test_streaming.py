"""Each stream gets its rows in shuffled pieces, is broken off, and must still end up right."""

import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridcast import Catalog, schemas
from gridcast.jobs.inputs import load_meters
from gridcast.operators.datasets import unit_capacity
from gridcast.plans import ingest_sql, streams, streams_sql
from gridcast.plans.defaults import REPLAYED_RUN
from gridcast.sources.records import RecordFolder
from gridcast.sources.tables import DailyTable
from gridcast.sources.upsert import UnitLayout
from gridcast.streaming.metering import SeasonalEnvelopeStream
from gridcast.streaming.training import TrainingRowsStream
from tests.odd_fleet import make_edge_case_fleet
from tests.support import (
    TINY_FIT_PARAMS,
    create_arrow_table,
    assert_same_table,
    at,
    run_sql,
    collect_sorted_tuples,
    make_weather_row,
    write_tables,
)

# Each job, the tables it streams, and what it must hold in the end.
JOBS = [
    (streams.stream_ingest_weather, ["payloads"], streams_sql.WEATHER_BY_REPLY),
    (streams.stream_latest_vintage, ["weather"], streams_sql.LATEST_WEATHER),
    (streams.stream_hourly_actuals, ["readings"], streams_sql.HOURLY_OUTPUT),
    (streams.stream_seasonal_envelope, ["readings"], streams_sql.SEASONAL_MAXIMA),
    (streams.stream_training_rows, ["weather", "readings"], streams_sql.TRAINING_ROWS),
    (streams.stream_forecast_metrics, ["forecasts"], streams_sql.DAILY_METRICS),
]


class FileStreamFeeder:
    """The odd fleet in a folder whose streamed tables start empty and are filled file by file."""

    def __init__(self, folder, streamed):
        self.tables = make_edge_case_fleet()
        self.path = write_tables(folder, streamed=streamed, **self.tables)
        self._numbers = count()
        for name in streamed:
            random.Random(0).shuffle(self.tables[name])

    def deliver(self, name, rows):
        file = f"{self.path}/{name}.parquet/{next(self._numbers)}.parquet"
        pq.write_table(create_arrow_table(rows, schemas.INPUTS[name]), file)

    def deliver_third(self, name, number):
        self.deliver(name, self.tables[name][number::3])


def inject_failure_at_record(patch, number, written):
    """Make a job fail just before, or just after, it writes one of its progress records."""
    put, calls = RecordFolder.put, count(1)

    def failing_put(self, name, record):
        call = next(calls)
        if call < number + written:
            put(self, name, record)
        if call >= number:
            raise ConnectionError("stopped for the test")

    patch.setattr(RecordFolder, "put", failing_put)


@pytest.mark.parametrize(
    ("job", "streamed", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_a_stream_resumes_without_losing_or_doubling_rows(
    spark, odd_tables, tmp_path, monkeypatch, job, streamed, sql
):
    feed = FileStreamFeeder(tmp_path / "tables", streamed)
    output = f"{tmp_path}/job"

    def deliver(third):
        for name in streamed:
            feed.deliver_third(name, third)

    deliver(0)
    job(spark, feed.path, output)
    deliver(1)
    for written in (False, True):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            inject_failure_at_record(patch, 1, written)
            job(spark, feed.path, output)
    deliver(2)
    assert_same_table(job(spark, feed.path, output).toArrow(), run_sql(odd_tables, sql))


def test_replies_that_arrive_again_add_nothing(
    spark, odd_tables, tmp_path, monkeypatch
):
    feed = FileStreamFeeder(tmp_path / "tables", ["payloads"])
    output = f"{tmp_path}/job"
    feed.deliver_third("payloads", 0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        # The weather of the batch is stored by now, but not yet recorded as stored.
        inject_failure_at_record(patch, 4, written=False)
        streams.stream_ingest_weather(spark, feed.path, output)
    assert (tmp_path / "job/weather").exists()
    feed.deliver("payloads", feed.tables["payloads"])

    stored = streams.stream_ingest_weather(spark, feed.path, output)
    assert_same_table(
        stored.toArrow(), run_sql(odd_tables, streams_sql.WEATHER_BY_REPLY)
    )
    verdicts = ingest_sql.PAYLOAD_VERDICTS
    rejected = f"SELECT reply_id, verdict FROM ({verdicts}) WHERE verdict <> 'ok'"
    quarantined = spark.read.parquet(f"{output}/quarantine").select(
        "reply_id", "verdict"
    )
    assert_same_table(quarantined.toArrow(), run_sql(odd_tables, rejected))


@pytest.mark.parametrize("period", ["month", "hour"])
def test_a_late_negative_reading_lowers_a_maximum(spark, tmp_path, period):
    feed = FileStreamFeeder(tmp_path / "tables", ["readings"])
    catalog = Catalog(spark, feed.path)
    job = SeasonalEnvelopeStream(
        spark, f"{tmp_path}/job", load_meters(catalog), UnitLayout(period)
    )
    query = job.start(catalog.stream("readings"), every="100 milliseconds")
    try:
        for readings, maximum in (
            ([(1, at("2023-04-01 12:00"), 940), (1, at("2024-04-09 12:00"), 500)], 900),
            ([(1, at("2023-04-01 12:10"), 40)], 1000),
            ([(1, at("2023-04-01 12:30"), -900)], 500),
        ):
            feed.deliver("readings", readings)
            query.processAllAvailable()
            assert collect_sorted_tuples(job.read()) == [
                ("GVIE0002", 4, 12, maximum, 2)
            ]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job", "table", "rewritten"),
    [
        (
            streams.stream_hourly_actuals,
            "hourly_sums",
            "to_date(hour_start) = '2024-04-25'",
        ),
        (streams.stream_seasonal_envelope, "envelope", "month = 4"),
        (
            streams.stream_training_rows,
            "training",
            "to_date(datetime_msc) = '2024-04-25'",
        ),
    ],
)
def test_one_late_reading_rewrites_one_bucket_of_one_period(
    spark, tmp_path, job, table, rewritten
):
    feed = FileStreamFeeder(tmp_path / "tables", ["readings"])
    output = tmp_path / "job"
    feed.deliver("readings", feed.tables["readings"])
    job(spark, feed.path, str(output))
    before = set(output.glob(f"{table}/**/*.parquet"))
    feed.deliver("readings", [(2, at("2024-04-25 12:10"), 70)])
    after = job(spark, feed.path, str(output)).withColumn(
        "bucket", UnitLayout().bucket()
    )

    (file,) = set(output.glob(f"{table}/**/*.parquet")) - before
    bucket = after.filter("gtp = 'GVIE0003'").first().bucket
    expected = (
        after.filter(rewritten).filter(f"bucket = {bucket}").drop("bucket", "fact")
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(file)), *expected.columns
    ) == collect_sorted_tuples(expected)
    assert 0 < expected.count() < after.filter(rewritten).count()


def test_forecast_metrics_read_no_day_between_those_of_a_batch(
    spark, odd_tables, tmp_path
):
    by_day = DailyTable(spark, f"{tmp_path}/readings", schemas.READINGS, "dt")
    by_day.append(Catalog(spark, odd_tables).read("readings"))
    (between,) = tmp_path.glob("readings/load_date=2024-04-23/*.parquet")
    between.write_text("deliberately damaged for the test")
    metrics = streams.stream_forecast_metrics(
        spark, Catalog(spark, odd_tables, readings=by_day)
    )
    assert_same_table(metrics.toArrow(), run_sql(odd_tables, streams_sql.DAILY_METRICS))


def test_a_late_reading_can_take_a_training_row_away(spark, tmp_path):
    feed = FileStreamFeeder(tmp_path / "tables", ["weather", "readings"])
    catalog = Catalog(spark, feed.path)
    capacity = unit_capacity(catalog.read("registry"))
    job = TrainingRowsStream(spark, f"{tmp_path}/job", load_meters(catalog), capacity)
    for name, row, facts in (
        ("readings", (1, at("2024-04-09 12:30"), 300), []),
        (
            "weather",
            make_weather_row("GVIE0002", "2024-04-09 12:30", "2024-04-08"),
            [(300,)],
        ),
        ("readings", (1, at("2024-04-09 12:00"), 100), []),
    ):
        feed.deliver(name, [row])
        for query in job.start(catalog.stream("weather"), catalog.stream("readings")):
            query.awaitTermination()
        assert collect_sorted_tuples(job.read(), "fact") == facts


def test_scoring_resumes_with_the_same_model(spark, tmp_path, monkeypatch):
    feed = FileStreamFeeder(tmp_path / "tables", ["weather"])
    options = {"params": TINY_FIT_PARAMS, "output": f"{tmp_path}/job"}
    feed.deliver("weather", feed.tables["weather"])
    first = collect_sorted_tuples(
        streams.stream_score_weather(spark, feed.path, **options)
    )
    late = [row for row in feed.tables["weather"] if row[2] > REPLAYED_RUN.as_of]
    unencodable = ("GKZV0001", "GVIE0002 ", "gvie0002")
    assert [row[:3] for row in first] == sorted(
        r[:3] for r in late if r[0] not in unencodable
    )

    monkeypatch.setattr(streams, "train_ensemble", pytest.fail)
    feed.deliver("weather", late)
    assert collect_sorted_tuples(
        streams.stream_score_weather(spark, feed.path, **options)
    ) == sorted(first * 2)
