"""Alarms and re-sent readings while the feed grows, with stops and restarts."""

import datetime as dt
import random

from pluvia import schemas
from pluvia.streaming import network, streams

START = dt.datetime(2020, 1, 1)
# Readings in this file are made up for the tests.


def day(n, hours=0):
    return START + dt.timedelta(days=n, hours=hours)


def arrive(spark, source, rows):
    spark.createDataFrame(rows, schemas.NETWORK_READINGS).coalesce(1).write.mode("append").parquet(source)


def run(spark, start, source, out):
    streams.run_to_completion([start(network.read_network_stream(spark, source, 1), f"{out}/table", f"{out}/checkpoint")])


def alarms(spark, out):
    return sorted(((r["station"], r["last_loaded"], r["resumed_at"]) for r in network.read_alarms(spark, f"{out}/table").collect()), key=str)


def test_alarms_are_raised_while_silent_and_closed_later(spark, scratch):
    def send(*rows):
        arrive(spark, f"{scratch}/feed", [(s, None, None, t) for s, t in rows])
        run(spark, network.start_silence_alarms, f"{scratch}/feed", scratch)
        return alarms(spark, scratch)

    assert send(("A", day(0)), ("B", day(0)), ("B", day(29, 23))) == []
    assert send(("B", day(30))) == [("A", day(0), None)]
    assert send(("B", day(60))) == [("A", day(0), None)]
    assert send(("A", day(61)), ("A", day(61))) == [("A", day(0), day(61))]
    # A reading that arrives late splits the silence.
    assert send(("A", day(40))) == [("A", day(0), day(40))]
    assert send(("A", day(20)), ("C", day(95))) == [("A", day(61), None), ("B", day(60), None)]
    run(spark, network.start_silence_alarms, f"{scratch}/feed", scratch)
    news = spark.read.parquet(f"{scratch}/table/news").where("station = 'A' AND last_loaded = TIMESTAMP_NTZ'2020-01-01'")
    assert sorted(str(r["resumed_at"]) for r in news.collect()) == sorted(map(str, (None, day(61), day(40))))


def plain_kept(rows):
    last, kept = {}, []
    for row in sorted(set(rows), key=lambda r: r[3]):
        if row[:3] not in last or row[3] > last[row[:3]] + dt.timedelta(days=30):
            last[row[:3]] = row[3]
            kept.append(row)
    return kept


def test_resent_readings_are_dropped_across_restarts(spark, scratch):
    rng = random.Random(8)
    rows = sorted(((rng.choice("AB"), rng.choice([None, 20200101]), rng.choice([None, 3]), day(rng.randint(0, 300), rng.choice([0, 0, 7])))
                   for _ in range(250)), key=lambda r: r[3])
    rows += [("C", 20200101, 1, day(300)), ("C", 20200101, 1, day(330)), ("C", 20200101, 1, day(330, 1))]
    for i in range(0, len(rows), 80):
        arrive(spark, f"{scratch}/feed", rows[i:i + 80])
        run(spark, network.start_without_resent, f"{scratch}/feed", scratch)
    run(spark, network.start_without_resent, f"{scratch}/feed", scratch)
    kept = [tuple(r) for r in network.read_kept(spark, f"{scratch}/table").collect()]
    assert sorted(kept, key=str) == sorted(plain_kept(rows), key=str)
    assert len(plain_kept(kept)) == len(kept)
