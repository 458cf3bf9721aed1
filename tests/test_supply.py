"""Carried-forward supply against a plain count, driver by driver and hour by hour."""

from __future__ import annotations

import datetime as dt
import random

from tripmetrics.operators import supply as S

SCHEMA = "driver_id string, driver_status_ts timestamp, current_status string, city string, zone_id string"
START = dt.datetime(2024, 1, 30, 22, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def plain_supply(log):
    """(hour, city, zone) to the sets of active and available drivers."""
    def floor(t):
        return t.replace(minute=0, second=0, microsecond=0)

    end = floor(max(r[1] for r in log)) + HOUR
    found = {}
    for driver in {r[0] for r in log}:
        own = sorted({r for r in log if r[0] == driver}, key=lambda r: r[1])
        for report, following in zip(own, [*own[1:], None]):
            hour, until = floor(report[1]), following[1] if following else end
            while hour < until:
                active, available = found.setdefault((hour, report[3], report[4]), (set(), set()))
                if report[2] in ("online", "on_trip"):
                    active.add(driver)
                if report[2] == "online":
                    available.add(driver)
                hour += HOUR
    return {k: (len(a), len(b)) for k, (a, b) in found.items()}


def carried(spark, log):
    rows = S.supply_with_carry_forward(spark.createDataFrame(log, SCHEMA)).collect()
    got = {(r["hour"].astimezone(dt.timezone.utc), r["city"], r["zone_id"]): (r["active_drivers"], r["available_drivers"])
           for r in rows}
    assert len(got) == len(rows)
    return got


def test_equals_a_plain_count(spark):
    rnd = random.Random(3)
    log = []
    for d in range(40):
        t = START + dt.timedelta(minutes=rnd.randrange(600))
        for _ in range(rnd.randrange(1, 30)):
            log.append((f"d{d}", t, rnd.choice(["online", "on_trip", "offline", "ONLINE"]), rnd.choice(["A", None]),
                        rnd.choice(["z1", "z2", None])))
            # Whole hours, a few minutes, or days of silence until the next report.
            t += rnd.choice([HOUR, dt.timedelta(minutes=rnd.randrange(1, 90)), dt.timedelta(hours=rnd.randrange(1, 80))])
    log += rnd.sample(log, 60)  # delivered again
    assert carried(spark, log) == plain_supply(log)


def test_a_report_ends_with_the_next_one(spark):
    log = [("a", START, "online", "A", "z1"), ("a", START + 3 * HOUR, "offline", "A", "z2"),
           ("b", START + 4 * HOUR, "on_trip", "A", "z1")]
    assert carried(spark, log) == {
        **{(START + i * HOUR, "A", "z1"): (1, 1) for i in range(3)},
        **{(START + i * HOUR, "A", "z2"): (0, 0) for i in (3, 4)}, (START + 4 * HOUR, "A", "z1"): (1, 0)}


def test_long_silence_stays_one_stretch(spark):
    """Two reports decades apart make a handful of rows until the hours of the result are spelled out."""
    far = START.replace(year=2050)
    log = spark.createDataFrame([("a", START, "online", "A", "z"), ("a", far, "offline", "A", "z")], SCHEMA)
    held = S.status_intervals(log)
    assert held.count() == 2
    assert S.supply_with_carry_forward(log).count() == int((far - START) / HOUR) + 1


def test_empty_log(spark):
    assert S.supply_with_carry_forward(spark.createDataFrame([], SCHEMA)).collect() == []
