"""Drivers on hand hour by hour, from a log that records only changes of status.

A report holds until the driver's next one, for minutes or for weeks. Only the hours in
which a report starts or ends can hold several reports of one driver, so these are looked
at driver by driver. In the hours between, the driver counts in one place alone: such a
stretch is kept as one more driver at its start and one less at its end, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.columns import floor_hour
from tripmetrics.operators.base import ON_TRIP, ONLINE

COUNTS = ["drivers", "active", "available"]


def status_intervals(drivers: DataFrame) -> DataFrame:
    """Every report with ``since`` and ``until``, the instant of the driver's next report.

    A driver's last report holds to the end of the latest hour with any report. Copies of a
    report hold for no time and are left out. A log is cut into days, and each day's last report
    looks up the next day with a report, so the reports of one busy id spread over many tasks.
    """
    log = drivers.select("driver_id", F.col("driver_status_ts").alias("since"), "current_status", "city", "zone_id",
                         F.to_date("driver_status_ts").alias("day"))
    days = log.groupBy("driver_id", "day").agg(F.min("since").alias("first"))
    later = days.select("driver_id", "day", F.lead("first").over(Window.partitionBy("driver_id").orderBy("day")).alias("later"))
    end = drivers.agg(F.max("driver_status_ts")).first()[0]
    end = floor_hour(F.lit(end).cast("timestamp")) + F.expr("INTERVAL 1 HOUR")
    following = F.lead("since").over(Window.partitionBy("driver_id", "day").orderBy("since"))
    return (log.withColumn("following", following).join(later, ["driver_id", "day"])
            .withColumn("until", F.coalesce("following", "later", end))
            .where(F.col("since") < F.col("until")).drop("day", "following", "later"))


def hours_held(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Turn changes of ``COUNTS`` at certain hours into their totals in every hour with drivers."""
    in_time = Window.partitionBy(*keys).orderBy("hour")
    totals = changes.groupBy(*keys, "hour").agg(*[F.sum(c).alias(c) for c in COUNTS]).select(
        *keys, "hour", *[F.sum(c).over(in_time).alias(c) for c in COUNTS], F.lead("hour").over(in_time).alias("next"))
    last = F.col("next") - F.expr("INTERVAL 1 HOUR")
    return totals.where(F.col("drivers") > 0).withColumn(
        "hour", F.explode(F.sequence("hour", last, F.expr("INTERVAL 1 HOUR")))).drop("next")


def supply_with_carry_forward(drivers: DataFrame) -> DataFrame:
    """Distinct active and available drivers per hour, city and zone, counting each report until the next.

    A driver who moves or changes status within an hour counts in every place and status held in
    it. Hours held by other statuses only have zeros. NULL cities and zones form groups.
    """
    place = ["city", "zone_id"]
    held = status_intervals(drivers).select(
        "driver_id", *place, floor_hour("since").alias("first"),
        floor_hour(F.col("until") - F.expr("INTERVAL 1 MICROSECOND")).alias("last"),
        F.lit(1).alias("drivers"),
        F.coalesce(F.col("current_status").isin(ONLINE, ON_TRIP), F.lit(False)).cast("int").alias("active"),
        F.coalesce(F.col("current_status") == ONLINE, F.lit(False)).cast("int").alias("available"))

    at_ends = (held.withColumn("hour", F.explode(F.array_distinct(F.array("first", "last"))))
               .groupBy("hour", *place, "driver_id").agg(*[F.max(c).alias(c) for c in COUNTS])
               .groupBy("hour", *place).agg(*[F.sum(c).alias(c) for c in COUNTS]))

    second = F.col("first") + F.expr("INTERVAL 1 HOUR")
    steps = F.explode(F.array(F.struct(second.alias("hour"), F.lit(1).alias("sign")),
                              F.struct(F.col("last").alias("hour"), F.lit(-1).alias("sign"))))
    between = (held.where(second < F.col("last")).withColumn("step", steps)
               .select(*place, "step.hour", *[(F.col(c) * F.col("step.sign")).alias(c) for c in COUNTS]))

    return (at_ends.unionByName(hours_held(between, place)).groupBy("hour", *place)
            .agg(F.sum("active").cast("long").alias("active_drivers"),
                 F.sum("available").cast("long").alias("available_drivers")))
