"""Open-ended analytics: leave pattern clusters, absence forecast, strike risk.

These jobs have no single right answer; each states its method here.
All of them aggregate to one row per employee (or per day) before any model
work, and the model inputs that are broadcast (cluster centres, a
curve of at most 27 points) are bounded by parameters, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.dates import utc_day_of_timestamp
from staffline.operators.calendar import working_days_after
from staffline.plans.insights import bridge_days
from staffline.plans.leaves import ACTIVE, CANCELLED, valid_rows
from staffline.session import run_dir
from staffline.sources.sinks import write_snapshot

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri"]
FEATURES = ["leave_days", *[f"{d}_share" for d in WEEKDAYS], "avg_run_days", "cancel_rate", "bridge_share"]


def leave_features(leaves: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per employee: ACTIVE leave days, weekday mix, mean run length, cancellations, bridge days.

    Runs are consecutive ACTIVE dates, found with the gaps-and-islands trick
    (date minus its rank is constant along a run) inside each employee.
    """
    keyed = leaves.where(F.col("emp_id").isNotNull() & F.col("date").isNotNull())
    active = keyed.where(F.col("status") == ACTIVE).select("emp_id", "date").distinct()
    w = Window.partitionBy("emp_id").orderBy("date")
    runs = (active.withColumn("_island", F.date_sub("date", F.row_number().over(w) - 1))
            .groupBy("emp_id", "_island").agg(F.count(F.lit(1)).alias("_len"))
            .groupBy("emp_id").agg(F.avg("_len").alias("avg_run_days")))
    dow = F.dayofweek("date")
    mix = active.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("leave_days"),
        *[F.avg(F.when(dow == i + 2, 1.0).otherwise(0.0)).alias(f"{d}_share") for i, d in enumerate(WEEKDAYS)])
    cancels = keyed.groupBy("emp_id").agg(
        F.avg(F.when(F.col("status") == CANCELLED, 1.0).otherwise(0.0)).alias("cancel_rate"))
    bridges = (active.join(F.broadcast(bridge_days(holidays).withColumnRenamed("day", "date")), "date", "left_semi")
               .groupBy("emp_id").agg(F.count(F.lit(1)).alias("_bridges")))
    return (mix.join(runs, "emp_id", "left").join(cancels, "emp_id", "left").join(bridges, "emp_id", "left")
            .withColumn("bridge_share", F.coalesce(F.col("_bridges"), F.lit(0)) / F.col("leave_days"))
            .drop("_bridges").fillna(0.0, subset=["avg_run_days", "cancel_rate"]))


def leave_pattern_clusters(leaves: DataFrame, holidays: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of standardised leave features; ``unusual`` marks far members.

    A member is unusual when its distance to the centre exceeds the cluster's
    mean distance by three standard deviations.
    """
    spark = leaves.sparkSession
    # The clustering reads the features many times.
    feats = write_snapshot(leave_features(leaves, holidays), run_dir(spark, "leave_features"))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster").fit(scaled)
    centres = model.clusterCenters()
    centre_df = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centres)],
                                      "cluster int, _centre array<double>")
    x = vector_to_array("_x")
    dist = F.sqrt(F.aggregate(F.zip_with(x, F.col("_centre"), lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, v: acc + v))
    placed = (model.transform(scaled).join(F.broadcast(centre_df), "cluster")
              .withColumn("distance", dist))
    spread = placed.groupBy("cluster").agg(F.avg("distance").alias("_mu"),
                                           F.coalesce(F.stddev("distance"), F.lit(0.0)).alias("_sd"))
    return (placed.join(F.broadcast(spread), "cluster")
            .withColumn("unusual", F.col("distance") > F.col("_mu") + 3 * F.col("_sd"))
            .select("emp_id", F.col("cluster").cast("int"), *FEATURES, "distance", "unusual"))


def absence_forecast(spark: SparkSession, leaves: DataFrame, feed: DataFrame, holidays: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected absent employees per remaining working day of the year.

    Bookings already made are known.  To them come the late ones: as many as were
    booked, on average over past days of absence, at a shorter notice than there is left.
    Absences whose booking no feed row tells count as booked early.
    """
    valid = valid_rows(feed).where(F.col("status") == ACTIVE)
    booked_on = valid.groupBy("emp_id", "date").agg(F.min(utc_day_of_timestamp("file_time")).alias("_booked"))
    past = (leaves.where((F.col("status") == ACTIVE) & (F.col("date") <= F.lit(as_of)))
            .select("emp_id", "date").distinct().join(booked_on, ["emp_id", "date"], "left"))
    # Only days that the feed covers tell how late their absences were booked.
    covered = past.where(F.col("date") >= F.lit(feed.agg(F.min(utc_day_of_timestamp("file_time"))).first()[0]))
    by_notice = (covered.where("_booked is not null").groupBy(F.greatest(F.datediff("date", "_booked"), F.lit(0)).alias("_notice"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    past_days = covered.agg(F.countDistinct("date")).scalar()
    # One row for each number of days that can be left in a year.
    shorter = Window.orderBy("lead_days").rowsBetween(Window.unboundedPreceding, -1)
    leads = spark.range(367).select(F.col("id").cast("int").alias("lead_days"))
    late = (leads.join(by_notice, F.col("lead_days") == F.col("_notice"), "left")
            .select("lead_days", F.coalesce(F.try_divide(F.sum("_n").over(shorter), past_days), F.lit(0.0)).alias("late_bookings")))
    days = working_days_after(spark, holidays, as_of).withColumnRenamed("day", "date")
    booked = (leaves.where(F.col("status") == ACTIVE).join(F.broadcast(days), "date", "left_semi")
              .groupBy("date").agg(F.countDistinct("emp_id").alias("booked")))
    return (days.join(booked, "date", "left").withColumn("booked", F.coalesce("booked", F.lit(0)))
            .withColumn("lead_days", F.datediff("date", F.lit(as_of))).join(F.broadcast(late), "lead_days")
            .select(F.col("date").alias("day"), "booked", "lead_days", "late_bookings",
                    (F.col("booked") + F.col("late_bookings")).alias("expected_absent")))


def recent_strikes(flagged: DataFrame, as_of: dt.date, horizon_days: int = 30) -> DataFrame:
    """Flagged messages per sender in the ``horizon_days`` up to ``as_of`` (emp_id, flagged_recent)."""
    start = as_of - dt.timedelta(days=horizon_days)
    day = utc_day_of_timestamp("time_stamp")
    return (flagged.groupBy(F.col("sender_id").alias("emp_id"))
            .agg(F.count(F.when((day > F.lit(start)) & (day <= F.lit(as_of)), 1)).alias("flagged_recent")))


def strike_escalation_risk(ledger: DataFrame, recent: DataFrame, limit: int = 10,
                           horizon_days: int = 30) -> DataFrame:
    """Chance of reaching ``limit`` strikes within ``horizon_days``.

    Strikes are modelled as a Poisson process at the employee's rate over the
    last ``horizon_days`` (``recent`` from :func:`recent_strikes`); the risk
    is P(N >= remaining) for N ~ Poisson(rate * horizon), summed in closed
    form for the few remaining strikes.
    """
    base = (ledger.select("emp_id", "strike_count", "last_strike_date").join(recent, "emp_id", "left")
            .withColumn("flagged_recent", F.coalesce("flagged_recent", F.lit(0)))
            .withColumn("daily_rate", F.col("flagged_recent") / F.lit(horizon_days))
            .withColumn("remaining", F.greatest(F.lit(limit) - F.col("strike_count"), F.lit(0))))
    lam = F.col("daily_rate") * horizon_days
    # P(N < r) = sum_{i<r} e^-lam lam^i / i!, with r at most ``limit``.
    below = F.lit(0.0)
    for i in range(limit):
        term = F.exp(-lam) * F.pow(lam, F.lit(float(i))) / F.lit(float(_factorial(i)))
        below = below + F.when(F.col("remaining") > i, term).otherwise(0.0)
    risk = F.when(F.col("remaining") <= 0, F.lit(1.0)).otherwise(1.0 - below)
    band = F.when(risk >= 0.5, "high").when(risk >= 0.1, "medium").otherwise("low")
    return base.select("emp_id", "strike_count", "last_strike_date", "flagged_recent", "daily_rate",
                       F.round(risk, 6).alias("risk"), band.alias("band"))


def _factorial(n: int) -> int:
    out = 1
    for i in range(2, n + 1):
        out *= i
    return out
