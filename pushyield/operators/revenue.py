"""What revenue rows come to over time: by user cohort, at month close, and once late reports are in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushyield.config import RunConfig
from pushyield.functions.text import lower_text
from pushyield.operators.cells import REVENUE_TYPE
from pushyield.operators.keys import CELL, null_safe_join
from pushyield.operators.prepare import advertiser_allowlist
from pushyield.plans.merges import REVENUE_LINE, revenue_line_form
from pushyield.session import stored


def cohort_revenue(revenue: DataFrame, delivery: DataFrame, cfg: RunConfig) -> DataFrame:
    """Revenue per market, user cohort and day, with running totals (prepared facts of all dates).

    A day's revenue of a cell is split over the cohorts that the cell delivered
    to, in proportion to their deliveries.  Revenue of a cell without deliveries
    stays unattributed: its cohort is NULL.  All windows hold one row per cohort
    or day at most, so they grow with the calendar and not with traffic.
    """
    earned = revenue.select(F.col("date").alias("day"), *CELL, F.lit(None).cast("date").alias("userclass"),
                            F.coalesce("revenue", F.lit(0)).alias("revenue"), F.lit(None).cast("long").alias("receives"))
    # a row with an age bucket has a cohort, so a NULL cohort marks revenue
    served = advertiser_allowlist(delivery, cfg.advertisers).where(F.col("age_bucket").isNotNull()).select(
        F.col("business_date").alias("day"), *CELL, "userclass", F.lit(None).cast("decimal(19,4)").alias("revenue"), "receives")
    sums = (earned.unionByName(served).groupBy("day", *CELL, "userclass")
            .agg(F.sum("revenue").alias("revenue"), F.sum("receives").alias("receives"))
            .where(F.col("userclass").isNull() | (F.col("receives") > 0)))
    cell = Window.partitionBy("day", *CELL)
    credited = F.coalesce(F.col("cell_revenue").cast("double") * F.col("receives") / F.col("cell_receives"), F.lit(0.0))
    parts = (sums.withColumns({"cell_revenue": F.sum("revenue").over(cell), "cell_receives": F.sum("receives").over(cell)})
             .where(F.col("userclass").isNotNull() | F.col("cell_receives").isNull())
             .withColumn("part", F.when(F.col("userclass").isNull(), F.col("cell_revenue").cast("double")).otherwise(credited)))
    daily = (parts.groupBy("market", "userclass", "day")
             .agg(F.coalesce(F.sum("receives"), F.lit(0)).cast("long").alias("receives"), F.sum("part").alias("revenue")))
    so_far = Window.partitionBy("market", "userclass").orderBy("day")
    return daily.select("market", "userclass", "day", "receives", "revenue",
                        F.sum("receives").over(so_far).alias("receives_to_date"), F.sum("revenue").over(so_far).alias("revenue_to_date"))


def _amount(state: Column) -> Column:
    return F.coalesce(state["revenue"], F.lit(0)).cast(REVENUE_TYPE)


def revenue_month_close(revenue: DataFrame, close_days: int = 5) -> DataFrame:
    """Each network's revenue per month as booked at close, and what came later.

    A month closes at midnight ``close_days`` days after the first of the next
    one.  A line counts with its latest report before a moment, so one
    aggregation holds every line's state at close and now.
    """
    close = F.date_add(F.add_months(F.trunc("date", "month"), 1), close_days).cast("timestamp_ntz")
    report = F.struct("loaded_at", "revenue")
    lines = (revenue_line_form(revenue).groupBy(*REVENUE_LINE)
             .agg(F.max(F.when(F.col("loaded_at") < close, report)).alias("booked"), F.max(report).alias("final")))
    booked, final, late = _amount(F.col("booked")), _amount(F.col("final")), F.col("booked").isNull()
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(REVENUE_TYPE)
    return (lines.groupBy(F.trunc("date", "month").alias("month"), lower_text("revenuestream").alias("network"))
            .agg(F.count(F.lit(1)).alias("lines"), total(F.when(~late, booked)).alias("booked_revenue"),
                 total(F.when(late, final)).alias("late_revenue"), total(F.when(~late, final - booked)).alias("restated_revenue"),
                 total(final).alias("final_revenue")))


def revenue_completion(revenue: DataFrame, as_of: dt.date, category: str = "push", grown_days: int = 20) -> DataFrame:
    """What each network's recent days will come to, judged by how its earlier days grew.

    Every line's reports become changes of its amount by the number of days
    after its date.  Their sums per date and network are a small table, and
    every figure follows from it: what was known of a date k days on, and how
    much such sums grew from k to k + 1 days on all dates that old.
    """
    lines = revenue_line_form(revenue).where(F.col("category") == F.lit(category))
    seen = (F.datediff(F.to_date("loaded_at"), "date") + 1).alias("seen")
    reports = lines.groupBy(*REVENUE_LINE, seen).agg(F.max(F.struct("loaded_at", "revenue")).alias("state"))
    before = F.lag(_amount(F.col("state"))).over(Window.partitionBy(*REVENUE_LINE).orderBy("seen"))
    changes = (reports.withColumn("amount", _amount(F.col("state")) - F.coalesce(before, F.lit(0)))
               .groupBy("date", lower_text("revenuestream").alias("network"), "seen").agg(F.sum("amount").alias("amount")))
    # written once, as dates and networks read it
    changes = stored(changes, "revenue_changes").withColumn("age_days", F.datediff(F.lit(as_of), "date"))

    known = F.col("seen") <= F.col("age_days")
    dates = (changes.groupBy("date", "network", "age_days")
             .agg(F.sum(F.when(known, F.col("amount"))).cast(REVENUE_TYPE).alias("known_revenue"), F.sum("amount").cast(REVENUE_TYPE).alias("final_revenue"))
             .where((F.col("age_days") > 0) & F.col("known_revenue").isNotNull()))
    each = F.explode(F.sequence(F.lit(1), F.lit(grown_days))).alias("k")
    grown = (changes.select("network", "seen", "amount", "age_days", each).where((F.col("k") < F.col("age_days")) & (F.col("seen") <= F.col("k") + 1))
             .groupBy("network", "k").agg(F.sum(F.when(F.col("seen") <= F.col("k"), F.col("amount"))).cast("double").alias("was"), F.sum("amount").cast("double").alias("became"))
             .where(F.col("was") > 0).groupBy("network")
             .agg(F.map_from_entries(F.collect_list(F.struct("k", F.col("became") / F.col("was")))).alias("growth")))
    ahead = F.when(F.col("age_days") <= grown_days, F.sequence("age_days", F.lit(grown_days))).otherwise(F.array().cast("array<int>"))
    factor = F.aggregate(ahead, F.lit(1.0), lambda product, k: product * F.try_element_at("growth", k))
    return null_safe_join(dates, grown, ["network"]).select(
        "date", "network", "age_days", "known_revenue", (F.col("known_revenue").cast("double") * factor).alias("projected_revenue"), "final_revenue")
