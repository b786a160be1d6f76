"""The two age-bucket lookups: validation and size-checked joins.

Revenue finds its user-age bucket from the placement that earned it
(``widget_buckets`` on network and widget id); deliveries find theirs from
the cohort age in days (``age_ranges``, half-open ``[lo_days, hi_days)``).
Both lookups must be checked before a run: a duplicate placement key or two
overlapping ranges would silently multiply fact rows in the joins.

The range lookup is joined as an equi-join on a coarse day bin plus the range
condition, never as a nested-loop join, so the join stays a hash join however
many ranges there are.  Each lookup is broadcast only when its counted size is
under the configured bound; above it Spark shuffles both sides instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushyield.functions.text import fold

# Width in days of the bins the range join hashes on.
RANGE_BIN_DAYS = 1024
# Lookups up to this many (binned) rows are broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


ALL_PROBLEMS = ("duplicate_widget", "empty_range", "overlap", "unknown_label")


class LookupError_(ValueError):
    """Raised when a lookup would multiply or lose fact rows."""


def _range_bins(ranges: DataFrame, bin_days: int) -> DataFrame:
    """One row per range and day bin it touches (empty ranges dropped)."""
    lo_bin = F.floor(F.col("lo_days") / F.lit(bin_days)).cast("long")
    hi_bin = F.floor((F.col("hi_days") - F.lit(1)) / F.lit(bin_days)).cast("long")
    return (ranges.where(F.col("lo_days") < F.col("hi_days"))
            .select("lo_days", "hi_days", "age_bucket",
                    F.explode(F.sequence(lo_bin, hi_bin)).alias("day_bin")))


def lookup_violations(widget_buckets: DataFrame, age_ranges: DataFrame,
                      bin_days: int = RANGE_BIN_DAYS) -> DataFrame:
    """Every problem in the two lookups, one row each: (lookup, problem, item, rows).

    duplicate_widget  a placement key, compared right-trimmed and ignoring case,
                      on more than one row; item is network/widget of its
                      alphabetically first stored row.
    empty_range       lo_days >= hi_days; item is lo_days.
    overlap           two ranges sharing a day, once per pair; item is their
                      lo_days joined by '/', lower first.
    unknown_label     a placement label missing from the ranges; rows counts
                      the placements carrying it.
    """
    dup = (widget_buckets
           .groupBy(fold("revenuestream").alias("k_rs"), fold("widget_id").alias("k_w"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.min(F.struct("revenuestream", "widget_id")).alias("first"))
           .where(F.col("rows") > 1)
           .select(F.lit("widget_buckets").alias("lookup"), F.lit("duplicate_widget").alias("problem"),
                   F.concat_ws("/", F.col("first.revenuestream"), F.col("first.widget_id")).alias("item"),
                   F.col("rows")))

    empty = (age_ranges.where(~(F.col("lo_days") < F.col("hi_days")))
             .groupBy("lo_days").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit("age_ranges").alias("lookup"), F.lit("empty_range").alias("problem"),
                     F.col("lo_days").cast("string").alias("item"), F.col("rows")))

    copies = age_ranges.groupBy("lo_days", "hi_days", "age_bucket").agg(F.count(F.lit(1)).alias("copies"))
    bins = _range_bins(age_ranges.distinct(), bin_days)
    a = bins.select(*[F.col(c).alias("a_" + c) for c in bins.columns])
    b = bins.select(*[F.col(c).alias("b_" + c) for c in bins.columns])
    a_key = F.struct("a_lo_days", "a_hi_days", "a_age_bucket")
    b_key = F.struct("b_lo_days", "b_hi_days", "b_age_bucket")
    pairs = (a.join(b, (F.col("a_day_bin") == F.col("b_day_bin"))
                    & (F.col("a_lo_days") < F.col("b_hi_days"))
                    & (F.col("b_lo_days") < F.col("a_hi_days"))
                    & (a_key <= b_key))
             .select("a_lo_days", "a_hi_days", "a_age_bucket", "b_lo_days", "b_hi_days", "b_age_bucket")
             .distinct())
    for side in ("a", "b"):
        pairs = pairs.join(copies.select(*[F.col(c).alias(f"{side}_{c}") for c in copies.columns]),
                           [f"{side}_lo_days", f"{side}_hi_days", f"{side}_age_bucket"])
    # a range stored n times overlaps itself in n * (n - 1) / 2 pairs
    times = F.when(a_key == b_key, F.expr("a_copies * (a_copies - 1) div 2")).otherwise(F.col("a_copies") * F.col("b_copies"))
    pairs = pairs.withColumn("times", times).where("times > 0").withColumn("pair", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
    overlap = pairs.select(
        F.lit("age_ranges").alias("lookup"), F.lit("overlap").alias("problem"),
        F.concat_ws("/", F.least("a_lo_days", "b_lo_days").cast("string"),
                    F.greatest("a_lo_days", "b_lo_days").cast("string")).alias("item"),
        F.lit(2).cast("long").alias("rows"))

    labels = age_ranges.select("age_bucket").distinct()
    unknown = (widget_buckets.join(labels, "age_bucket", "left_anti")
               .groupBy("age_bucket").agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit("widget_buckets").alias("lookup"), F.lit("unknown_label").alias("problem"),
                       F.col("age_bucket").alias("item"), F.col("rows")))
    return dup.unionByName(empty).unionByName(overlap).unionByName(unknown)


@dataclass(frozen=True)
class CheckedLookups:
    """Lookups that passed validation, with their counted sizes."""

    widget_buckets: DataFrame
    age_ranges: DataFrame
    widget_rows: int
    range_bin_rows: int
    bin_days: int = RANGE_BIN_DAYS
    broadcast_max_rows: int = BROADCAST_MAX_ROWS

    def widget_side(self) -> DataFrame:
        side = self.widget_buckets.select(fold("revenuestream").alias("_k_rs"), fold("widget_id").alias("_k_w"),
                                          F.col("age_bucket").alias("_bucket"))
        return F.broadcast(side) if self.widget_rows <= self.broadcast_max_rows else side

    def range_side(self) -> DataFrame:
        side = _range_bins(self.age_ranges, self.bin_days).select(
            F.col("day_bin").alias("_bin"), F.col("lo_days").alias("_lo"), F.col("hi_days").alias("_hi"),
            F.col("age_bucket").alias("_range_bucket"))
        return F.broadcast(side) if self.range_bin_rows <= self.broadcast_max_rows else side


# Lookups that passed validation in this process, by fingerprint.
_PASSED: dict[tuple, tuple[int, int]] = {}


def _fingerprint(df: DataFrame) -> tuple:
    """The lookup's plan hash plus size and modification time of each of its
    files, so a rewritten file is checked again."""
    stamps = []
    files = df.inputFiles()
    if files:
        sc = df.sparkSession.sparkContext
        conf = sc._jsc.hadoopConfiguration()
        for f in sorted(files):
            path = sc._jvm.org.apache.hadoop.fs.Path(f)
            status = path.getFileSystem(conf).getFileStatus(path)
            stamps.append((f, status.getLen(), status.getModificationTime()))
    return df.semanticHash(), tuple(stamps)


def check_lookups(widget_buckets: DataFrame, age_ranges: DataFrame,
                  fatal_problems: tuple[str, ...] = ALL_PROBLEMS,
                  bin_days: int = RANGE_BIN_DAYS,
                  broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> CheckedLookups:
    """Validate the lookups in one small job and count their sizes.

    Raises LookupError_ on any problem: duplicate placement keys and overlapping
    ranges multiply fact rows in the bucket joins, empty ranges and unknown
    labels lose or split them.  A check that
    passed is remembered for unchanged lookup files in this process.
    """
    key = (_fingerprint(widget_buckets), _fingerprint(age_ranges), tuple(fatal_problems), bin_days)
    if key in _PASSED:
        widget_rows, bin_rows = _PASSED[key]
        return CheckedLookups(widget_buckets, age_ranges, widget_rows, bin_rows, bin_days, broadcast_max_rows)
    viol = lookup_violations(widget_buckets, age_ranges, bin_days)
    fatal = viol.where(F.col("problem").isin(list(fatal_problems)))
    stats = (fatal.select(F.lit("fatal").alias("k"), F.lit(1).cast("long").alias("v"))
             .unionByName(widget_buckets.select(F.lit("widget_rows").alias("k"), F.lit(1).cast("long").alias("v")))
             .unionByName(_range_bins(age_ranges, bin_days).select(F.lit("bin_rows").alias("k"),
                                                                   F.lit(1).cast("long").alias("v")))
             .groupBy("k").agg(F.sum("v").alias("v")))
    counts = {r["k"]: r["v"] for r in stats.collect()}
    if counts.get("fatal", 0):
        sample = [tuple(r) for r in fatal.limit(10).collect()]
        raise LookupError_(f"age-bucket lookups are invalid ({counts['fatal']} problems), e.g. {sample}")
    _PASSED[key] = (counts.get("widget_rows", 0), counts.get("bin_rows", 0))
    return CheckedLookups(widget_buckets, age_ranges, counts.get("widget_rows", 0),
                          counts.get("bin_rows", 0), bin_days, broadcast_max_rows)


def attach_widget_bucket(revenue: DataFrame, lookups: CheckedLookups) -> DataFrame:
    """Left-join each revenue row to its placement's age bucket (NULL when
    the placement is unknown).  Keys compare right-trimmed, ignoring case."""
    side = lookups.widget_side()
    keyed = revenue.withColumns({"_k_rs": fold("revenuestream"), "_k_w": fold("widget_id")})
    joined = keyed.join(side, ["_k_rs", "_k_w"], "left")
    return joined.select(*[c for c in revenue.columns if c != "age_bucket"], F.col("_bucket").alias("age_bucket"))


def attach_age_bucket(delivery: DataFrame, lookups: CheckedLookups, age_col: str = "age_days") -> DataFrame:
    """Left-join each delivery row to the range holding its cohort age."""
    side = lookups.range_side()
    keyed = delivery.withColumn("_bin", F.floor(F.col(age_col) / F.lit(lookups.bin_days)).cast("long"))
    cond = ((keyed["_bin"] == side["_bin"]) & (keyed[age_col] >= side["_lo"]) & (keyed[age_col] < side["_hi"]))
    joined = keyed.join(side, cond, "left")
    return joined.select(*[keyed[c] for c in delivery.columns if c != "age_bucket"],
                         side["_range_bucket"].alias("age_bucket"))
