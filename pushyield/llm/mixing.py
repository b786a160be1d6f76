"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Each of its documents is expected
in the mix a number of times that falls slowly with its length, so that a few
very long texts do not make up a source.  The whole copies are certain, and for
the remaining fraction, its inclusion chance, documents are drawn in the order of
their random odds divided by their inclusion odds; one that exceeds what is left
of the target is passed over, until no further one fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushyield.session import stored

#: A rank is a whole number of LEVELS * STEP_BITS bits; the cut is searched that many bits at a time.
STEP_BITS, LEVELS = 12, 3
BROADCAST_SOURCES = 100_000
#: A text of twice the length is expected 2 ** -LENGTH_POWER times as often.
LENGTH_POWER = 0.25


def word_count(text: str = "text") -> F.Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Target of each source: `share` times all words, dealt by weight, none above `most` times the source's own size.

    Sources take the weights in turn, in code point order with null last.  What
    a full source cannot take is shared by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_sources = {}, share * sum(sizes.values()), order
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / total > most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in full]
    return targets


def expected_copies(words: dict[int, int], target: float, most: float) -> list[float]:
    """Copies expected of a document in each length class (the binary logarithm of its words).

    They fall with LENGTH_POWER, never exceed `most`, and bring `words`, the
    source's words in each class, to the target.
    """
    falling = {k: 2.0 ** (-LENGTH_POWER * k) for k, n in words.items() if n}
    copies, left = [0.0] * (max(words, default=0) + 1), target
    while falling:
        factor = left / sum(words[k] * x for k, x in falling.items())
        full = [k for k, x in falling.items() if factor * x > most]
        for k in full or list(falling):
            copies[k] = most if full else factor * falling[k]
            left -= copies[k] * words[k]
            del falling[k]
    return copies


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """doc_id, size, source_size, target, taken (words the mix takes) and copies of every document.

    Sizes are words; a null text has none and is never taken, nor is a text
    without words.  What a source's taken words lack of its target is less than
    any document that was passed over.  A rerun takes the same documents.
    """
    spark = documents.sparkSession
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12).cast("double") + 0.5) / F.lit(2.0**52)
    sized = stored(documents.select("doc_id", "source", word_count().alias("size"), draw.alias("draw")), "mix")
    # one row for each source and length class reaches the driver
    length_class = F.length(F.bin("size")) - 1
    words: dict[str | None, dict[int, int]] = {}
    for source, k, size in sized.groupBy("source", length_class.alias("class")).agg(F.sum("size")).collect():
        words.setdefault(source, {})[k] = size
    sizes, shares = {source: sum(own.values()) for source, own in words.items()}, []
    for source, target in source_targets(sizes, weights, share, most).items():
        expected = expected_copies(words[source], target, most)
        whole = [int(x + 1e-9) for x in expected]
        certain = sum(n * whole[k] for k, n in words[source].items())
        shares.append((source, sizes[source], target, whole, [max(0.0, x - n) for x, n in zip(expected, whole)], target - certain))
    plan = spark.createDataFrame(shares, "key string, source_size long, target double, wholes array<int>, inclusions array<double>, rest double")
    odds = (F.col("draw") / (1 - F.col("draw"))) / (F.col("inclusion") / (1 - F.col("inclusion")))
    rank = F.when(F.col("inclusion") > 0, F.floor(odds / (1 + odds) * 2.0 ** (STEP_BITS * LEVELS)))
    own = {"whole": F.get("wholes", length_class), "inclusion": F.get("inclusions", length_class)}
    ranked = _with_source(sized, plan).withColumns(own).drop("wholes", "inclusions").withColumn("rank", rank)
    cut = _with_source(ranked, _ranges(ranked, {row[0]: row[5] for row in shares}))
    drawn = F.coalesce(F.exists("ranges", lambda x: (F.col("rank") < x["end"]) & _fits(x["start"], x["left"])), F.lit(False))
    copies = F.col("whole") + drawn.cast("int")
    return cut.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of each row's source; up to BROADCAST_SOURCES of them go to every task, so no source's rows meet in one."""
    small = sources.count() <= BROADCAST_SOURCES
    return rows.join(F.broadcast(sources) if small else sources, F.col("source").eqNullSafe(F.col("key"))).drop("key")


def _fits(start: F.Column, left: F.Column) -> F.Column:
    """Whether a document comes from `start` on and holds at most `left` words; only the first range takes those without words."""
    return (F.col("rank") >= start) & (F.col("size") <= left) & ((F.col("size") > 0) | (start == 0))


def _ranges(ranked: DataFrame, wanted: dict[str | None, float]) -> DataFrame:
    """Ranges of ranks whose documents, up to a size, are drawn to reach each source's wanted number of words.

    A range ends before the document that exceeds what is left; the next one
    starts there, with only the documents that still fit.  Ranks are summed in
    steps, so that no task sorts a source's documents; each level looks only
    into the step that holds the end.
    """
    create, ranges = ranked.sparkSession.createDataFrame, {source: [] for source in wanted}
    unfilled = [(source, 0, float(words)) for source, words in wanted.items() if words >= 1]
    while unfilled:
        ends = [(*row, 0, 0.0) for row in unfilled]
        for level in reversed(range(LEVELS)):
            sources = create(ends, "key string, start long, left double, step long, before double")
            inside = _with_source(ranked.select("source", "size", "rank"), sources).where(
                _fits(F.col("start"), F.col("left")) & (F.shiftright("rank", STEP_BITS * (level + 1)) == F.col("step")))
            steps = inside.groupBy("source", "before", "left", F.shiftright("rank", STEP_BITS * level).alias("at")).agg(F.sum("size").alias("words"))
            through = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("at"))
            found = steps.withColumn("through", through).where("through > left").groupBy("source").agg(
                F.min(F.struct("at", (F.col("through") - F.col("words")).alias("before"))).alias("end"))
            next_ends = {row["source"]: row["end"] for row in found.collect()}
            for source, start, left, *_ in ends:
                if source not in next_ends:  # all that fit are drawn
                    ranges[source].append((start, 1 << STEP_BITS * LEVELS, left))
            ends = [(source, start, left, *next_ends[source]) for source, start, left, *_ in ends if source in next_ends]
            if not ends:
                break
        for source, start, left, end, _ in ends:
            ranges[source].append((start, end, left))
        # documents of equal rank that only fit one by one are passed over together
        unfilled = [(source, end + (end == start), left - before) for source, start, left, end, before in ends if left - before >= 1]
    return create(list(ranges.items()), "key string, ranges array<struct<start: long, end: long, left: double>>")
