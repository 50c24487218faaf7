"""Mix data sources using weights that vary during training.

A source's *schedule* is an array of weights at evenly spaced times from the start to the end of training, linearly
interpolated. Its total area is the source's overall weight, and the cumulative area up to a given time determines how
much of the source's target should be sampled by then. Inverting the cumulative area gives each document's read time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.functions.values import typed_literal
from holdfast.llm.frames import (
    WORD_PATTERN,
    deduplicate_by_key,
    compute_num_partitions,
    materialize,
)
from holdfast.operators.ranking import with_position, with_running_totals
from holdfast.operators.skew import join_group_values

WORDS_PER_PARTITION = 4_000_000


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, source, size`` in words (0 for null text), deduplicating by id and dropping null ids."""
    size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    return materialize(
        deduplicate_by_key(docs, "text", "source").select(
            "doc_id", "source", size.alias("size")
        )
    )


def assign_schedules_round_robin(
    sizes: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return ``source, schedule``, assigning ``schedules`` round-robin to sources in code-point order, null last."""
    sources = with_position(
        sizes.select(_null_safe_source_key(), "source").distinct(), ["source_key"]
    )
    index = (col("position") % len(schedules)).cast("int")
    return sources.select(
        "source",
        get(typed_literal(schedules, "array<array<double>>"), index).alias("schedule"),
    )


def compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, fraction: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return ``source, documents, source_size, schedule, target``, where ``target`` is the number of words to sample.

    A budget of ``fraction`` of all words is split among the sources by overall weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight. Null is treated as a regular
    source. A source without a schedule has zero weight, a single-weight schedule is constant, and null or negative
    weights count as 0.
    """
    clamped = transform(
        "schedule",
        lambda weight: greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0)),
    )
    source_schedules = (
        schedules.select(_null_safe_source_key(), clamped.alias("given"))
        .groupBy("source_key")
        .agg(F.max("given").alias("s"))
    )
    schedule = when(array_size("s") > 1, col("s")).otherwise(
        array_repeat(zeroifnull(get("s", 0)), 2)
    )
    sources = materialize(
        sizes.groupBy(_null_safe_source_key(), "source")
        .agg(
            count("*").alias("documents"),
            zeroifnull(F.sum("size")).alias("source_size"),
        )
        .join(source_schedules, "source_key", "left")
        .withColumn("schedule", schedule)
        .withColumns(
            {
                "weight": element_at(_cumulative_schedule_areas(), -1),
                "cap": col("source_size") * max_epochs,
            }
        )
    )

    # Water-filling: sources reach their caps in order of cap / weight. For each source, assuming that all earlier ones
    # are capped gives a lower bound on words per unit weight. One of these bounds is exact, so take the maximum.
    weighted = sources.filter(col("weight") > 0).withColumn(
        "full_at", col("cap") / col("weight")
    )
    running_totals = with_running_totals(
        weighted, ["full_at", "source_key"], ["cap", "weight"]
    )
    budget = fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    remaining_budget = budget - (col("cap_through") - col("cap"))
    following_weight = greatest(col("weight_total") - col("weight_through"), lit(0.0))
    words_per_weight = (
        running_totals.agg(
            F.max(remaining_budget / (following_weight + col("weight")))
        ).first()[0]
        or 0.0
    )
    target = least(words_per_weight * col("weight"), col("cap").cast("double"))
    return sources.select(
        "source", "documents", "source_size", "schedule", target.alias("target")
    )


def join_source_targets(
    sizes: DataFrame, targets: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` from ``targets`` by source. With many sources, use a shuffle join that salts the large ones."""
    values = targets.select(_null_safe_source_key(), "documents", *columns)
    joined = join_group_values(
        sizes.select("*", _null_safe_source_key()),
        values,
        ["source_key"],
        "documents",
        values.count(),
    )
    return joined.select(*sizes.columns, *columns)


def build_curriculum(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``doc_id, source, size, epoch, time, position``, with one row for each time a document is read.

    Each source's documents are read in the same seeded random order every epoch, as long as a document's midpoint
    falls within the target, so the total is off by at most half a document. ``time`` ranges from 0 to 1, and
    ``position`` is the zero-based row number in time order, computed by a range sort. Empty documents are excluded.
    """
    shuffled = sizes.filter(col("size") > 0).select(
        "doc_id",
        "source",
        "size",
        _null_safe_source_key(),
        xxhash64("doc_id", lit(seed)).alias("draw"),
    )
    running_totals = with_running_totals(
        shuffled, ["draw", "doc_id"], ["size"], ["source_key"]
    )
    midpoint = col("epoch") * col("size_total") + col("size_through") - col("size") / 2
    reads = (
        join_source_targets(
            running_totals.drop("source_key"), targets, "schedule", "target"
        )
        .withColumn(
            "epoch",
            explode(sequence(lit(0), (col("target") / col("size_total")).cast("int"))),
        )
        .filter(midpoint < col("target"))
        .withColumn("areas", _cumulative_schedule_areas())
        .withColumn("due", midpoint / col("target") * element_at("areas", -1))
        .withColumn(
            "segment", F.size(F.filter("areas", lambda area: area < col("due"))) - 1
        )
    )
    timed_reads = materialize(
        reads.select(
            "doc_id", "source", "size", "epoch", _solve_schedule_time().alias("time")
        )
    )
    return with_position(timed_reads, ["time", "doc_id", "epoch"])


def sort_by_training_position(
    docs: DataFrame, curriculum: DataFrame, range_words: int = WORDS_PER_PARTITION
) -> DataFrame:
    """Repeat and order the rows of ``docs`` according to the output of :func:`build_curriculum`, keeping all columns.

    Positions are contiguous, so the sort needs no sampling pass over the texts to find range boundaries. Each range is
    one partition of about ``range_words`` words, regardless of corpus size. Documents are deduplicated by id, and
    null ids are dropped.
    """
    curriculum = materialize(curriculum.select("doc_id", "size", "position"))
    num_rows, num_words = curriculum.agg(count("*"), zeroifnull(F.sum("size"))).first()
    num_partitions = compute_num_partitions(num_words, range_words)
    unique_docs = deduplicate_by_key(
        docs, "text", *(name for name in docs.columns if name not in ("doc_id", "text"))
    )
    return (
        unique_docs.select(
            "doc_id", struct(*(f"`{name}`" for name in docs.columns)).alias("row")
        )
        .repartition(num_partitions, "doc_id")
        .join(
            curriculum.drop("size")
            .repartition(num_partitions, "doc_id")
            .hint("shuffle_hash"),
            "doc_id",
        )
        .repartitionById(
            num_partitions,
            expr(
                f"int(position div {compute_num_partitions(num_rows, num_partitions)})"
            ),
        )
        .sortWithinPartitions("position")
        .select("row.*")
    )


def _null_safe_source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts the null source last."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("~")).alias(
        "source_key"
    )


def _cumulative_schedule_areas() -> Column:
    """Return the cumulative area under ``schedule`` at each of its points, using the trapezoidal rule."""
    num_segments = F.size("schedule") - 1

    def append_area(areas: Column, index: Column) -> Column:
        segment_area = (get("schedule", index - 1) + get("schedule", index)) / (
            2 * num_segments
        )
        return array_append(areas, element_at(areas, -1) + segment_area)

    return aggregate(
        sequence(lit(1), num_segments),
        typed_literal([0.0], "array<double>"),
        append_area,
    )


def _solve_schedule_time() -> Column:
    """Solve for the time when the cumulative area reaches ``due``, using a quadratic formula valid at zero slope."""
    segment = col("segment")
    num_segments = F.size("schedule") - 1
    start = get("schedule", segment)
    end = get("schedule", segment + 1)
    remaining_area = (col("due") - get("areas", segment)) * num_segments
    weight_at_time = sqrt(
        greatest(start * start + 2 * (end - start) * remaining_area, lit(0.0))
    )
    return (
        segment + least(2 * remaining_area / (start + weight_at_time), lit(1.0))
    ) / num_segments
