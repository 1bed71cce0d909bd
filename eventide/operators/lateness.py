"""What an append-mode window count emits, keeps in state or drops, per arrival tick.

A feed that arrives in ticks (``batch_no``) and is streamed one tick per
micro-batch behaves as follows under Spark's event-time watermark with delay
``d`` and tumbling windows:

* ``M(b)``: greatest event time seen in micro-batches ``0..b``, truncated to
  the millisecond, minus ``d``; it never moves back.
* During micro-batch ``b`` the watermark in force is ``W(b) = M(b-1)``: state
  whose window ends at or before it is emitted and evicted.
* A row of micro-batch ``b`` is dropped as late when its window ends at or
  before ``M(b-2)`` (the late-row filter trails eviction by one batch), so
  micro-batches 0 and 1 drop nothing.
* At the end a closing micro-batch without data emits every window that ends
  at or before ``M(last)``; later windows stay in state.

These functions compute all of that from the data with batch DataFrame
operations, so the numbers a streaming job would produce (or did produce) can
be reported, audited and reconciled at any size. The per-tick summary has one
row per arrival tick; written once, it is small enough for Spark to broadcast,
so the rows themselves are not shuffled to attach their tick's watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.windows import duration_us, truncate_ms, window_end, window_start


def tick_marks(
    rows: DataFrame,
    tick_col: str = "batch_no",
    time_col: str = "event_time",
    delay: str = "10 minutes",
    inputs: list[Column] | None = None,
) -> DataFrame:
    """One row per arrival tick present in ``rows``, in tick order.

    Columns: ``tick``, ``tick_idx`` (0-based micro-batch number), ``n_rows``,
    ``mark`` = M(b), ``watermark`` = W(b) = M(b-1), ``drop_cutoff`` = M(b-2),
    ``final_mark`` = M(last).

    ``inputs`` lists, for a watermark declared on several inputs, a condition
    selecting the rows of each input; each input's own mark is tracked and
    the global mark is the smallest among inputs that have seen rows, never
    moving back. The default is one input holding every row (a watermark
    after the union). A single condition models a watermark on one input only.

    Rows without a tick form no micro-batch of their own. The running maxima
    are windows over this per-tick summary, whose size is the number of
    arrival ticks, not the number of rows.
    """
    inputs = inputs if inputs is not None else [F.lit(True)]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, cond in enumerate(inputs):
        aggs.append(F.max(F.when(cond, F.col(time_col))).alias(f"_mx{i}"))
    per_tick = rows.where(F.col(tick_col).isNotNull()).groupBy(F.col(tick_col).alias("tick")).agg(*aggs)

    running = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = Window.orderBy("tick")
    everything = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    delay_us = duration_us(delay)

    seen = [F.max(f"_mx{i}").over(running) for i in range(len(inputs))]
    slowest = seen[0] if len(seen) == 1 else F.least(*seen)
    candidate = F.timestamp_micros(F.unix_micros(truncate_ms(slowest)) - F.lit(delay_us))
    marks = per_tick.select("tick", "n_rows", candidate.alias("_cand"))
    marks = marks.select(
        "tick",
        "n_rows",
        (F.row_number().over(ordered) - 1).alias("tick_idx"),
        F.max("_cand").over(running).alias("mark"),
    )
    return marks.select(
        "tick",
        "tick_idx",
        "n_rows",
        "mark",
        F.lag("mark", 1).over(ordered).alias("watermark"),
        F.lag("mark", 2).over(ordered).alias("drop_cutoff"),
        F.max("mark").over(everything).alias("final_mark"),
    )


def tag_rows(
    rows: DataFrame,
    marks: DataFrame,
    tick_col: str = "batch_no",
    time_col: str = "event_time",
    width: str = "1 minute",
) -> DataFrame:
    """Attach each row's window and fate under the per-tick rules.

    Adds ``tick_idx``, ``watermark``, ``drop_cutoff``, ``final_mark``,
    ``window_start``, ``window_end`` and the booleans ``has_time``,
    ``dropped`` (late on arrival), ``emitted`` (kept and finalised) and
    ``open`` (kept but still in state at the end).
    """
    extra = [c for c in ("delay_minutes",) if c in marks.columns]
    m = marks.select(
        F.col("tick").alias("_tick"), "tick_idx", "watermark", "drop_cutoff", "final_mark", *extra
    )
    tagged = rows.join(m, F.col(tick_col) == F.col("_tick"), "left")
    tagged = tagged.drop("_tick")
    start = window_start(time_col, width)
    tagged = tagged.withColumn("window_start", start).withColumn("window_end", window_end("window_start", width))
    has_time = F.col(time_col).isNotNull()
    dropped = has_time & F.coalesce(F.col("window_end") <= F.col("drop_cutoff"), F.lit(False))
    kept = has_time & ~dropped
    closed = F.coalesce(F.col("window_end") <= F.col("final_mark"), F.lit(False))
    return (
        tagged.withColumn("has_time", has_time)
        .withColumn("dropped", dropped)
        .withColumn("emitted", kept & closed)
        .withColumn("open", kept & ~closed)
    )


def emitted_counts(tagged: DataFrame, keys: tuple[str, ...] = ("id",), count_col: str = "n_events") -> DataFrame:
    """Finalised counts: one row per window and key that append mode emits."""
    return (
        tagged.where("emitted")
        .groupBy("window_start", *keys)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def open_counts(tagged: DataFrame, keys: tuple[str, ...] = ("id",), count_col: str = "n_events") -> DataFrame:
    """Counts still held in state at the end: kept rows of windows not yet closed."""
    return (
        tagged.where("open")
        .groupBy("window_start", *keys)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def lateness_per_tick(tagged: DataFrame, marks: DataFrame) -> DataFrame:
    """Per tick: watermark in force, rows read and rows dropped as late."""
    per_tick = tagged.groupBy(F.col("tick_idx").alias("_idx")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("dropped"), 1)).alias("n_dropped"),
    )
    m = marks.select("tick", "tick_idx", "watermark")
    return (
        m.join(per_tick, m["tick_idx"] == per_tick["_idx"], "left")
        .select(
            F.col("tick").alias("batch_no"),
            "watermark",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
        )
    )


def _keys_entering(tagged: DataFrame, where: Column, keys: tuple[str, ...]) -> DataFrame:
    """Distinct (window, key) with the first tick a qualifying row arrived."""
    return (
        tagged.where(where)
        .groupBy("window_start", "window_end", *keys)
        .agg(F.min("tick_idx").alias("enter"))
    )


def _running_state(deltas: DataFrame, marks: DataFrame) -> DataFrame:
    """Turn per-tick +/- key counts into state size after every tick."""
    per_idx = deltas.groupBy("idx").agg(F.sum("delta").alias("delta"))
    running = Window.orderBy("tick_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        marks.select("tick", "tick_idx")
        .join(per_idx, marks["tick_idx"] == per_idx["idx"], "left")
        .select(
            F.col("tick").alias("batch_no"),
            F.coalesce(F.sum(F.coalesce("delta", F.lit(0))).over(running), F.lit(0))
            .cast("bigint")
            .alias("state_rows"),
        )
    )


def complete_state_growth(tagged: DataFrame, marks: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Keys held in complete-mode state after each tick: nothing is evicted."""
    entering = _keys_entering(tagged, F.col("has_time"), keys)
    deltas = entering.select(F.col("enter").alias("idx"), F.lit(1).alias("delta"))
    return _running_state(deltas, marks)


def append_state_growth(tagged: DataFrame, marks: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Keys held in append-mode state after each tick.

    A key enters at the first tick one of its rows is kept and leaves at the
    first tick whose watermark in force reaches its window end. The leaving
    tick of each window end comes from a sorted pass over the small set of
    distinct window ends and per-tick watermarks, so no key is paired with
    every tick.
    """
    entering = _keys_entering(tagged, ~F.col("dropped") & F.col("has_time"), keys)
    ends = entering.select(F.col("window_end").alias("value")).distinct().select(
        "value", F.lit(0).alias("kind"), F.lit(None).cast("int").alias("idx")
    )
    marks_w = marks.where(F.col("watermark").isNotNull()).select(
        F.col("watermark").alias("value"), F.lit(1).alias("kind"), F.col("tick_idx").cast("int").alias("idx")
    )
    following = Window.orderBy("value", "kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    leave = (
        ends.unionByName(marks_w)
        .select("value", "kind", F.min("idx").over(following).alias("leave"))
        .where(F.col("kind") == 0)
        .select(F.col("value").alias("_end"), "leave")
    )
    keyed = entering.join(leave, F.col("window_end") == F.col("_end"), "left")
    live = keyed.where(F.col("leave").isNull() | (F.col("leave") > F.col("enter")))
    deltas = live.select(F.col("enter").alias("idx"), F.lit(1).alias("delta")).unionByName(
        live.where(F.col("leave").isNotNull()).select(F.col("leave").alias("idx"), F.lit(-1).alias("delta"))
    )
    return _running_state(deltas, marks)


def accounting(tagged: DataFrame) -> DataFrame:
    """One row: rows read, rows without time, emitted, still open and dropped."""
    return tagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~F.col("has_time"), 1)).alias("n_null_time"),
        F.count(F.when(F.col("emitted"), 1)).alias("n_emitted"),
        F.count(F.when(F.col("open"), 1)).alias("n_open"),
        F.count(F.when(F.col("dropped"), 1)).alias("n_dropped"),
    )


def loss_per_window(tagged: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Per window and key with a timed row: all rows, emitted, dropped and open."""
    return (
        tagged.where("has_time")
        .groupBy("window_start", *keys)
        .agg(
            F.count(F.lit(1)).alias("n_all"),
            F.count(F.when(F.col("emitted"), 1)).alias("n_emitted"),
            F.count(F.when(F.col("dropped"), 1)).alias("n_dropped"),
            F.count(F.when(F.col("open"), 1)).alias("n_open"),
        )
    )


def tick_windows(
    rows: DataFrame, tick_col: str = "batch_no", time_col: str = "event_time", width: str = "1 minute"
) -> DataFrame:
    """Rows per arrival tick and window: their number ``n`` and, under the time column's name, the newest time.

    All rows of a tick and window share one fate under any watermark, so this
    summary stands for them. Rows without a time form a window of their own.
    """
    return (
        rows.groupBy(tick_col, window_start(time_col, width).alias("_window"))
        .agg(F.count(F.lit(1)).alias("n"), F.max(time_col).alias(time_col))
        .drop("_window")
    )


def delay_tradeoff(
    windows: DataFrame,
    delays: list[str],
    tick_col: str = "batch_no",
    time_col: str = "event_time",
    width: str = "1 minute",
) -> DataFrame:
    """For each candidate watermark delay: rows dropped as late, emitted and left open.

    A short delay closes windows early and drops more late rows; a long one
    drops fewer but keeps more windows open in state. ``windows`` is the
    summary that :func:`tick_windows` makes, preferably written, since the
    marks of every delay are derived from it; only its rows, not the events,
    meet one mark per delay.
    """
    parts = None
    for d in delays:
        m = tick_marks(windows, tick_col, time_col, d).select(
            F.lit(duration_us(d) // 60_000_000).cast("bigint").alias("delay_minutes"),
            "tick",
            "tick_idx",
            "watermark",
            "drop_cutoff",
            "final_mark",
        )
        parts = m if parts is None else parts.unionByName(m)
    tagged = tag_rows(windows, parts, tick_col, time_col, width)

    def total(fate: str) -> Column:
        return F.sum(F.when(F.col(fate), F.col("n")).otherwise(0)).alias(f"n_{fate}")

    return tagged.groupBy("delay_minutes").agg(
        F.sum("n").alias("n_rows"), total("dropped"), total("emitted"), total("open")
    )
