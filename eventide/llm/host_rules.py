"""Quality rules judged per host.

Each document is measured by a few rules on its whole text. A host's failure
rate is shrunk towards the corpus by a beta prior fitted to all hosts, so a
host with few documents is not condemned by one failure, and the verdict on
the host applies to each of its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import words

SYMBOLS = b"#*$%&|<>"
RULE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_NO_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))


def repeated_words(found: list[bytes], window: int) -> int:
    """Words inside runs of ``window`` words that occur at least twice in the text, the first run included."""
    n = len(found)
    if n <= window:
        return 0
    last = {w: i for i, w in enumerate(found)}
    codes = np.fromiter(map(last.__getitem__, found), np.int64, n)
    pairs = codes[:-1] * n + codes[1:]
    order = np.argsort(pairs, kind="stable")
    same = np.diff(pairs[order]) == 0
    repeated = np.zeros(n - 1, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    # A run can only repeat where each of its word pairs does.
    sums = np.concatenate(([0], np.cumsum(repeated)))
    starts = np.flatnonzero(sums[window - 1 :] - sums[: -(window - 1)] == window - 1)
    if not len(starts):
        return 0
    runs = np.lib.stride_tricks.sliding_window_view(codes, window)[starts]
    _, group, counts = np.unique(runs, axis=0, return_inverse=True, return_counts=True)
    starts = starts[counts[group.ravel()] > 1]
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(steps)))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split("\n")
    if len(lines) == len(set(lines)):
        return 0
    filled = [line for line in lines if words(line)]
    return len(filled) - len(set(filled))


def measure(text: str | None, window: int = 8) -> tuple[int, int, int, int, int]:
    """The values of ``RULE_COLUMNS`` for one text."""
    if not text:
        return 0, 0, 0, 0, 0
    found = words(text)
    data = text.encode("utf-8", "surrogatepass")
    blanks = len(data) - sum(map(len, found))
    symbols = len(data.translate(None, _NO_SYMBOLS))
    return len(found), len(text) - blanks, symbols, repeated_lines(text), repeated_words(found, window)


def with_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the rule columns and ``base_failed``.

    A document fails with fewer than 20 words, or with more than 30% of its
    words in repeated runs. A null text has no words and fails. Existing
    columns of these names are replaced.
    """

    @F.arrow_udf("struct<" + ", ".join(f"{c}: long" for c in RULE_COLUMNS) + ">")
    def rules(column: pa.Array) -> pa.Array:
        measured = np.array([measure(t.as_py()) for t in column], np.int64).reshape(-1, len(RULE_COLUMNS))
        return pa.StructArray.from_arrays([pa.array(c) for c in measured.T], names=RULE_COLUMNS)

    found = docs.withColumn("_rules", rules(F.coalesce(F.col(text), F.lit(""))))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        found.withColumns({c: F.col("_rules")[c] for c in RULE_COLUMNS}).drop("_rules").withColumn("base_failed", failed)
    )


def host_rates(measured: DataFrame, host: str | Column) -> DataFrame:
    """Per host (null is a host too): ``n_docs``, ``n_failed``, and ``failure_rate`` shrunk by a beta prior.

    The prior has the mean failure rate of all documents and the strength that
    explains the spread of rates between hosts (method of moments): hosts that
    differ by chance alone are pulled fully to the mean.
    """
    hosts = measured.groupBy((F.col(host) if isinstance(host, str) else host).alias("host")).agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
    )
    n, failed = F.col("n_docs"), F.col("n_failed")
    total = hosts.agg(
        F.sum(n).alias("n"), F.sum(failed).alias("f"), F.count("*").alias("hosts"),
        F.sum(n * n).cast("double").alias("n2"), F.sum(failed / n * failed).alias("ff"),
    ).first()  # one row
    if not total["n"]:
        return hosts.withColumn("failure_rate", F.lit(0.0))
    mean = total["f"] / total["n"]
    noise = mean * (1 - mean)
    # Weighted between-host variance of the rates less what chance explains.
    spread = total["ff"] - total["n"] * mean**2 - (total["hosts"] - 1) * noise
    spread = max(spread / max(total["n"] - total["n2"] / total["n"], 1e-9), 1e-9)
    strength = max(noise / spread - 1, 1.0)
    return hosts.withColumn("failure_rate", (failed + strength * mean) / (n + strength))


def judge(measured: DataFrame, host: str, max_failure_rate: float = 0.5) -> DataFrame:
    """``measured`` with ``host_failure_rate`` and ``kept``.

    ``kept`` is false for a document that failed itself, or whose host fails
    more than ``max_failure_rate`` of the time after shrinkage. Hosts are
    joined back null-safe; all rows stay, repeated ones too.
    """
    rates = host_rates(measured, host).select(
        F.coalesce("host", F.lit("")).alias("_host"), F.col("host").isNull().alias("_no_host"),
        F.col("failure_rate").alias("host_failure_rate"),
    )
    keys = (F.coalesce(F.col(host), F.lit("")) == F.col("_host")) & (F.col(host).isNull() == F.col("_no_host"))
    judged = measured.drop("host_failure_rate").join(rates, keys, "left").drop("_host", "_no_host")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= max_failure_rate))
