"""Lines that many documents share, against a plain statement of which stay."""

from collections import defaultdict

import pytest

from eventide.llm import line_dedup

BLANK = " \t\n\r\x0b\x0c"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, keep string, doc string, n_lines string"
MENU, NOTE = "Home | About | Contact | Help", "\tÄll rights reserved, 日本 2026  "


def expected(rows: list[tuple]) -> set[tuple]:
    def key(line: str) -> str:
        return line.strip(BLANK).translate(LOWER)

    def order(row: tuple) -> tuple:
        return (row[0] is not None, row[0] or 0)

    holders = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            holders[key(line)].add(row[:2])
    found = set()
    for row in rows:
        lines = (row[1] or "").split("\n")
        kept = []
        for line in lines:
            owners = holders[key(line)]
            common = len(key(line)) >= 20 and len(owners) >= 3
            if not common or order(row) == max(map(order, owners)):
                kept.append(line)
        found.add((row[0], len(lines), len(lines) - len(kept), "\n".join(kept)))
    return found


def rows_of(texts: list[str | None]) -> list[tuple]:
    return [(i, text, "x", "y", "z") for i, text in enumerate(texts)]


def check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = line_dedup.without_common_lines(docs)
    assert set(got.columns) == {"doc_id", "text", "keep", "doc", "n_lines", "n_dropped", "kept_text"}
    found = [(r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in got.collect()]
    assert len(found) == len(rows)
    assert not set(found) ^ expected(rows)


def test_odd_texts(spark):
    texts = [f"one {i}\n{MENU if i % 2 else MENU.upper()}\n{MENU}\nend" for i in range(9)]
    texts += [None, "", "\n", "\n\n", MENU, f"{NOTE}\nshort\nshort", f" {NOTE}", NOTE.strip(BLANK), "x" * 300_000, f"{'y' * 300_000}\n{MENU}"]
    texts += ["nineteen characters", "nineteen characters", "nineteen characters", "twenty characters in", "twenty characters in", "Twenty characters in"]
    rows = rows_of(texts)
    # Repeated rows are one document; rows without an id are the smallest.
    check(spark, [*rows, rows[0], rows[3], (None, MENU, "x", "y", "z"), (None, "", "x", "y", "z")])


def test_line_that_spans_many_ranges(spark):
    texts = [f"{MENU}\nown line of document number {i}\n{MENU}" if i % 3 else f"text {i}\n{NOTE}" for i in range(3000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(spark, rows_of(texts))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert line_dedup.without_common_lines(empty).count() == 0
    assert line_dedup.keep_bitmaps(empty).count() == 0


@pytest.mark.parametrize("lost", [[0], [7], [8], [0, 3, 17]])
def test_bitmap_round_trip(lost):
    lines = [f"line {i}" for i in range(20)]
    kept = [line for i, line in enumerate(lines) if i not in lost]
    assert line_dedup.apply_bitmap("\n".join(lines), line_dedup.pack_bitmap(lost)) == "\n".join(kept)
