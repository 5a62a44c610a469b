"""Copies of file lines: only blocks of lines that hold some are grouped line by line."""

from __future__ import annotations

from tillroll.operators import cleaning


def test_only_blocks_with_copies_are_grouped_by_line(spark):
    # Made-up files: 'a' has line 70 three times, 'b' none twice, and lines without a number are no copies.
    rows = [("a", n) for n in range(200)] + [("b", n) for n in range(-70, 130)] + [("a", 70), ("a", 70), ("a", None), ("a", None)]
    raw = spark.createDataFrame([(i, f, n) for i, (f, n) in enumerate(rows)], "line_id long, source_file string, file_line int")
    near = {(r["source_file"], r["file_line"]) for r in cleaning._lines_near_copies(raw).collect()}
    assert near == {("a", n) for n in range(64, 128)}
    marked = cleaning.mark_redelivered(raw)
    assert marked.count() == len(rows)
    assert sorted(r["line_id"] for r in marked.where("redelivered").collect()) == [400, 401]
