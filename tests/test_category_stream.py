"""Category blocks of a stream equal those of the whole dump, wherever batches end. The lines are made up."""

import random

import pytest

from reviewlens.sources.category_dump import category_blocks
from reviewlens.streaming import categories


def made_up_lines():
    rng = random.Random(4)
    kinds = ["", "  Music, Rock", "  Books", "   ", "B000000001", "B000000002"]
    return [(name, i, rng.choice(kinds)) for name in ("a", "b") for i in range(1, 60)] + [("blank", 1, ""), ("blank", 2, ""), ("paths", 1, "  Toys")]


def rows_of(blocks):
    return sorted((r["source_file"], r["line_no"], r["product_id"] or "", tuple(r["categories"])) for r in blocks.collect())


@pytest.mark.parametrize("cuts", [[0, 200], [0, 1, 30, 31, 59, 75, 200]])
def test_blocks_do_not_depend_on_batches(spark, scratch_dir, cuts):
    lines = made_up_lines()
    for batch_id, (start, end) in enumerate(zip(cuts, cuts[1:])):
        # Lines delivered again, and a batch that runs again after a failure.
        batch = spark.createDataFrame(lines[max(start - 20, 0) : end] + lines[start:end][:3], categories.CATEGORY_LINE_SCHEMA)
        for _ in range(2 if batch_id == 2 else 1):
            categories.process_category_batch(batch, batch_id, scratch_dir)
    expected = rows_of(category_blocks(spark.createDataFrame(lines, categories.CATEGORY_LINE_SCHEMA)))
    assert rows_of(categories.final_blocks(spark, scratch_dir)) == expected
    last = {file: line for file, line, *_ in expected}
    assert rows_of(categories.complete_blocks(spark, scratch_dir)) == [row for row in expected if row[1] != last[row[0]]]
