"""Score drop alerts against brute force, on small made-up reviews that arrive in batches of any size."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from reviewlens.streaming import alerts

SCHEMA = "source_file string, line_no long, file_modified timestamp, product_id string, score double"


def made_up_reviews(seed):
    rng = random.Random(seed)
    start = dt.datetime(2020, 1, 1)
    rows = []
    for shard in range(8):
        mood = rng.choice([2, 4, 5])
        for line in range(60):
            score = float(min(5, max(1, mood + rng.randint(-1, 1))))
            rows.append((f"s{shard % 3}-{shard}", line, start + dt.timedelta(days=shard // 2), rng.choice("aaaaabbc"), score))
    return sorted(rows, key=lambda r: (r[2], r[0], r[1]))


def alerts_by_brute_force(rows, window, drop):
    scores, falling, found = defaultdict(list), defaultdict(bool), {}
    for source, line, _, product, score in rows:
        given = scores[product]
        given.append(score)
        earlier, recent = given[:-window], given[-window:]
        now = len(earlier) >= window and sum(earlier) / len(earlier) - sum(recent) / window > drop - 1e-9
        if now and not falling[product]:
            found[source, line] = (product, sum(recent) / window, sum(earlier) / len(earlier))
        falling[product] = now
    return found


@pytest.mark.parametrize("window,drop,cuts,run_length", [(10, 1.0, [], 100_000), (3, 0.5, [7, 100, 101, 300], 25), (10, 1.0, [5, 240], 16)])
def test_alerts_do_not_depend_on_batches_or_runs(spark, scratch_dir, window, drop, cuts, run_length):
    rows = made_up_reviews(window)
    for batch_id, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        part = rows[start:end]
        random.Random(1).shuffle(part)
        batch = spark.createDataFrame(part, SCHEMA)
        for _ in range(2 if batch_id == 1 else 1):  # a batch that runs again after a failure
            alerts.process_score_batch(batch, batch_id, scratch_dir, window, drop, run_length)
    expected = alerts_by_brute_force(rows, window, drop)
    found = alerts.score_drop_alerts(spark, scratch_dir).collect()
    assert expected and len(found) == len(expected)
    assert {(r["source_file"], r["line_no"]): r["product_id"] for r in found} == {key: value[0] for key, value in expected.items()}
    assert all((r["recent_avg"], r["earlier_avg"]) == pytest.approx(expected[r["source_file"], r["line_no"]][1:]) for r in found)


def test_an_empty_batch_keeps_the_state(spark, scratch_dir):
    start = dt.datetime(2020, 1, 1)
    good = [("s", i, start, "p", 5.0) for i in range(3)]
    bad = [("s", i, start, "p", 4.0) for i in range(3, 5)]
    for batch_id, rows in enumerate((good, [], bad)):
        alerts.process_score_batch(spark.createDataFrame(rows, SCHEMA), batch_id, scratch_dir, window=2)
    assert [tuple(row) for row in alerts.score_drop_alerts(spark, scratch_dir).collect()] == [("s", 4, "p", 4.0, 5.0)]
