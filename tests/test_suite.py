"""The standard report run writes every report for both tags with its labels and order."""

import csv
import glob
import os

import pytest

from reviewlens.plans import jobs
from reviewlens.plans.suite import STANDARD_REPORTS


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _read(folder):
    parts = sorted(glob.glob(os.path.join(_local(folder), "part-*.csv")))
    rows = []
    headers = []
    for part in parts:
        with open(part, newline="") as handle:
            reader = list(csv.reader(handle))
        if reader:
            headers.append(reader[0])
            rows.extend(reader[1:])
    return parts, headers, rows


@pytest.fixture(scope="module")
def written(spark, data_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("suite") / "reports")
    return {(r.report, r.tag): r for r in jobs.report_suite(spark, f"{data_root}/sf0.01", out).collect()}


def test_every_report_for_both_tags(written):
    assert set(written) == {(spec.name, tag) for spec in STANDARD_REPORTS for tag in ("MUSI", "ALL")}
    for spec in STANDARD_REPORTS:
        for tag in ("MUSI", "ALL"):
            assert written[(spec.name, tag)].path.endswith(f"{spec.prefix}{tag}")


def test_labels_order_and_row_counts(written):
    for spec in STANDARD_REPORTS:
        for tag in ("MUSI", "ALL"):
            entry = written[(spec.name, tag)]
            parts, headers, rows = _read(entry.path)
            assert headers and all(h == list(spec.labels) for h in headers)
            assert len(rows) == entry.rows
            if spec.single_file:
                assert len(parts) == 1
            for position, ascending in spec.order_by:
                values = [float(r[position]) for r in rows if r[position] != ""]
                assert values == sorted(values, reverse=not ascending)


def test_score_frequency_percentages_sum_to_100(written):
    _, _, rows = _read(written[("score_frequency", "ALL")].path)
    assert sum(float(r[2]) for r in rows) == pytest.approx(100.0)
