"""Writing report results as labelled CSV directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report_csv(
    report: DataFrame,
    path: str,
    labels: Sequence[str],
    order_by: Sequence[tuple[int, bool]] = (),
    single_file: bool = True,
    mode: str = "errorifexists",
    text_order: bool = False,
) -> None:
    """Write ``report`` as CSV under ``path`` with ``labels`` as the header.

    ``order_by`` lists (column position, ascending) pairs. Values use
    standard CSV quoting and full double precision. A report of a
    bounded size (one row per score, count or helpfulness value) is written as
    one file, so its header appears once and its rows keep ``order_by``; an
    unbounded one (one row per product or user) is written in parallel, each
    part with its own header and sorted within the global order. An existing
    ``path`` is an error unless ``mode`` says otherwise. ``text_order`` sorts
    the keys as text (``100.00`` before ``9.99``).
    """
    if len(labels) != len(report.columns):
        raise ValueError(f"{len(labels)} labels for {len(report.columns)} columns")
    out = report.toDF(*labels)
    if order_by:
        keys = [F.col(f"`{labels[i]}`") for i, _ in order_by]
        if text_order:
            keys = [k.cast("string") for k in keys]
        out = out.orderBy(*[k.asc_nulls_first() if asc else k.desc_nulls_last() for k, (_, asc) in zip(keys, order_by)])
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).csv(path, header=True)
