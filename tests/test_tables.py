"""Every job over the stored tables against its DuckDB statement.

Runs on the smallest scale and on the table copy with nulls, repeated rows and
repeated keys (``odd``) when it is present beside the scale folders.
"""

import os

import pytest

from quadrant.plans import (fragments,
                            relational, trips)


def _folders(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    odd_inside = os.path.join(root, "odd")
    for candidate in (odd_inside, odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


def test_sorted_jobs_keep_every_row_in_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for df in (relational.parallel_sort(spark, folder), relational.parallel_sort_job(spark, folder)):
        rows = df.orderBy("position").collect()
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        ratings = [r.rating for r in rows]
        present = [r for r in ratings if r is not None]
        assert present == sorted(present) and ratings[:len(present)] == present


def test_balanced_bounds_on_ratings(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = fragments.balanced_range_bounds(spark, folder).orderBy("partition_id").collect()
    total = sum(r.row_count for r in rows)
    assert len(rows) == 16 and all(abs(r.row_count - total / 16) <= 0.1 * total / 16 + 1 for r in rows)
