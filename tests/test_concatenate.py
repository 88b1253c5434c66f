"""Tests for concatenating part files into a single file, using synthetic data."""

import random

import pytest

from ledgerdock.runtime.storage import Storage


@pytest.mark.parametrize("sizes", [[], [7, 0, 3_000_001, 1, 4096]])
def test_concatenates_in_order_with_one_task_per_part(spark, tmp_path, sizes):
    parts = {
        tmp_path / f"a b%20é-{n}": random.Random(n).randbytes(s)
        for n, s in enumerate(sizes)
    }
    for path, content in parts.items():
        path.write_bytes(content)
    sc = spark.sparkContext
    output_path = tmp_path / "whole"

    sc.setLocalProperty("spark.jobGroup.id", str(output_path))
    try:
        Storage(spark, str(tmp_path)).concatenate(
            [f"file:{path}" for path in parts], str(output_path)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert output_path.read_bytes() == b"".join(parts.values())
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(output_path)))
    assert sum(
        tracker.getStageInfo(n).numTasks for job in jobs for n in job.stageIds
    ) == len(sizes)
