"""Partition sizing for large inputs."""

from clinicflow.sources.settings import shuffle_partitions_for


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(10 * 1024**2) == 200
    assert shuffle_partitions_for(100 * 1024**4) == 409600
