"""Sizing rules for staged files and state partitions."""
from eventide.streaming.runner import state_partitions

MB = 1024 * 1024


def test_state_partitions():
    assert state_partitions(1_000) == 1
    assert state_partitions(400 * MB) == 100
    assert state_partitions(2 * 400 * MB) == 200


def test_modification_times_rise_in_list_order(spark):
    import os
    import random

    from eventide.sources import files

    folder = files.new_work_dir(spark, "touch")
    paths = []
    for i in range(50):
        local = files.local_path(f"{folder}/f{i:03d}")
        open(local, "w").close()
        paths.append(f"file:{local}")
    random.Random(7).shuffle(paths)
    files.set_modification_times(spark, paths, 1_000_000_000_000)
    times = [os.path.getmtime(files.local_path(p)) for p in paths]
    assert all(a < b for a, b in zip(times, times[1:]))


def test_checkpoints_on_a_shared_folder_are_local(spark, tmp_path):
    from eventide.sources import files

    assert files.on_local_disk(spark, f"file:{tmp_path}") and files.on_local_disk(spark, str(tmp_path))
