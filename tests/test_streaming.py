"""The bout stream equals the batch bouts, whatever the batching, with repeats and a restart."""

import tempfile

import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from cohortspark.plans import sensor
from cohortspark.streaming import bouts


def _split_into_files(src, folder, parts=4):
    table = pq.read_table(src)
    n = table.num_rows
    # Arrival order is made up for the test: reversed chunks, and one chunk delivered twice.
    chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)][::-1]
    chunks.append(chunks[1])
    for i, c in enumerate(chunks):
        pq.write_table(c, f"{folder}/part-{i:03d}.parquet")
    return len(chunks)


def test_stream_matches_batch_and_survives_restart(spark):
    root = data_dir("sf0.01")
    src = tempfile.mkdtemp(prefix="bout-src-")
    files = _split_into_files(f"{root}/series.parquet", src)
    work = tempfile.mkdtemp(prefix="bout-work-")
    q = bouts.start_bout_summary(spark, src, f"{work}/out", f"{work}/ckpt", max_files=2)
    q.awaitTermination()
    assert files > 2
    # Restart from the same checkpoint: nothing is counted twice.
    q = bouts.start_bout_summary(spark, src, f"{work}/out", f"{work}/ckpt", max_files=2)
    q.awaitTermination()
    got = bouts.read_bout_summary(spark, f"{work}/out")
    want = sensor.sensor_bouts(spark, root).where("n > 0").select("id", "bout_start", "n", "enmo_mean", "anglez_mean")
    norm = lambda rows: sorted((r[0], r[1], r[2], None if r[3] is None else round(r[3], 9), round(r[4], 9)) for r in rows)
    assert norm(got.collect()) == norm(want.collect())


@pytest.mark.parametrize("folder", [False, True])
def test_series_stored_as_file_or_folder(spark, folder):
    # Three samples made up for the test: two in one bout, one in the next.
    rows = [("a", step, 0.0, 0.0, 0.0, 0.5 * step, 10.0, 0.0, 1.0, 1.0, sec * 10**9, 1, 1, 2) for step, sec in ((1, 5), (2, 10), (3, 400))]
    root = tempfile.mkdtemp(prefix="bout-root-")
    spark.createDataFrame(rows, bouts.SERIES_SCHEMA).repartition(2).write.parquet(f"{root}/parts/series.parquet")
    if not folder:
        pq.write_table(pq.read_table(f"{root}/parts/series.parquet"), f"{root}/series.parquet")
    got = bouts.stream_bout_summary(spark, f"{root}/parts" if folder else root)
    assert sorted(map(tuple, got.collect())) == [("a", 172800, 2, 0.75, 10.0), ("a", 173100, 1, 1.5, 10.0)]
