"""Streaming jobs: results equal the batch jobs, and restarts change nothing."""

import pyarrow.parquet as pq
import pytest

from conftest import TEST_KEY, data_dir
from panelkit.plans import stage_jobs
from panelkit.streaming import jobs
from panelkit.streaming.upsert import current_folders, folder_rows, read_upsert_table, upsert_batch


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def split_extract(src, dst_dir, name, parts):
    table = pq.read_table(f"{src}/{name}.parquet")
    folder = dst_dir / f"{name}.parquet"
    folder.mkdir(parents=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")


def test_stream_milk_first_equals_batch_over_several_files(spark, tmp_path):
    split_extract(data_dir("0.001"), tmp_path / "data", "milk_deliveries", 3)
    base = str(tmp_path / "data")
    out = str(tmp_path / "out")
    first = rows(jobs.stream_milk_first(spark, base, TEST_KEY, output=out))
    again = rows(jobs.stream_milk_first(spark, base, TEST_KEY, output=out))
    batch = rows(stage_jobs.milk_by_farm_year_job(spark, base, TEST_KEY))
    assert first == batch == again


def test_stream_crop_hectares_equals_batch(spark, tmp_path):
    split_extract(data_dir("0.001"), tmp_path / "data", "crop_areas", 4)
    base = str(tmp_path / "data")
    out = str(tmp_path / "out")
    got = rows(jobs.stream_crop_hectares(spark, base, TEST_KEY, output=out))
    assert got == rows(stage_jobs.crop_hectares_wide_job(spark, base, TEST_KEY))
    assert got == rows(jobs.stream_crop_hectares(spark, base, TEST_KEY, output=out))


def test_small_files_share_a_batch(spark, tmp_path, monkeypatch):
    split_extract(data_dir("0.001"), tmp_path / "data", "crop_areas", 6)
    base = str(tmp_path / "data")
    for size, batches in ((1, 6), (1 << 30, 1)):
        monkeypatch.setattr(jobs, "BATCH_BYTES", size)
        got = rows(jobs.stream_crop_hectares(spark, base, TEST_KEY, output=f"{tmp_path}/out-{size}"))
        assert got == rows(stage_jobs.crop_hectares_wide_job(spark, base, TEST_KEY))
        assert len(list(tmp_path.glob(f"out-{size}/**/table/batch=*"))) == batches


def test_stream_milk_first_keeps_no_state_between_batches(spark, tmp_path):
    """The table alone holds what earlier batches brought, so a batch writes no store of every farm-year."""
    split_extract(data_dir("0.001"), tmp_path / "data", "milk_deliveries", 3)
    jobs.stream_milk_first(spark, str(tmp_path / "data"), TEST_KEY, output=f"{tmp_path}/out")
    assert list(tmp_path.glob("out/**/checkpoint/offsets/2")) and not list(tmp_path.glob("out/**/checkpoint/state"))


def test_stream_inspections_restart_keeps_rows_once(spark, tmp_path):
    split_extract(data_dir("0.001"), tmp_path / "data", "inspections", 3)
    base = str(tmp_path / "data")
    out = str(tmp_path / "out")
    first = rows(jobs.stream_inspections(spark, base, TEST_KEY, output=out))
    again = rows(jobs.stream_inspections(spark, base, TEST_KEY, output=out))
    assert first == again == rows(stage_jobs.prepare_inspections_job(spark, base, TEST_KEY))


def test_streams_read_replaced_files_again(spark, tmp_path):
    base, out = str(tmp_path / "data"), str(tmp_path / "out")
    split_extract(data_dir("0.001"), tmp_path / "data", "inspections", 2)
    split_extract(data_dir("0.001"), tmp_path / "data", "milk_deliveries", 2)
    for job, batch, name in (
        (jobs.stream_inspections, stage_jobs.prepare_inspections_job, "inspections"),
        (jobs.stream_milk_first, stage_jobs.milk_by_farm_year_job, "milk_deliveries"),
    ):
        before = rows(job(spark, base, TEST_KEY, output=f"{out}/{name}"))
        part = tmp_path / "data" / f"{name}.parquet" / "part-0.parquet"
        pq.write_table(pq.read_table(part).slice(0, 20), part)
        after = rows(job(spark, base, TEST_KEY, output=f"{out}/{name}"))
        assert after == rows(batch(spark, base, TEST_KEY)) != before


def test_upsert_writes_only_the_batch_and_replays_safely(spark, tmp_path):
    table = str(tmp_path / "table")
    batches = [[("a", 1), ("b", 1)], [("b", None), ("c", 2)], [("b", None), ("c", 3)]]
    for number, batch in zip((0, 1, 1), batches):
        upsert_batch(spark.createDataFrame(batch, "ID string, v int"), number, table)
    assert spark.read.parquet(table).count() == 4
    assert {tuple(r) for r in read_upsert_table(spark, table).collect()} == {("a", 1), ("b", None), ("c", 3)}


def test_old_batches_are_merged(spark, tmp_path):
    """Every batch changes one of five keys; batch 7 is replayed after a failure, and batch 11 was never written."""
    table, expected = str(tmp_path / "table"), {}
    for number in [*range(8), 7, 8, 9, 10, *range(12, 19)]:
        key = "abcde"[number % 5]
        expected[key] = number
        upsert_batch(spark.createDataFrame([(key, number)], "ID string, v int"), number, table)
        if number in (2, 3, 10, 12, 18):
            assert {r.ID: r.v for r in read_upsert_table(spark, table).collect()} == expected
    read = {r.batch for r in folder_rows(spark, table).select("batch").distinct().collect()}
    assert read == {15, 16, 17, 18}


def test_few_folders_cover_many_batches():
    assert current_folders(range(16)) == [15] and current_folders([]) == []
    assert current_folders(range(23)) == [22, 21, 20, 19, 15]
    assert max(len(current_folders(range(n))) for n in range(1, 1025)) == 15
