"""Streaming jobs end equal to their batch counterparts, also when report
files arrive one by one, late and after a restart."""

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkaudit.plans import current, direct_partner, reports
from linkaudit.streaming import jobs
from tests.conftest import data_dir
from tests.helpers import rows_of_spark

SMALL = data_dir() / "sf0.001"


def _split_table(src: Path, dst: Path, name: str, parts: int) -> list[Path]:
    """Write a table as a folder of ``parts`` files, files cut by file_name so
    that one delivered report lands in one file; return the files."""
    table = pq.read_table(src / f"{name}.parquet")
    names = sorted(set(table.column("file_name").to_pylist()))
    folder = dst / f"{name}.parquet"
    folder.mkdir(parents=True)
    files = []
    import pyarrow.compute as pc
    for i in range(parts):
        chunk = names[i::parts]
        part = table.filter(pc.is_in(table.column("file_name"), value_set=__import__("pyarrow").array(chunk)))
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(part, path)
        files.append(path)
    return files


def _copy_fixed(dst: Path, *names: str) -> None:
    for n in names:
        shutil.copy(SMALL / f"{n}.parquet", dst / f"{n}.parquet")


def test_progress_stream_matches_batch_after_restart(spark, scratch):
    base = Path(scratch)
    staged = base / "staged"
    live = base / "live"
    staged.mkdir()
    live.mkdir()
    files = _split_table(SMALL, staged, "link_reports", 4)
    pend = _split_table(SMALL, staged, "pending_reports", 2)
    (live / "link_reports.parquet").mkdir()
    (live / "pending_reports.parquet").mkdir()
    # first two report files arrive, the job runs, then the rest arrives late
    for f in files[:2] + pend[:1]:
        shutil.copy(f, live / f.parent.name / f.name)
    out = str(base / "progress")
    jobs.stream_progress_counts(spark, str(live), out)
    for f in files[2:] + pend[1:]:
        shutil.copy(f, live / f.parent.name / f.name)
    got = jobs.stream_progress_counts(spark, str(live), out)
    again = jobs.stream_progress_counts(spark, str(live), out)
    want = reports.progress_report(spark, str(SMALL))
    assert rows_of_spark(got) == rows_of_spark(want)
    assert rows_of_spark(again) == rows_of_spark(want)


def test_agreement_stream_matches_batch(spark, scratch):
    live = Path(scratch) / "live"
    live.mkdir()
    _split_table(SMALL, live, "link_reports", 3)
    _copy_fixed(live, "sure_links")
    got = jobs.stream_agreement_counts(spark, str(live))
    want = direct_partner.agreement_by_instance(spark, str(SMALL))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_current_decisions_stream_matches_batch_with_late_files(spark, scratch):
    base = Path(scratch)
    staged, live = base / "staged", base / "live"
    staged.mkdir()
    live.mkdir()
    files = _split_table(SMALL, staged, "link_reports", 5)
    (live / "link_reports.parquet").mkdir()
    store = str(base / "current")
    # newest files first, older snapshots afterwards
    for f in reversed(files):
        shutil.copy(f, live / "link_reports.parquet" / f.name)
        got = jobs.stream_current_decisions(spark, str(live), store)
    want = current.upsert_current_decisions(spark, str(SMALL))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_validate_stream_matches_batch(spark, scratch):
    from linkaudit.plans import validation
    live = Path(scratch) / "live"
    live.mkdir()
    _split_table(SMALL, live, "link_reports", 3)
    _copy_fixed(live, "authority_records", "local_records", "registry_responses")
    got = jobs.stream_validate_links(spark, str(live))
    want = validation.resolve_verdict(spark, str(SMALL))
    cols = ["file_name", "line_no", "verdict", "distance", "score", "findings"]
    assert rows_of_spark(got.select(*cols)) == rows_of_spark(want.select(*cols))


@pytest.mark.parametrize("order", ["forward", "backward"])
def test_upsert_order_does_not_matter(spark, scratch, order):
    from linkaudit.operators import current as CU
    table = spark.read.parquet(str(SMALL / "link_reports.parquet"))
    names = sorted(r[0] for r in table.select("file_name").distinct().collect())
    if order == "backward":
        names.reverse()
    store = f"{scratch}/store"
    for n in names + names[:2]:  # the first two files are merged twice
        CU.upsert_current(spark, store, table.where(table.file_name == n))
    got = CU.read_current(spark, store).select(*CU.COLUMNS)
    want = CU.current_decisions(table).select(*CU.COLUMNS)
    assert Counter(rows_of_spark(got)) == Counter(rows_of_spark(want))
