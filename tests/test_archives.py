from __future__ import annotations

import os
import tempfile
import zipfile

from stormline.plans.station_logs import archive_ingest
from stormline.sources.archives import archive_files, csv_records, scan_zipped_csv
from tests.conftest import tables


def test_members_lines_and_positions(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    # Made-up exports for the test: one archive with two members, one of them header-only.
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w") as zf:
        zf.writestr("first.csv", "city name,max-temp\nport,1.5\nbay,\n")
        zf.writestr("empty.csv", "city name,max-temp\n")
    with zipfile.ZipFile(os.path.join(folder, "b.zip"), "w") as zf:
        zf.writestr("second.csv", "city name,max-temp\r\nhill,3\r\nvale,NaN\r\nmoor,4.25\r\n")
    df = scan_zipped_csv(spark, folder, "`city name` string, `max-temp` double")
    rows = sorted((os.path.basename(r.archive), r.member, r.row_idx, r["city name"], r["max-temp"])
                  for r in df.collect())
    assert [r[:4] for r in rows] == [
        ("a.zip", "first.csv", 0, "port"), ("a.zip", "first.csv", 1, "bay"),
        ("b.zip", "second.csv", 0, "hill"), ("b.zip", "second.csv", 1, "vale"),
        ("b.zip", "second.csv", 2, "moor")]
    values = [r[4] for r in rows]
    assert values[0] == 1.5 and values[1] is None and values[2] == 3.0 and values[4] == 4.25
    assert values[3] != values[3]


def test_own_headers_quoted_line_breaks_and_broken_archives(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    # Made-up logs for the test; the last archive is cut short on purpose.
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w") as zf:
        zf.writestr("a.csv", 'n,remark\r\n1,"two\nlines, ""quoted"""\r\n\r\n2,\r\n')
        zf.writestr("readme.txt", "n,remark\n9,no data\n")
    with zipfile.ZipFile(os.path.join(folder, "b.zip"), "w") as zf:
        zf.writestr("b.csv", "remark,n\nswapped,3\n")
    with open(os.path.join(folder, "b.zip"), "rb") as whole, open(os.path.join(folder, "c.zip"), "wb") as cut:
        cut.write(whole.read()[:40])
    rows = sorted((r.n, r.row_idx, r.remark) for r in scan_zipped_csv(spark, folder, "n int, remark string").collect())
    assert rows == [(1, 0, 'two\nlines, "quoted"'), (2, 1, None), (3, 0, "swapped")]
    failed = csv_records(archive_files(spark, folder)).where("error IS NOT NULL").collect()
    assert [os.path.basename(r.archive) for r in failed] == ["c.zip"]


def test_unreadable_archives_leave_the_others_alone(spark, tmp_path):
    # Made-up archives: the headers of two are altered to say "encrypted" and "compressed by method 99".
    with zipfile.ZipFile(tmp_path / "long.zip", "w") as zf:
        zf.writestr("a.csv", f"n,remark\n1,{'x' * 300_000}\n2,after\n")
    with zipfile.ZipFile(tmp_path / "plain.zip", "w") as zf:
        zf.writestr("a.csv", "n,remark\n3,whole\n")
    plain = (tmp_path / "plain.zip").read_bytes()
    listed = plain.index(b"PK\x01\x02")
    for name, local, central, value in (("encrypted", 6, 8, 1), ("method", 8, 10, 99)):
        changed = bytearray(plain)
        changed[local] = changed[listed + central] = value
        (tmp_path / f"{name}.zip").write_bytes(changed)
    records = csv_records(archive_files(spark, str(tmp_path))).collect()
    assert sorted(r.fields["n"] for r in records if r.error is None) == ["1", "2", "3"]
    assert max(len(r.fields["remark"]) for r in records if r.error is None) == 300_000
    assert sorted((os.path.basename(r.archive), r.error.split(":")[0]) for r in records if r.error) == [
        ("encrypted.zip", "RuntimeError"), ("method.zip", "NotImplementedError")]


def test_station_logs_are_read_whole(spark):
    logs = archive_ingest(spark, tables("sf0.01")).cache()
    archives = spark.read.parquet(os.path.join(tables("sf0.01"), "weather_archives.parquet"))
    assert 0.9 * archives.count() < logs.select("archive").distinct().count() <= archives.count()
    assert logs.count() == logs.select("archive", "member", "row_idx").distinct().count()
    assert logs.where("station_id IS NOT NULL AND observed_at IS NOT NULL").count() > 0.9 * logs.count()
