from __future__ import annotations

import math
import os
import zipfile

import pandas as pd
import pytest

from stormline.plans import wide
from tests.conftest import tables


def _pandas_long(df: pd.DataFrame, cities):
    d = df.copy()
    d["ts"] = pd.to_datetime(d["datetime"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    d = d[d["ts"].notna()].drop_duplicates("ts", keep="first")
    long = d.melt(id_vars=["ts"], value_vars=cities, var_name="entity", value_name="y")
    return long[long["y"].notna()]


def _rows(df, cols):
    return sorted(tuple(None if (isinstance(v, float) and math.isnan(v)) else
                        (round(v, 9) if isinstance(v, float) else v) for v in r)
                  for r in df[cols].itertuples(index=False, name=None))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_wide_observations_match_pandas(spark, sf):
    d = tables(sf)
    hum = pd.read_parquet(os.path.join(d, "humidity_wide.parquet"))
    temp = pd.read_parquet(os.path.join(d, "temperature_wide.parquet"))
    cities = [c for c in hum.columns if c != "datetime"]
    want = _pandas_long(temp, cities).rename(columns={"y": "temp"}).merge(
        _pandas_long(hum, cities).rename(columns={"y": "hum"}), on=["entity", "ts"])
    got = wide.wide_observations_job(spark, d).toPandas()
    cols = ["entity", "ts", "temp", "hum"]
    assert _rows(got.astype({"ts": "datetime64[us]"}), cols) == _rows(want.astype({"ts": "datetime64[us]"}), cols)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_positional_pairs_and_alignment_match_pandas(spark, sf):
    d = tables(sf)
    hum = pd.read_parquet(os.path.join(d, "humidity_wide.parquet"))
    temp = pd.read_parquet(os.path.join(d, "temperature_wide.parquet"))
    cities = [c for c in hum.columns if c != "datetime"]
    n = min(len(hum), len(temp))
    want = []
    for i in range(n):
        ts = pd.to_datetime(hum["datetime"].iloc[i], format="%Y-%m-%d %H:%M:%S", errors="coerce")
        for c in cities:
            h, t = hum[c].iloc[i], temp[c].iloc[i]
            if pd.notna(h) and pd.notna(t):
                want.append((c, i, None if pd.isna(ts) else ts.to_pydatetime(), round(t, 9), round(h, 9)))
    got = [(r.entity, r.row_idx, r.ts, round(r.temp, 9), round(r.hum, 9))
           for r in wide.wide_positional_pairs_job(spark, d).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    mismatch = []
    for i in range(max(len(hum), len(temp))):
        a = hum["datetime"].iloc[i] if i < len(hum) else None
        b = temp["datetime"].iloc[i] if i < len(temp) else None
        if a is None or b is None or a.strip() != b.strip():
            mismatch.append((i, a, b))
    got = sorted((r.row_idx, r.humidity_datetime, r.temperature_datetime)
                 for r in wide.wide_alignment_check_job(spark, d).collect())
    assert got == mismatch


def test_wide_to_long_counts(spark):
    d = tables("sf0.01")
    hum = pd.read_parquet(os.path.join(d, "humidity_wide.parquet"))
    temp = pd.read_parquet(os.path.join(d, "temperature_wide.parquet"))
    cities = [c for c in hum.columns if c != "datetime"]
    got = wide.wide_to_long_job(spark, d).groupBy("measure").count().collect()
    counts = {r["measure"]: r["count"] for r in got}
    assert counts["hum"] == len(_pandas_long(hum, cities))
    assert counts["temp"] == len(_pandas_long(temp, cities))


def test_exports_read_from_zipped_csv(spark, tmp_path):
    d = tables("sf0.01")
    hum = pd.read_parquet(os.path.join(d, "humidity_wide.parquet"))
    arch = tmp_path / "exports"
    arch.mkdir()
    with zipfile.ZipFile(arch / "humidity.zip", "w") as zf:
        zf.writestr("humidity.csv", hum.to_csv(index=False))
    loaded = wide.load_export_archives(spark, str(arch))
    table = wide.load_export(spark, d, wide.HUMIDITY)
    cities = [c for c in hum.columns if c != "datetime"]
    a = wide.to_long(loaded, cities).select("entity", "ts", "y")
    b = wide.to_long(table, cities).select("entity", "ts", "y")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_observations_from_archives_equal_tables(spark, tmp_path):
    d = tables("odd")
    folders = {}
    for name in ("humidity_wide", "temperature_wide"):
        df = pd.read_parquet(os.path.join(d, f"{name}.parquet"))
        folder = tmp_path / name
        folder.mkdir()
        with zipfile.ZipFile(folder / f"{name}.zip", "w") as zf:
            zf.writestr(f"{name}.csv", df.to_csv(index=False))
        folders[name] = str(folder)
    got = wide.wide_observations_from_archives(spark, folders["humidity_wide"],
                                               folders["temperature_wide"])
    want = wide.wide_observations(wide.load_export(spark, d, wide.HUMIDITY),
                                  wide.load_export(spark, d, wide.TEMPERATURE))
    cols = ["entity", "ts", "temp", "hum"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
