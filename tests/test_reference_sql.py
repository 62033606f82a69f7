"""Jobs whose result plain SQL states must agree with that SQL on DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from venuegeo.plans import jobs
from venuegeo.plans.reference_sql import reference_sql

TABLES = ("bar_points", "occupancy_certs", "building_shapes", "licence_features", "address_fixes",
          "coord_requests", "query_points", "geocode_cache", "place_bounds")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: float(v) if hasattr(v, "as_tuple") else v)
    out = out.sort_values(list(out.columns), na_position="last", kind="mergesort").reset_index(drop=True)
    return out


def assert_same(got: pd.DataFrame, want: pd.DataFrame):
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    g, w = normalise(got), normalise(want)
    for c in g.columns:
        if pd.api.types.is_float_dtype(g[c]) or pd.api.types.is_float_dtype(w[c]):
            np.testing.assert_allclose(g[c].astype(float), w[c].astype(float), rtol=1e-9, atol=1e-6,
                                       err_msg=c)
        else:
            assert g[c].astype(object).where(g[c].notna(), None).tolist() == \
                w[c].astype(object).where(w[c].notna(), None).tolist(), c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_root, folder, job):
    data_dir = data_root / folder
    if not data_dir.exists():
        data_dir = data_root.parent / folder
    if not data_dir.exists():
        pytest.skip(f"no {folder} folder")
    got = getattr(jobs, job)(spark, str(data_dir)).toPandas()
    want = duck(str(data_dir), reference_sql()[job])
    assert_same(got, want)
