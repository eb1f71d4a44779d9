"""Every job with reference SQL returns the same bag of rows as DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from calyx.compare import diff_rows
from calyx.plans import clusters, exports, features, labels, models, profiles, readings, repairs, streams, timeline, uploads
from calyx.plans.sql import reference_sql, reference_sql_names

TABLES = ["specimen_readings", "reading_lines", "specimens", "taxa", "field_sites", "centre_sets", "embeddings"]
MODULES = [readings, labels, profiles, features, timeline, uploads, clusters, streams, exports, models, repairs]
# Jobs whose function name differs from the job name.
RENAMED = {"current_readings": readings.current_readings_table,
           "silhouette_per_cluster": clusters.silhouette_per_cluster_job}


def job(name: str):
    if name in RENAMED:
        return RENAMED[name]
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}

    def get(folder):
        if folder not in cons:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{folder}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]
    return get


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, duck, name, folder):
    df = job(name)(spark, f"{data_root}/{folder}")
    got = [tuple(r) for r in df.collect()]
    con = duck(folder)
    want = con.execute(reference_sql(name)).fetchall()
    assert list(df.columns) == [c[0] for c in con.description]
    assert diff_rows(got, want) == []
