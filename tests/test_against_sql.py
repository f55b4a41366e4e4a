"""The v2 classification against an independent SQL statement of it, on the shared tables."""

from __future__ import annotations

import duckdb
import pytest

from sessio.plans.hearings import CLASSIFY_HEARINGS_V2_SQL, HearingRun, RunParams
from sessio.sources.schemas import TABLES
from sessio.sources.tables import Sources

COLUMNS = ["regra", "status", "limite_3du", "tipo_audiencia", "modalidade", "nr_processo", "id_orgao_julgador",
           "fase", "magistrado", "ds_classe_judicial", "dt_audiencia", "id_processo", "dta_ref"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_classify_v2_equals_sql(spark, data_root, folder):
    path = str(data_root / folder)
    got = HearingRun(Sources(spark, path), RunParams()).published_v2.toPandas()
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    want = con.sql(CLASSIFY_HEARINGS_V2_SQL).df()
    assert got["id_processo_audiencia"].is_unique
    g = got.set_index("id_processo_audiencia").sort_index()
    w = want.set_index("id_processo_audiencia").sort_index()
    assert list(g.index) == list(w.index)
    for c in COLUMNS:
        assert (g[c].astype(str) == w[c].astype(str)).all(), c
