"""Builds a small folder of source tables from rows written in a test.

All names, ids, numbers and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from sessio.sources.schemas import TABLES

_ARROW = {
    T.LongType: pa.int64(),
    T.IntegerType: pa.int32(),
    T.StringType: pa.string(),
    T.BooleanType: pa.bool_(),
    T.TimestampNTZType: pa.timestamp("us"),
    T.TimestampType: pa.timestamp("us", tz="UTC"),
}


def arrow_schema(name: str) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[type(f.dataType)]) for f in TABLES[name].schema.fields])


def write_tables(folder: Path, rows: dict[str, list[dict]]) -> str:
    """Write every source table (empty when not given) as ``<name>.parquet``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        schema = arrow_schema(name)
        data = rows.get(name, [])
        cols = {f.name: [r.get(f.name) for r in data] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), folder / f"{name}.parquet")
    return str(folder)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


COURT, MUNI, ROOM, JUDGE, EXPERT = 10, 5000, 1, 900, 901
CLASS, PHASE = 100, 200
DOC_FOLLOW_UP, DOC_NEAR_MISS, DOC_EXAM = 300, 301, 302


def base_rows() -> dict[str, list[dict]]:
    """Lookups, one room, one judge and one expert shared by every scenario."""
    lookups = [
        {"id": t, "dominio": "tipo_audiencia", "descricao": f"Tipo {t}", "in_ativo": "S"} for t in range(1, 38)
    ]
    lookups[21]["descricao"] = "Inicial por videoconferência"
    lookups += [
        {"id": CLASS, "dominio": "classe_judicial", "descricao": "Classe A", "in_ativo": "S"},
        {"id": PHASE, "dominio": "agrupamento_fase", "descricao": "Conhecimento", "in_ativo": "S"},
        {"id": DOC_FOLLOW_UP, "dominio": "tipo_documento", "descricao": "Ofício", "in_ativo": "N"},
        {"id": DOC_NEAR_MISS, "dominio": "tipo_documento", "descricao": "Oficio", "in_ativo": "S"},
        {"id": DOC_EXAM, "dominio": "tipo_documento", "descricao": "Laudo", "in_ativo": "S"},
    ]
    for code in (941, 371, 219, 466, 473, 51, 50126):
        lookups.append({"id": code, "dominio": "evento", "descricao": f"Evento|{code}", "in_ativo": "S"})
    return {
        "lookups": lookups,
        "rooms": [{"id_sala_fisica": ROOM, "ds_sala_fisica": "Sala 1", "id_orgao_julgador": COURT,
                   "ds_orgao_julgador": " Vara Um ", "id_municipio": MUNI}],
        "staff": [
            {"id_usuario": JUDGE, "ds_nome": "Juíza Exemplo", "ds_login": "juiza"},
            {"id_usuario": EXPERT, "ds_nome": "Perito Exemplo", "ds_login": "perito"},
        ],
        "person_documents": [
            {"id_pessoa": EXPERT, "ds_nome_pessoa": "Perito Exemplo", "in_principal": "S",
             "cd_tipo_documento": "CPF", "nr_documento": "000"},
        ],
    }


class Scenario:
    """Accumulates cases: one anchor hearing per case plus its later history."""

    def __init__(self):
        self.rows = base_rows()
        for t in ("cases", "hearings", "docket_events", "issued_documents", "party_deadlines", "expert_exams", "holiday_rules"):
            self.rows.setdefault(t, [])
        self._hid = 1000
        self._doc = 5000

    def case(self, case_id: int, status: str = "D") -> None:
        self.rows["cases"].append({
            "id_processo": case_id, "nr_processo": f"000{case_id}", "id_agrupamento_fase": PHASE,
            "id_classe_judicial": CLASS, "id_orgao_julgador": COURT, "cd_processo_status": status,
        })

    def hearing(self, case_id: int, tipo: int, start: str, booked: str, status: str = "F",
                end: str | None = None, hid: int | None = None) -> int:
        if hid is None:
            self._hid += 1
            hid = self._hid
        start_ts = ts(start)
        self.rows["hearings"].append({
            "id_processo_audiencia": hid, "id_processo_trf": case_id, "id_tipo_audiencia": tipo,
            "id_sala_fisica": ROOM, "id_pessoa_realizador": JUDGE, "cd_status_audiencia": status,
            "dt_inicio": start_ts, "dt_fim": ts(end) if end else start_ts + dt.timedelta(hours=1),
            "dt_marcacao": ts(booked),
        })
        return hid

    def event(self, case_id: int, code: int, when: str, text: str | None = None) -> None:
        self.rows["docket_events"].append(
            {"id_processo": case_id, "id_evento": code, "dt_atualizacao": ts(when), "ds_texto_final_externo": text}
        )

    def document(self, case_id: int, when: str, doc_type: int = DOC_FOLLOW_UP, origin: str = "SECRETARIA") -> int:
        self._doc += 1
        self.rows["issued_documents"].append({
            "id_processo_expediente": self._doc, "id_processo_trf": case_id, "id_tipo_processo_documento": doc_type,
            "dt_criacao_expediente": ts(when), "ds_origem_expediente": origin,
        })
        return self._doc

    def exam(self, case_id: int, booked: str, deadline: str | None, status: str = "L") -> None:
        doc = self.document(case_id, "2023-01-01T00:00:00", DOC_EXAM, "PERICIA")
        part = doc * 10
        self.rows["party_deadlines"].append({
            "id_processo_parte_expediente": part, "id_processo_expediente": doc,
            "dt_prazo_legal_parte": ts(deadline) if deadline else None,
        })
        self.rows["expert_exams"].append({
            "id_processo_trf": case_id, "id_proc_parte_exp_ultimo": part, "id_pessoa_perito": EXPERT,
            "id_especialidade": 1, "cd_status_pericia": status, "dt_marcacao": ts(booked),
        })

    def holiday(self, dia: int, mes: int, ano: int | None = None, dia_f: int | None = None, mes_f: int | None = None,
                ano_f: int | None = None, org: int | None = None, estado: int | None = None, muni: int | None = None,
                ativo: str = "S", prazo: str = "S", audiencia: str = "N") -> None:
        self.rows["holiday_rules"].append({
            "dt_dia": dia, "dt_mes": mes, "dt_ano": ano, "dt_dia_final": dia_f, "dt_mes_final": mes_f,
            "dt_ano_final": ano_f, "id_orgao_julgador": org, "id_estado": estado, "id_municipio": muni,
            "in_ativo": ativo, "in_suspende_prazo": prazo, "in_suspende_audiencia": audiencia, "ds_evento": "Feriado",
        })

    def write(self, folder: Path) -> str:
        return write_tables(folder, self.rows)
