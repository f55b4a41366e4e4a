"""Declared schemas and row rules of the source tables.

Every source is read with an explicit ``StructType`` so that a file with a
drifted or inferred type fails loudly instead of silently changing a join key.
Business times are ``TIMESTAMP_NTZ`` (wall-clock court time); the run log's
execution time is a zoned ``TIMESTAMP``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampNTZType()
TZ = T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """Schema plus the rules a row must keep to be used by the jobs.

    ``key`` is the unique key (None for evidence tables, where repeated rows
    only restate existence); ``filled`` lists columns that must never be NULL;
    ``fixed_size`` marks tables whose size does not grow with the data volume
    (lookups, rooms, staff...), the only ones that are broadcast by hint.
    """

    name: str
    schema: T.StructType
    key: str | None
    filled: tuple[str, ...]
    fixed_size: bool = False
    flags: tuple[str, ...] = ()


TABLES: dict[str, TableSpec] = {
    "hearings": TableSpec(
        "hearings",
        _schema(
            ("id_processo_audiencia", L), ("id_processo_trf", L), ("id_tipo_audiencia", L),
            ("id_sala_fisica", L), ("id_pessoa_realizador", L), ("cd_status_audiencia", S),
            ("dt_inicio", TS), ("dt_fim", TS), ("dt_marcacao", TS),
        ),
        key="id_processo_audiencia",
        filled=("dt_inicio", "id_processo_audiencia", "id_processo_trf", "id_tipo_audiencia"),
    ),
    "cases": TableSpec(
        "cases",
        _schema(
            ("id_processo", L), ("nr_processo", S), ("id_agrupamento_fase", L),
            ("id_classe_judicial", L), ("id_orgao_julgador", L), ("cd_processo_status", S),
        ),
        key="id_processo",
        filled=("id_classe_judicial", "id_processo", "nr_processo"),
    ),
    "docket_events": TableSpec(
        "docket_events",
        _schema(("id_processo", L), ("id_evento", L), ("dt_atualizacao", TS), ("ds_texto_final_externo", S)),
        key=None,
        filled=("dt_atualizacao", "id_evento", "id_processo"),
    ),
    "issued_documents": TableSpec(
        "issued_documents",
        _schema(
            ("id_processo_expediente", L), ("id_processo_trf", L), ("id_tipo_processo_documento", L),
            ("dt_criacao_expediente", TS), ("ds_origem_expediente", S),
        ),
        key="id_processo_expediente",
        filled=("dt_criacao_expediente", "id_processo_expediente", "id_processo_trf", "id_tipo_processo_documento"),
    ),
    "party_deadlines": TableSpec(
        "party_deadlines",
        _schema(("id_processo_parte_expediente", L), ("id_processo_expediente", L), ("dt_prazo_legal_parte", TS)),
        key="id_processo_parte_expediente",
        filled=("id_processo_expediente", "id_processo_parte_expediente"),
    ),
    "expert_exams": TableSpec(
        "expert_exams",
        _schema(
            ("id_processo_trf", L), ("id_proc_parte_exp_ultimo", L), ("id_pessoa_perito", L),
            ("id_especialidade", L), ("cd_status_pericia", S), ("dt_marcacao", TS),
        ),
        key=None,
        filled=("cd_status_pericia", "dt_marcacao", "id_especialidade", "id_processo_trf"),
    ),
    "lookups": TableSpec(
        "lookups",
        _schema(("id", L), ("dominio", S), ("descricao", S), ("in_ativo", S)),
        key="id",
        filled=("descricao", "dominio", "id"),
        fixed_size=True,
        flags=("in_ativo",),
    ),
    "rooms": TableSpec(
        "rooms",
        _schema(
            ("id_sala_fisica", L), ("ds_sala_fisica", S), ("id_orgao_julgador", L),
            ("ds_orgao_julgador", S), ("id_municipio", L),
        ),
        key="id_sala_fisica",
        filled=("ds_orgao_julgador", "id_orgao_julgador", "id_sala_fisica"),
        fixed_size=True,
    ),
    "staff": TableSpec(
        "staff",
        _schema(("id_usuario", L), ("ds_nome", S), ("ds_login", S)),
        key="id_usuario",
        filled=("ds_nome", "id_usuario"),
        fixed_size=True,
    ),
    "person_documents": TableSpec(
        "person_documents",
        _schema(
            ("id_pessoa", L), ("ds_nome_pessoa", S), ("in_principal", S),
            ("cd_tipo_documento", S), ("nr_documento", S),
        ),
        key=None,
        filled=("cd_tipo_documento", "ds_nome_pessoa", "id_pessoa", "nr_documento"),
        fixed_size=True,
        flags=("in_principal",),
    ),
    "holiday_rules": TableSpec(
        "holiday_rules",
        _schema(
            ("dt_dia", I), ("dt_mes", I), ("dt_ano", I), ("dt_dia_final", I), ("dt_mes_final", I),
            ("dt_ano_final", I), ("id_orgao_julgador", L), ("id_estado", L), ("id_municipio", L),
            ("in_ativo", S), ("in_suspende_prazo", S), ("in_suspende_audiencia", S), ("ds_evento", S),
        ),
        key=None,
        filled=("ds_evento", "dt_dia", "dt_mes", "in_suspende_prazo"),
        fixed_size=True,
        flags=("in_ativo", "in_suspende_prazo", "in_suspende_audiencia"),
    ),
    "calendar_rules": TableSpec(
        "calendar_rules",
        _schema(
            ("id_regra", L), ("dt_dia", I), ("dt_mes", I), ("dt_ano", I), ("dt_dia_final", I), ("dt_mes_final", I),
            ("dt_ano_final", I), ("id_orgao_julgador", L), ("id_estado", L), ("id_municipio", L),
            ("in_ativo", S), ("in_suspende_prazo", S), ("in_suspende_audiencia", S), ("ds_evento", S),
        ),
        key="id_regra",
        filled=("ds_evento", "dt_dia", "dt_mes", "id_regra", "in_suspende_prazo"),
        fixed_size=True,
        flags=("in_ativo", "in_suspende_prazo", "in_suspende_audiencia"),
    ),
    "run_log": TableSpec(
        "run_log",
        _schema(
            ("id_execucao", S), ("versao_regra", S), ("dt_execucao", TZ), ("usuario", S), ("sessao_id", S),
            ("origem_execucao", S), ("qtd_audiencias_processadas", I), ("qtd_classificadas_efetiva", I),
            ("qtd_classificadas_adiada", I), ("watermark_entrada_dt_audiencia", TS),
            ("watermark_saida_dt_audiencia", TS), ("qtd_audiencias_antes", L), ("qtd_audiencias_depois", L),
            ("duracao_ms", I), ("status", S), ("mensagem_erro", S), ("reprocessa_apos_dias", I),
        ),
        key="id_execucao",
        filled=("dt_execucao", "id_execucao", "origem_execucao", "status", "versao_regra"),
        fixed_size=True,
    ),
    "load_trail": TableSpec(
        "load_trail",
        _schema(
            ("id_execucao", S), ("versao_regra", S), ("dt_inicio_execucao", TS), ("dt_fim_execucao", TS), ("status", S),
            ("watermark_entrada_dt_audiencia", TS), ("watermark_saida_dt_audiencia", TS), ("linhas_gravadas", L),
            ("id_execucao_reprocessada", S), ("fl_intervencao_humana", T.BooleanType()), ("nr_registro", L),
            ("hash_anterior", S), ("hash_log", S),
        ),
        key="id_execucao",
        filled=("dt_inicio_execucao", "id_execucao", "nr_registro", "status", "versao_regra"),
        fixed_size=True,
    ),
}

SOURCE_NAMES = tuple(TABLES)

# Columns of the classified fact table, in storage order.
FLAG_COLUMNS = (
    "flg_incompetencia",
    "flg_inicial_com_subsequente",
    "flg_mesma_categoria_redesignada",
    "flg_una_bipartite",
    "flg_diligencia_na_janela",
    "flg_encerramento_instrucao_na_janela",
    "flg_julgamento_na_janela",
    "flg_tipo8_instrucao_julgamento",
    "flg_pericias_ativas_na_janela",
)

FACT_SCHEMA = _schema(
    ("id_processo_audiencia", L), ("versao_regra", S), ("classificacao", S), ("motivo_classificacao", S),
    *[(f, T.BooleanType()) for f in FLAG_COLUMNS],
    ("data_calculo", TZ), ("hash_condicoes_sinal", S), ("nro_reprocessamento", I),
    ("data_ult_reprocessamento", TZ),
)

FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

RUN_LOG_SCHEMA = TABLES["run_log"].schema
RUN_LOG_COLUMNS = tuple(f.name for f in RUN_LOG_SCHEMA.fields)
