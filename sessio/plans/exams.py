"""Open expert exams: the monitoring panel, and the hearings that wait for one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.expressions import decode
from ..operators.calendar import court_scopes
from ..sources.tables import Sources
from .hearings import CASE, ID, HearingRun


def decode_exam_status(src: Sources) -> DataFrame:
    """Each distinct exam status code with its panel label (NULL when unmapped) and row count."""
    return src.expert_exams.groupBy("cd_status_pericia").agg(F.count(F.lit(1)).alias("n")).select(
        "cd_status_pericia", decode("cd_status_pericia", codes.OPEN_EXAM_LABELS).alias("status_label"), "n"
    )


def open_exam_panel(src: Sources, as_of: dt.date) -> DataFrame:
    """Distinct open exams with case, court, speciality, expert, dates and status label (names trimmed).

    Inner matches: the case, its court's name, the speciality, the latest
    party deadline whose document came from the exam unit, and the expert's
    primary identity documents (each one gives a row). The expert's login is
    optional. No deadline filter is applied.
    """
    exams = src.expert_exams.where(F.col("cd_status_pericia").isin(*codes.OPEN_EXAM_STATUS))
    cases = src.cases.select(
        F.col("id_processo").alias("id_processo_trf"), "nr_processo", F.col("id_orgao_julgador").alias("court")
    )
    courts = F.broadcast(court_scopes(src.rooms).select(F.col("id_orgao_julgador").alias("court"), "ds_orgao_julgador"))
    spec = src.lookup_domain("especialidade").select(F.col("id").alias("id_especialidade"), F.trim("descricao").alias("especialidade"))
    deadlines = src.party_deadlines.select(
        F.col("id_processo_parte_expediente").alias("id_proc_parte_exp_ultimo"), "id_processo_expediente", "dt_prazo_legal_parte"
    )
    docs = src.issued_documents.where(F.col("ds_origem_expediente") == codes.EXAM_ORIGIN).select("id_processo_expediente")
    people = src.person_documents.where(F.col("in_principal") == "S").select(
        F.col("id_pessoa").alias("id_pessoa_perito"), F.trim("ds_nome_pessoa").alias("perito")
    )
    logins = src.staff.select(F.col("id_usuario").alias("id_pessoa_perito"), F.col("ds_login").alias("login_perito"))
    ref = (as_of - dt.timedelta(days=1)).strftime("%d/%m/%Y")
    j = (
        exams.join(spec, "id_especialidade")
        .join(people, "id_pessoa_perito")
        .join(logins, "id_pessoa_perito", "left")
        .join(deadlines, "id_proc_parte_exp_ultimo")
        .join(docs, "id_processo_expediente", "left_semi")
        .join(cases, "id_processo_trf")
        .join(courts, "court")
    )
    return j.select(
        "nr_processo",
        F.col("ds_orgao_julgador").alias("orgao_julgador"),
        "especialidade",
        "perito",
        "login_perito",
        F.date_format("dt_marcacao", "dd/MM/yyyy").alias("data_marcacao"),
        decode("cd_status_pericia", codes.OPEN_EXAM_LABELS).alias("status_pericia"),
        F.date_format("dt_prazo_legal_parte", "dd/MM/yyyy").alias("prazo_entrega"),
        F.lit(ref).alias("data_referencia"),
    ).distinct()


def hearings_awaiting_exam(run: HearingRun) -> DataFrame:
    """Scheduled hearings whose case has an open expert exam, with the exams' deadlines and how urgent they are.

    Exams are summed up by case before they meet the hearings. A repeated exam row counts once; a deadline counts
    only if the exam unit issued its document.
    """
    src = run.src
    issued = src.issued_documents.where(F.col("ds_origem_expediente") == codes.EXAM_ORIGIN).select("id_processo_expediente")
    deadlines = src.party_deadlines.join(issued, "id_processo_expediente", "left_semi").select(
        F.col("id_processo_parte_expediente").alias("id_proc_parte_exp_ultimo"), F.col("dt_prazo_legal_parte").alias("prazo")
    )
    exams = src.expert_exams.where(F.col("cd_status_pericia").isin(*codes.OPEN_EXAM_STATUS)).distinct().join(deadlines, "id_proc_parte_exp_ultimo", "left")
    by_case = exams.groupBy(F.col(CASE).alias("id_processo")).agg(
        F.count("*").alias("qtd_pericias"), F.min("prazo").alias("primeiro_prazo"), F.max("prazo").alias("ultimo_prazo"), F.count_if(F.col("prazo").isNull()).alias("_without")
    )
    yesterday = F.lit(dt.datetime.combine(run.p.as_of - dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    urgency = (
        F.when(F.col("primeiro_prazo") < yesterday, "vencido").when(F.col("ultimo_prazo") > F.col("dt_audiencia"), "apos_audiencia")
        .when(F.col("_without") > 0, "sem_prazo").otherwise("no_prazo")
    )
    return run.scheduled.join(by_case, "id_processo").select(
        ID, "dt_audiencia", "id_orgao_julgador", "qtd_pericias", "primeiro_prazo", "ultimo_prazo", urgency.alias("situacao")
    )
