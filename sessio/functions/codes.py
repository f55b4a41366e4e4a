"""Code sets of the hearing domain.

These values must equal the court system's own codes; they are stated here
once, in natural order, and every job reads them from this module.
"""

from __future__ import annotations

# Hearing type ids per rule category.
INICIAL = (3, 16, 22, 29)
UNA = (5, 19, 23, 31, 7, 9)
INSTRUCAO = (6, 12, 24, 27)
INSTRUCAO_JULGAMENTO = (8,)
ENCERRAMENTO = (10, 25)
JULGAMENTO = (4,)
CONCILIACAO = (1, 32, 20, 33)

# Category labels, keyed by the type ids above.
CAT_INICIAL = "Inicial"
CAT_UNA = "UNA"
CAT_INSTRUCAO = "Instrução"
CAT_INSTRUCAO_JULGAMENTO = "Instrução e Julgamento"
CAT_ENCERRAMENTO = "Encerramento de Instrução"
CAT_JULGAMENTO = "Julgamento"
CAT_CONCILIACAO = "Conciliação em Conhecimento"

CATEGORY_OF_TYPES: tuple[tuple[str, tuple[int, ...]], ...] = (
    (CAT_INICIAL, INICIAL),
    (CAT_UNA, UNA),
    (CAT_INSTRUCAO, INSTRUCAO),
    (CAT_INSTRUCAO_JULGAMENTO, INSTRUCAO_JULGAMENTO),
    (CAT_ENCERRAMENTO, ENCERRAMENTO),
    (CAT_JULGAMENTO, JULGAMENTO),
    (CAT_CONCILIACAO, CONCILIACAO),
)

# The fifteen hearing types whose outcome the v2 rules evaluate.
V2_EVALUATED_TYPES = INICIAL + UNA + INSTRUCAO + INSTRUCAO_JULGAMENTO

# Hearing types of the summary and expedited rites; all others are ordinary.
RITE_SUMMARY = (7, 9)
RITE_EXPEDITED = (12, 16, 19, 27, 29, 31)

# Booked hearing types that are judgment evidence (judgment and conciliation).
JUDGMENT_BOOKING_TYPES = JULGAMENTO + CONCILIACAO

# Docket event codes of a verdict on the merits (466 is a settlement).
VERDICT_MERITS = (385, 219, 220, 221, 442, 444, 446, 448, 450, 452, 455, 466, 471, 11795, 50103)
# Docket event codes of a verdict without judging the merits.
VERDICT_NO_MERITS = (218, 454, 457, 458, 459, 460, 461, 462, 463, 464, 465, 472, 473)
# Case sent to the judge for a verdict; counts only when its text says so.
SENT_FOR_VERDICT = 51
SENT_FOR_VERDICT_TEXT = "sentença"
# Settlement code whose meaning as verdict evidence is in doubt.
SETTLEMENT_DOUBT = 473

# Lack-of-jurisdiction docket events.
JURISDICTION_EVENTS = (941, 371)

# Issued-document type prefixes of follow-up measures.
FOLLOW_UP_PREFIXES = ("Ofício", "Carta Precatória", "Mandado")

# Expert exam status codes that are still open, with their panel labels.
OPEN_EXAM_LABELS = (
    ("L", "Aguardando Laudo"),
    ("S", "Aguardando Esclarecimentos"),
    ("A", "Aguardando Laudo (Ausência de partes) - LEGADO"),
    ("M", "Aguardando Laudo (Designada) - LEGADO"),
)
OPEN_EXAM_STATUS = tuple(code for code, _ in OPEN_EXAM_LABELS)
EXAM_ORIGIN = "PERICIA"

# v1 evidence: text and catalog-path patterns (case-insensitive LIKE).
V1_TEXT_PATTERN = "Conclusos%sentença%"
V1_PATH_PATTERN = "Magistrado|Julgamento%"
V1_EXCLUDED_TYPE = 4

# Suffix of hearing type labels held by videoconference.
VIDEO_SUFFIX = " por videoconferência"
MODALITY_VIDEO = "Videoconferência"
MODALITY_IN_PERSON = "Presencial"

# Statuses.
HELD = "F"
SCHEDULED = "M"
CASE_DISTRIBUTED = "D"
EFETIVA = "Efetiva"
ADIADA = "Adiada"
PROGRAMADA = "Programada"

# The court system's state id for state-scoped holidays.
DEFAULT_STATE = 26

# Hearing type catalog: category and variant per type id 1..37.
CATALOG_SIZE = 37
CATALOG_OUT_OF_SCOPE = "Fora do Escopo"
CATALOG_CATEGORIES = (
    (CAT_INICIAL, INICIAL),
    (CAT_UNA, UNA),
    (CAT_INSTRUCAO, INSTRUCAO),
    (CAT_ENCERRAMENTO, ENCERRAMENTO),
    (CAT_JULGAMENTO, JULGAMENTO),
    (CAT_INSTRUCAO_JULGAMENTO, INSTRUCAO_JULGAMENTO),
)
CATALOG_VARIANTS = (
    ("presencial", (3, 5, 6, 10, 4, 8)),
    ("sumaríssimo", (16, 19, 12)),
    ("videoconferência", (22, 23, 24, 25)),
    ("videoconf_sumaríssimo", (29, 31, 27)),
    ("RS", (7, 9)),
)
