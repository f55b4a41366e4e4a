-- Published v2 hearing outcomes (watermark 2000-01-01, as_of 2026-01-10), stated
-- directly: one row per hearing, the business days of each court numbered and every signal
-- as a correlated EXISTS. Used as an independent check of the Spark plan (DuckDB dialect).
WITH elig AS (
    SELECT h.id_processo_audiencia, h.id_processo_trf, h.id_tipo_audiencia, h.dt_inicio, h.dt_fim,
           CAST(h.dt_inicio AS DATE) AS d, r.id_orgao_julgador, r.id_municipio AS muni,
           c.nr_processo, t.descricao AS ds_tipo, cl.descricao AS ds_classe_judicial,
           s.ds_nome AS magistrado, ph.descricao AS fase
    FROM hearings h
    JOIN lookups t ON t.id = h.id_tipo_audiencia AND t.dominio = 'tipo_audiencia'
    JOIN cases c ON c.id_processo = h.id_processo_trf
    JOIN rooms r ON r.id_sala_fisica = h.id_sala_fisica
    JOIN staff s ON s.id_usuario = h.id_pessoa_realizador
    JOIN lookups cl ON cl.id = c.id_classe_judicial AND cl.dominio = 'classe_judicial'
    JOIN lookups ph ON ph.id = c.id_agrupamento_fase AND ph.dominio = 'agrupamento_fase' AND ph.in_ativo = 'S'
    WHERE h.cd_status_audiencia = 'F'
      AND h.id_tipo_audiencia IN (3, 16, 22, 29, 5, 19, 23, 31, 7, 9, 6, 12, 24, 27, 8)
      AND c.cd_processo_status = 'D'
      AND CAST(h.dt_inicio AS DATE) > DATE '2000-01-01'
      AND CAST(h.dt_fim AS DATE) <= DATE '2026-01-10' - 4
),
rules AS (
    SELECT * FROM holiday_rules
    WHERE in_ativo IN ('S', 'true') AND (in_suspende_prazo IN ('S', 'true') OR in_suspende_audiencia = 'S')
),
closures AS (
    -- first and last day of each rule, once for every year if it has no year of its own
    SELECT id_orgao_julgador, id_estado, id_municipio,
           CAST(try_strptime(printf('%04d-%02d-%02d', y, dt_mes, dt_dia), '%Y-%m-%d') AS DATE) AS first_day,
           CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN dt_ano IS NULL THEN y ELSE coalesce(dt_ano_final, y) END,
                coalesce(dt_mes_final, dt_mes), coalesce(dt_dia_final, dt_dia)), '%Y-%m-%d') AS DATE) AS last_day
    FROM (SELECT *, unnest(CASE WHEN dt_ano IS NULL THEN range(2000, 2027) ELSE [CAST(dt_ano AS BIGINT)] END) AS y FROM rules)
),
calendar_days AS (
    SELECT CAST(unnest(generate_series((SELECT min(d) FROM elig), (SELECT max(d) + 60 FROM elig), INTERVAL 1 DAY)) AS DATE) AS dia
),
closed AS (
    SELECT DISTINCT dia, id_orgao_julgador AS org, id_municipio AS muni
    FROM closures JOIN calendar_days ON dia BETWEEN first_day AND last_day
    WHERE id_estado IS NULL OR id_estado = 26
),
open_days AS (
    -- business days of each court, numbered
    SELECT s.org, s.muni, c.dia, row_number() OVER (PARTITION BY s.org, s.muni ORDER BY c.dia) AS nr
    FROM (SELECT DISTINCT id_orgao_julgador AS org, muni FROM elig) s CROSS JOIN calendar_days c
    WHERE isodow(c.dia) < 6
      AND NOT EXISTS (
        SELECT 1 FROM closed x
        WHERE x.dia = c.dia AND coalesce(x.org = s.org, x.org IS NULL) AND coalesce(x.muni = s.muni, x.muni IS NULL)
      )
),
lim AS (
    -- the deadline's number is three more than that of the last business day up to the hearing
    SELECT e.id_processo_audiencia, o.dia AS limite_3du
    FROM (
        SELECT e.id_processo_audiencia, e.id_orgao_julgador, e.muni, e.d, count(p.dia) AS passed
        FROM elig e LEFT JOIN open_days p ON p.org = e.id_orgao_julgador AND p.muni IS NOT DISTINCT FROM e.muni AND p.dia <= e.d
        GROUP BY ALL
    ) e
    JOIN open_days o ON o.org = e.id_orgao_julgador AND o.muni IS NOT DISTINCT FROM e.muni AND o.nr = e.passed + 3
    WHERE o.dia <= e.d + 60
),
a AS (
    SELECT e.*, l.limite_3du,
           CAST(e.d AS TIMESTAMP) AS w_lo,
           CAST(l.limite_3du AS TIMESTAMP) + INTERVAL 86399 SECOND AS w_hi,
           CAST(l.limite_3du AS TIMESTAMP) AS b_hi
    FROM elig e LEFT JOIN lim l USING (id_processo_audiencia)
),
verdicts AS (
    SELECT * FROM docket_events
    WHERE id_evento IN (385, 219, 220, 221, 442, 444, 446, 448, 450, 452, 455, 466, 471, 11795, 50103,
                        218, 454, 457, 458, 459, 460, 461, 462, 463, 464, 465, 472, 473)
       OR (id_evento = 51 AND lower(ds_texto_final_externo) LIKE '%sentença%')
),
followups AS (
    SELECT x.* FROM issued_documents x
    JOIN lookups t ON t.id = x.id_tipo_processo_documento AND t.dominio = 'tipo_documento'
    WHERE lower(t.descricao) LIKE 'ofício%' OR lower(t.descricao) LIKE 'carta precatória%' OR lower(t.descricao) LIKE 'mandado%'
),
exams AS (
    SELECT p.* FROM expert_exams p
    JOIN party_deadlines pd ON pd.id_processo_parte_expediente = p.id_proc_parte_exp_ultimo
    JOIN issued_documents x ON x.id_processo_expediente = pd.id_processo_expediente
    WHERE p.cd_status_pericia IN ('L', 'S', 'A', 'M')
      AND pd.dt_prazo_legal_parte >= TIMESTAMP '2026-01-09 00:00:00'
      AND x.ds_origem_expediente = 'PERICIA'
      AND EXISTS (SELECT 1 FROM person_documents pe WHERE pe.id_pessoa = p.id_pessoa_perito AND pe.in_principal = 'S')
),
sig AS (
    SELECT a.*,
      coalesce(EXISTS (SELECT 1 FROM docket_events v WHERE v.id_processo = a.id_processo_trf AND v.id_evento IN (941, 371)
                        AND v.dt_atualizacao BETWEEN a.w_lo AND a.w_hi), false) AS jurisdiction,
      coalesce(EXISTS (SELECT 1 FROM followups f WHERE f.id_processo_trf = a.id_processo_trf
                        AND f.dt_criacao_expediente BETWEEN a.w_lo AND a.w_hi), false)
      OR coalesce(EXISTS (SELECT 1 FROM exams p WHERE p.id_processo_trf = a.id_processo_trf
                        AND p.dt_marcacao BETWEEN a.w_lo AND a.w_hi), false) AS measure,
      coalesce(EXISTS (SELECT 1 FROM hearings b WHERE b.id_processo_trf = a.id_processo_trf AND b.id_tipo_audiencia IN (10, 25)
                        AND b.dt_marcacao > a.dt_inicio AND b.dt_marcacao <= a.b_hi), false) AS closing,
      coalesce(EXISTS (SELECT 1 FROM verdicts v WHERE v.id_processo = a.id_processo_trf
                        AND v.dt_atualizacao BETWEEN a.w_lo AND a.w_hi), false)
      OR coalesce(EXISTS (SELECT 1 FROM hearings b WHERE b.id_processo_trf = a.id_processo_trf
                        AND b.id_tipo_audiencia IN (4, 1, 32, 20, 33)
                        AND b.dt_marcacao > a.dt_inicio AND b.dt_marcacao <= a.b_hi), false) AS judgment,
      EXISTS (SELECT 1 FROM verdicts v WHERE v.id_processo = a.id_processo_trf AND v.dt_atualizacao > a.dt_inicio) AS later_verdict,
      (SELECT b.id_tipo_audiencia FROM hearings b
        WHERE b.id_processo_trf = a.id_processo_trf AND b.dt_marcacao > a.dt_inicio
        ORDER BY b.dt_marcacao, b.id_processo_audiencia LIMIT 1) AS next_type,
      EXISTS (SELECT 1 FROM hearings b WHERE b.id_processo_trf = a.id_processo_trf AND b.dt_marcacao > a.dt_inicio) AS has_next
    FROM a
),
cat AS (
    SELECT *,
      CASE WHEN id_tipo_audiencia IN (3, 16, 22, 29) THEN 'Inicial'
           WHEN id_tipo_audiencia IN (5, 19, 23, 31, 7, 9) THEN 'UNA'
           WHEN id_tipo_audiencia IN (6, 12, 24, 27) THEN 'Instrução'
           WHEN id_tipo_audiencia = 8 THEN 'Instrução e Julgamento' END AS categoria,
      CASE WHEN next_type IN (3, 16, 22, 29) THEN 'Inicial'
           WHEN next_type IN (5, 19, 23, 31, 7, 9) THEN 'UNA'
           WHEN next_type IN (6, 12, 24, 27) THEN 'Instrução'
           WHEN next_type = 8 THEN 'Instrução e Julgamento'
           WHEN next_type IN (10, 25) THEN 'Encerramento de Instrução'
           WHEN next_type = 4 THEN 'Julgamento'
           WHEN next_type IN (1, 32, 20, 33) THEN 'Conciliação em Conhecimento' END AS next_cat
    FROM sig
),
ruled AS (
    SELECT *,
      CASE
        WHEN jurisdiction THEN '0'
        WHEN next_cat = categoria THEN '1'
        WHEN id_tipo_audiencia = 8 THEN '1.5'
        WHEN categoria = 'Inicial' AND (has_next OR later_verdict) THEN '2'
        WHEN categoria = 'UNA' AND next_cat IN ('Instrução', 'Encerramento de Instrução') AND measure AND closing THEN '3a'
        WHEN categoria = 'UNA' AND next_cat IN ('Instrução', 'Encerramento de Instrução') AND NOT measure AND judgment THEN '3b'
        WHEN categoria = 'UNA' AND next_cat IN ('Instrução', 'Encerramento de Instrução') THEN '3c'
        WHEN categoria = 'UNA' AND has_next THEN '3d'
        WHEN categoria = 'Instrução' AND measure AND closing THEN '4'
        WHEN categoria = 'Instrução' AND measure AND judgment THEN '4a'
        WHEN categoria = 'Instrução' AND NOT measure AND judgment THEN '4b'
        WHEN categoria = 'Instrução' AND NOT measure AND closing THEN '4c'
        WHEN categoria = 'Instrução' AND has_next THEN '4d'
        ELSE 'default' END AS regra
    FROM cat
)
SELECT id_processo_audiencia, nr_processo, id_processo_trf AS id_processo, id_orgao_julgador,
       dt_inicio AS dt_audiencia,
       replace(ds_tipo, ' por videoconferência', '') AS tipo_audiencia,
       CASE WHEN strpos(ds_tipo, ' por videoconferência') > 0 THEN 'Videoconferência' ELSE 'Presencial' END AS modalidade,
       ds_classe_judicial, magistrado,
       CASE WHEN regra IN ('1', '3c', '4c', 'default') THEN 'Adiada' ELSE 'Efetiva' END AS status,
       fase, CAST(NULL AS DATE) AS dt_ult_mov, '2026-01-10' AS dta_ref, regra, limite_3du
FROM ruled
WHERE limite_3du IS NOT NULL AND limite_3du < DATE '2026-01-10'
