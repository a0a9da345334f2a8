"""SQL implementations of the collection and write-off queries, with steps parameterized by table names and run date."""

from claimloom.queries.payments_sql import KEY

TODAY = "DATE '2026-10-01'"
LETTER_EVENTS = "('INITIAL LETTER', 'FOLLOW UP LETTER')"

EVENTS = f"""
    SELECT {KEY}, n::INT AS event_seq, e.status, e.updt_dtm
    FROM (SELECT {KEY}, unnest(history) AS e, generate_subscripts(history, 1) AS n FROM collection_cases)"""


def _provider_classes(receivables: str) -> str:
    return f"""
    SELECT {KEY}, clcl_id, clcl_sub_type, acpr_payee_id AS prpr_id, CASE
        WHEN acpr_payee_id IN (SELECT prpr_id FROM providers WHERE '8017' IN [w.wmds_seq_no FOR w IN warnings])
            THEN 'VA'
        WHEN clcl_ntwk_ind IN ('I', 'P') THEN 'PAR' WHEN clcl_ntwk_ind = 'O' THEN 'NON-PAR' END AS provider_type
    FROM {receivables} JOIN claims USING (clcl_id)"""


def _case_opening(cases: str, receivables: str, run_date: str) -> str:
    return f"""
SELECT {KEY}, provider_type, acpr_create_dt, acpr_net_amt, 'OPEN' AS status, {run_date} + INTERVAL 6 HOUR AS updt_dtm
FROM {receivables} JOIN ({_provider_classes(receivables)}) USING ({KEY}) ANTI JOIN {cases} USING ({KEY})
WHERE acpr_sts = 'A' AND (acpr_type = 'MO' OR acpr_type = 'MR' AND excd_id IN ('THS', 'VXD', 'PHI'))
    AND acpr_net_amt >= 25 AND provider_type IS NOT NULL
    AND {run_date} - acpr_create_dt::DATE >= if(provider_type = 'PAR', 1, 2)"""


def transitions(cases: str, receivables: str) -> str:
    return f"""
SELECT {KEY}, old_status, CASE WHEN event = 'HOLD REMOVED' THEN 'REOPEN' ELSE coalesce(event, old_status) END AS status,
    event, net AS acpr_net_amt
FROM (
    SELECT {KEY}, status AS old_status, if(r.acpr_ref_id IS NULL, c.acpr_net_amt, coalesce(r.acpr_net_amt, 0)) AS net,
        CASE WHEN acpr_sts = 'V' THEN 'VOID' WHEN coalesce(net, 0) = 0 THEN 'CLOSE'
            WHEN held AND status <> 'HOLD' THEN 'HOLD' WHEN held IS NULL AND status = 'HOLD' THEN 'HOLD REMOVED'
        END AS event
    FROM {cases} c LEFT JOIN {receivables} r USING ({KEY}) LEFT JOIN (
        SELECT DISTINCT acpr_ref_id, acpr_sub_type, true AS held FROM receivable_ledger
        WHERE acrh_event_type = 'W' AND trim(acrh_mctr_rsn, ' ') = 'HOLD'
    ) USING (acpr_ref_id, acpr_sub_type)
    WHERE status IN ('OPEN', 'HOLD', 'REOPEN')
)"""


def _workable_cases(cases: str, receivables: str, run_date: str) -> str:
    return f"""
    SELECT *, ({run_date} - acpr_create_dt::DATE)::INT AS age, {run_date} - last_ltr_dt::DATE AS gap
    FROM (SELECT {KEY}, status, acpr_create_dt, acpr_net_amt, last_ltr_dt FROM {cases})
    JOIN ({_provider_classes(receivables)}) USING ({KEY}) WHERE status IN ('OPEN', 'REOPEN')"""


def letters(cases: str, receivables: str, run_date: str) -> str:
    return f"""
SELECT {KEY}, acpr_create_dt, acpr_net_amt, clcl_id, clcl_sub_type,
    prpr_id, prpr_name, prpr_add1, prpr_add2, prpr_city, prpr_state, prpr_cntry,
    last_ltr_dt, provider_type, if(last_ltr_dt IS NULL, 'INITIAL LETTER', 'FOLLOW UP LETTER') AS letter_type
FROM ({_workable_cases(cases, receivables, run_date)}) JOIN providers USING (prpr_id)
WHERE acpr_net_amt >= 25 AND CASE
    WHEN last_ltr_dt IS NULL THEN CASE provider_type
        WHEN 'PAR' THEN age BETWEEN 1 AND 9 WHEN 'NON-PAR' THEN age BETWEEN 2 AND 5
        WHEN 'VA' THEN age BETWEEN 1 AND 4 END
    WHEN gap >= 2 THEN CASE provider_type
        WHEN 'PAR' THEN age < 7 OR age < 10 AND acpr_net_amt >= 50 WHEN 'NON-PAR' THEN age < 6
        WHEN 'VA' THEN age < 5 END
    END"""


def stops(cases: str, receivables: str, run_date: str) -> str:
    return f"""
SELECT {KEY}, provider_type, age AS age_days, acpr_net_amt, 'CLOSE' AS status
FROM ({_workable_cases(cases, receivables, run_date)})
WHERE CASE provider_type
    WHEN 'VA' THEN age >= 5 WHEN 'NON-PAR' THEN age >= 6
    WHEN 'PAR' THEN age >= 10 OR age >= 7 AND acpr_net_amt < 50 END"""


def collection_run(
    name: str, cases: str, receivables: str, run_date: str = TODAY
) -> str:
    """Build the CTEs for one run, including ``<name>_letters`` (letters issued) and ``<name>`` (resulting cases)."""
    run_time = f"{run_date} + INTERVAL 6 HOUR"
    return f"""
{name}_opened AS MATERIALIZED (
    SELECT * FROM (
        SELECT {KEY}, acpr_create_dt, acpr_net_amt, status, updt_dtm, last_ltr_dt, false AS opened FROM {cases}
        UNION ALL BY NAME SELECT * EXCLUDE (provider_type), true AS opened FROM ({_case_opening(cases, receivables, run_date)})
    )
),
{name}_moved AS MATERIALIZED (
    SELECT c.* REPLACE (
        coalesce(t.status, c.status) AS status, if(t.status IS NULL, c.acpr_net_amt, t.acpr_net_amt) AS acpr_net_amt,
        if(event IS NOT NULL OR t.status IS NOT NULL AND r.acpr_ref_id IS NOT NULL, {run_time}, updt_dtm) AS updt_dtm
    ), event
    FROM {name}_opened c LEFT JOIN ({transitions(f"{name}_opened", receivables)}) t USING ({KEY})
    LEFT JOIN {receivables} r USING ({KEY})
),
{name}_letters AS MATERIALIZED ({letters(f"{name}_moved", receivables, run_date)}),
{name} AS MATERIALIZED (
    SELECT c.* REPLACE (coalesce(s.status, c.status) AS status, if(sent > 0, {run_time}, last_ltr_dt) AS last_ltr_dt),
        s.status IS NOT NULL AS stopped, coalesce(sent, 0)::INT AS letters, letter_type
    FROM {name}_moved c LEFT JOIN ({stops(f"{name}_moved", receivables, run_date)}) s USING ({KEY})
    LEFT JOIN (SELECT {KEY}, letter_type, count(*) AS sent FROM {name}_letters GROUP BY ALL) USING ({KEY})
)"""


def _candidates(cases: str, receivables: str) -> str:
    return f"""
    SELECT r.* FROM {receivables} r JOIN {cases} c USING ({KEY})
    WHERE acpr_sts = 'A' AND r.acpr_net_amt > 0 AND acpr_payee_id IS NOT NULL AND c.status = 'CLOSE'"""


def write_offs(cases: str, receivables: str) -> str:
    return f"""
SELECT acpr_payee_id AS prpr_id, {KEY}, acpr_orig_amt, coalesce(acpr_recov_amt, 0) AS acpr_recov_amt,
    coalesce(acpr_woff_amt, 0) AS current_woff_amt, acpr_net_amt AS write_off_amt,
    (sum(acpr_net_amt) OVER (PARTITION BY acpr_payee_id))::DECIMAL(19, 4) AS provider_net_amt,
    'WRITE-OFF COMPLETED' AS write_off_status
FROM ({_candidates(cases, receivables)}) QUALIFY provider_net_amt < 100"""


def after_write_offs(receivables: str, write_off_summary: str) -> str:
    return f"""
    SELECT r.* REPLACE (
        if(write_off_amt IS NULL, acpr_sts, 'I') AS acpr_sts,
            if(write_off_amt IS NULL, acpr_net_amt, 0) AS acpr_net_amt,
        coalesce(current_woff_amt + write_off_amt, acpr_woff_amt)::DECIMAL(19, 4) AS acpr_woff_amt
    ) FROM {receivables} r LEFT JOIN {write_off_summary} USING ({KEY})"""


def _day_of_cycle(day: int) -> str:
    run_date = f"DATE '2026-10-{day:02}'"
    cases = f"cases_{day - 1}"
    receivables = f"receivables_{day - 1}"
    return f"""
{collection_run(f"run_{day}", cases, receivables, run_date)},
forgiven_{day} AS MATERIALIZED ({write_offs(f"run_{day}", receivables)}),
receivables_{day} AS MATERIALIZED ({after_write_offs(receivables, f"forgiven_{day}")}),
cases_{day} AS MATERIALIZED (
    SELECT {KEY}, run.acpr_create_dt, run.updt_dtm, run.status,
        if(w.write_off_amt IS NULL, run.acpr_net_amt, 0) AS acpr_net_amt, run.last_ltr_dt,
        run.letters + coalesce(old.letters, 0) AS letters,
        if(opened, {run_date}, old.opened_on) AS opened_on, if(stopped, {run_date}, old.stopped_on) AS stopped_on,
        if(w.write_off_amt IS NULL, old.written_off_on, {run_date}) AS written_off_on,
        coalesce(w.write_off_amt, old.write_off_amt, 0)::DECIMAL(19, 4) AS write_off_amt
    FROM run_{day} run LEFT JOIN {cases} old USING ({KEY}) LEFT JOIN forgiven_{day} w USING ({KEY})
)"""


_SOURCE_TABLES = ("collection_cases", "receivables")

COLLECTION_CASE_OPENING = _case_opening(*_SOURCE_TABLES, TODAY)
COLLECTION_CASE_TRANSITIONS = transitions(*_SOURCE_TABLES)
COLLECTION_LETTERS_DUE = letters(*_SOURCE_TABLES, TODAY)
COLLECTION_STOP_LETTERS = stops(*_SOURCE_TABLES, TODAY)
WRITE_OFF_RUN = write_offs(*_SOURCE_TABLES)

COLLECTION_PROVIDER_CLASSES = f"""
SELECT * EXCLUDE (clcl_sub_type), (prpr_id IN (SELECT prpr_id FROM providers)) IS TRUE AS in_master
FROM ({_provider_classes("receivables")}) SEMI JOIN collection_cases USING ({KEY})"""

COLLECTION_RUN = f"""
WITH {collection_run("run", *_SOURCE_TABLES)}
SELECT {KEY}, status, acpr_net_amt, opened, stopped, letters, letter_type, last_ltr_dt, updt_dtm FROM run"""

COLLECTION_HISTORY_APPEND = f"""
WITH {collection_run("run", *_SOURCE_TABLES)},
added AS (
    SELECT {KEY}, coalesce(len(history), 0) AS stored, [name FOR name IN
        [if(opened OR c.status = 'OPEN' AND ('OPEN' IN [e.status FOR e IN history]) IS NOT TRUE, 'OPEN', NULL), event]
        || [letter_type FOR copy IN range(letters)] || [if(stopped, 'STOP LETTERS', NULL)]
        IF name IS NOT NULL] AS events
    FROM run LEFT JOIN collection_cases c USING ({KEY})
)
SELECT {KEY}, (stored + generate_subscripts(events, 1))::INT AS event_seq, unnest(events) AS status,
    {TODAY} + INTERVAL 6 HOUR AS updt_dtm
FROM added"""

COLLECTION_LETTER_EXPORT = rf"""
WITH {collection_run("run", *_SOURCE_TABLES)}
SELECT prpr_id, provider_type, letter_type,
    min(nullif(trim(regexp_replace(prpr_name, '[\x00-\x08\x0b\x0c\x0e-\x1f\x{{fffe}}\x{{ffff}}]', '', 'g'), ' '), ''))
        AS prpr_name,
    count(*) AS letters, count(DISTINCT ({KEY})) AS cases,
    sum(acpr_net_amt) FILTER (copy = 1)::DECIMAL(19, 4) AS amount_due, min(acpr_create_dt) AS oldest_create_dt
FROM (SELECT *, row_number() OVER (PARTITION BY {KEY}) AS copy FROM run_letters)
GROUP BY prpr_id, provider_type, letter_type"""

_DAYS = range(1, 11)

_TEN_DAY_CYCLE = f"""
receivables_0 AS (SELECT * FROM receivables),
cases_0 AS (
    SELECT *, 0 AS letters, NULL::DATE AS opened_on, NULL::DATE AS stopped_on, NULL::DATE AS written_off_on,
        0 AS write_off_amt
    FROM collection_cases
), {", ".join(_day_of_cycle(day) for day in _DAYS)}"""

COLLECTION_DAILY_CYCLE = (
    f"WITH {_TEN_DAY_CYCLE} SELECT * EXCLUDE (acpr_create_dt, updt_dtm) FROM cases_10"
)

COLLECTION_LETTER_FORECAST = f"""
WITH {_TEN_DAY_CYCLE}
SELECT last_ltr_dt::DATE AS run_date, provider_type, letter_type, sum(letters)::BIGINT AS letters, count(*) AS cases,
    sum(acpr_net_amt)::DECIMAL(19, 4) AS amount_due
FROM ({" UNION ALL ".join(f"SELECT * FROM run_{day} WHERE letters > 0" for day in _DAYS)})
JOIN ({_provider_classes("receivables")}) USING ({KEY}) GROUP BY 1, 2, 3"""

WRITE_OFF_PROVIDER_BALANCES = f"""
SELECT acpr_payee_id AS prpr_id, count(*) AS receivable_count, sum(acpr_net_amt)::DECIMAL(19, 4) AS provider_net_amt,
    provider_net_amt < 100 AS under_limit
FROM ({_candidates(*_SOURCE_TABLES)}) GROUP BY acpr_payee_id"""

WRITE_OFF_LIMIT_WHAT_IF = f"""
SELECT write_off_limit, count(*) AS provider_count, sum(receivable_count)::BIGINT AS receivable_count,
    sum(provider_net_amt)::DECIMAL(19, 4) AS write_off_amt
FROM ({WRITE_OFF_PROVIDER_BALANCES})
JOIN (VALUES (50), (100), (250), (500), (1000)) limits(write_off_limit) ON provider_net_amt < write_off_limit
GROUP BY write_off_limit"""

WRITE_OFF_POSTINGS = f"""
WITH forgiven AS ({WRITE_OFF_RUN})
SELECT {KEY}, write_off_amt IS NOT NULL AS written_off, acpr_sts, r.acpr_net_amt, acpr_woff_amt,
    if(written_off, 0, c.acpr_net_amt) AS case_net_amt,
    if(written_off, {TODAY} + INTERVAL 6 HOUR, updt_dtm) AS case_updt_dtm,
    coalesce(stored_rows, 0) + written_off::INT AS swof_rows,
    coalesce(len([e FOR e IN history IF e.status = 'WRITE-OFF']), 0) + written_off::INT AS write_off_events
FROM ({after_write_offs("receivables", "forgiven")}) r
LEFT JOIN forgiven USING ({KEY}) LEFT JOIN collection_cases c USING ({KEY}) LEFT JOIN (
    SELECT {KEY}, count(*) AS stored_rows FROM receivable_ledger
    WHERE acrh_event_type = 'W' AND acrh_mctr_rsn = 'SWOF' GROUP BY ALL
) USING ({KEY})"""

CASE_ACTIVITY_LISTING = f"""
WITH latest AS (
    SELECT * FROM ({EVENTS})
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY updt_dtm DESC NULLS LAST, event_seq DESC) = 1
)
SELECT row_number() OVER (ORDER BY c.updt_dtm DESC NULLS LAST, {KEY}) AS row_no, {KEY}, c.status, c.updt_dtm,
    acpr_net_amt, latest.status AS last_event, latest.updt_dtm AS last_event_dtm,
    coalesce(len(history), 0)::INT AS event_count,
    coalesce(len([e FOR e IN history IF e.status IN {LETTER_EVENTS}]), 0)::INT AS letters
FROM collection_cases c LEFT JOIN latest USING ({KEY})"""

CASE_EVENT_LISTING = f"""
SELECT row_number() OVER (ORDER BY updt_dtm DESC NULLS LAST, {KEY}, event_seq DESC) AS row_no, * FROM ({EVENTS})"""

LETTER_YIELD = f"""
WITH sent AS (
    SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY updt_dtm)::INT AS letter_no,
        lead(updt_dtm) OVER (PARTITION BY {KEY} ORDER BY updt_dtm) AS next_at
    FROM (SELECT DISTINCT {KEY}, updt_dtm FROM ({EVENTS}) WHERE status IN {LETTER_EVENTS} AND updt_dtm IS NOT NULL)
),
credited AS (
    SELECT {KEY}, letter_no, count(*) AS postings, sum(acrh_amt) AS amount
    FROM sent JOIN receivable_ledger USING ({KEY})
    WHERE acrh_event_type = 'R' AND acrh_create_dt BETWEEN updt_dtm AND updt_dtm + INTERVAL 168 HOUR
        AND (acrh_create_dt < next_at OR next_at IS NULL)
    GROUP BY ALL
)
SELECT acpr_type, letter_no, count(*) AS letters, count(postings) AS answered,
    coalesce(sum(postings), 0)::BIGINT AS payments, coalesce(sum(amount), 0)::DECIMAL(19, 4) AS recovered,
    answered / letters AS answer_rate
FROM sent LEFT JOIN credited USING ({KEY}, letter_no) GROUP BY acpr_type, letter_no"""

CASE_TRANSITION_TIMES = f"""
WITH moves AS (
    SELECT {KEY}, lag(status) OVER history AS from_event, status AS to_event,
        updt_dtm::DATE - lag(updt_dtm::DATE) OVER history AS days
    FROM (
        SELECT {KEY}, status, updt_dtm, min(event_seq) AS event_seq FROM ({EVENTS})
        WHERE status IS NOT NULL AND updt_dtm IS NOT NULL GROUP BY ALL
    )
    WINDOW history AS (PARTITION BY {KEY} ORDER BY updt_dtm, event_seq)
)
SELECT from_event, to_event, count(*) AS moves, count(DISTINCT ({KEY})) AS case_count, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2]::INT AS median_days, max(days)::INT AS max_days
FROM moves WHERE from_event IS NOT NULL GROUP BY from_event, to_event"""
