"""SQL implementations of the master data queries. Synthetic member phone numbers are omitted."""

_FEED_LINES = r"""
split_lines AS (
    SELECT *, string_split(CASE WHEN raw_line LIKE '%' || chr(13) THEN raw_line[:-2] ELSE raw_line END, ',') AS parts
    FROM feed_lines WHERE line_no <> 1
),
layouts(feed, width, id_fields) AS (
    VALUES ('person', 6, [1]), ('employee', 4, [1]), ('contact', 3, [1]),
           ('entity_address', 2, [1, 2]), ('address', 5, [1, 5]), ('state', 4, [1])
),
checked_lines AS (
    SELECT file_id, line_no, feed, raw_line, [nullif(part, '') FOR part IN parts] AS f,
        CASE
            WHEN width IS NULL THEN 'unknown feed'
            WHEN raw_line IS NULL OR len(parts) <> width THEN 'field count'
            WHEN false IN [regexp_full_match(parts[i], '[0-9]{0,18}') FOR i IN id_fields] THEN 'bad id'
            WHEN feed = 'person' AND (length(parts[2]) > 50 OR length(parts[3]) > 50 OR length(parts[4]) > 100
                OR length(parts[5]) > 50 OR length(parts[6]) > 30) THEN 'too long'
        END AS problem
    FROM split_lines LEFT JOIN layouts USING (feed)
),
good_lines AS (SELECT *, try_cast(f[1] AS BIGINT) AS id FROM checked_lines WHERE problem IS NULL)"""

_PEOPLE = r"""
dated AS (
    SELECT *, split_part(trim(f[6], ' '), ' ', 1) AS dob, [try_cast(n AS INT) FOR n IN string_split(dob, '/')] AS mdy
    FROM good_lines WHERE feed = 'person'
),
people AS (
    SELECT file_id, line_no, id AS meme_ck, f[2] AS first_name, f[3] AS last_name, left(f[5], 1) AS mid_init,
        CASE
            WHEN dob LIKE '0000-%' OR dob LIKE '%/0000' THEN NULL
            WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') THEN try_cast(dob AS DATE)
            WHEN regexp_full_match(dob, '\d\d?/\d\d?/\d{4}') THEN try(make_date(mdy[3], mdy[1], mdy[2]))
            WHEN regexp_full_match(dob, '\d\d?/\d\d?/\d\d')
                THEN try(make_date(mdy[3] + if(mdy[3] < 30, 2000, 1900), mdy[1], mdy[2]))
        END AS birth_dt
    FROM dated
)"""

FEED_LINE_QUARANTINE = f"""
WITH {_FEED_LINES}
SELECT file_id, line_no, feed, raw_line, problem FROM checked_lines WHERE problem IS NOT NULL"""

MEMBER_MASTER_LOAD = f"""
WITH {_FEED_LINES}, {_PEOPLE}
SELECT 50000 + row_number() OVER (ORDER BY meme_ck NULLS FIRST, file_id, line_no) AS meme_id,
    meme_ck, first_name, last_name, mid_init, birth_dt
FROM people"""

MEMBER_MASTER_UPSERT = f"""
WITH {_FEED_LINES}, {_PEOPLE},
delivered AS (
    SELECT * FROM people WHERE meme_ck IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meme_ck ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT meme_ck, meme_id, first_name, last_name, mid_init, birth_dt, 'unchanged' AS action
FROM members ANTI JOIN delivered USING (meme_ck)
UNION ALL
SELECT meme_ck, meme_id, d.first_name, d.last_name, d.mid_init, d.birth_dt,
    if((d.first_name, d.last_name, d.mid_init, d.birth_dt)
        IS DISTINCT FROM (m.first_name, m.last_name, m.mid_init, m.birth_dt), 'updated', 'unchanged')
FROM members m JOIN delivered d USING (meme_ck)
UNION ALL
SELECT meme_ck, (SELECT coalesce(max(meme_id), 50000) FROM members) + row_number() OVER (ORDER BY meme_ck),
    first_name, last_name, mid_init, birth_dt, 'inserted'
FROM delivered ANTI JOIN members USING (meme_ck)"""


def _provider_master(name_expr: str, tax_id_expr: str) -> str:
    return rf"""
WITH {_FEED_LINES},
latest AS (
    SELECT * FROM good_lines QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY file_id DESC, line_no DESC) = 1
),
practices AS (
    SELECT DISTINCT id AS entity_id, try_cast(f[2] AS BIGINT) AS address_id
    FROM good_lines WHERE feed = 'entity_address'
)
SELECT printf('P1026%05d', 100 + row_number() OVER (ORDER BY entity_id, address_id)) AS prpr_id,
    {name_expr} AS prpr_name, employee.f[2] AS prpr_npi, {tax_id_expr} AS mctn_id,
    address.f[2] AS prpr_add1, address.f[3] AS prpr_add2, address.f[4] AS prpr_city,
    state.f[2] AS prpr_state, state.f[3] AS prpr_cntry,
    CASE WHEN regexp_full_match(employee.f[3], '\d{{4}}-\d\d-\d\d') AND employee.f[3] NOT LIKE '0000%'
        THEN (try_cast(employee.f[3] AS DATE) + INTERVAL 65 YEAR)::DATE END AS prpr_term_dt
FROM practices
JOIN latest employee ON employee.feed = 'employee' AND employee.id = entity_id
JOIN latest contact ON contact.feed = 'contact' AND contact.id = entity_id
JOIN latest address ON address.feed = 'address' AND address.id = address_id
JOIN latest state ON state.feed = 'state' AND state.id = try_cast(address.f[5] AS BIGINT)"""


PROVIDER_MASTER_BUILD = _provider_master(
    "concat(contact.f[2], ' ', contact.f[3])",
    "left(state.f[2], 2) || '1026' || left(upper(state.f[4]), 4)",
)

PROVIDER_MASTER_REFRESH = _provider_master(
    "contact.f[2] || ' ' || contact.f[3]",
    "concat(state.f[2], '1026', left(upper(employee.f[4]), 4))",
)

PROVIDER_ID_CROSSWALK = f"""
WITH ids AS (
    SELECT DISTINCT upper(rtrim(prpr_npi, ' ')) AS npi, prpr_id AS old_id, NULL AS new_id FROM providers
    UNION ALL
    SELECT DISTINCT upper(rtrim(prpr_npi, ' ')), NULL, prpr_id FROM ({PROVIDER_MASTER_REFRESH})
)
SELECT npi AS prpr_npi, count(old_id) AS old_ids, count(new_id) AS new_ids,
    CASE WHEN old_ids = 0 THEN 'added' WHEN new_ids = 0 THEN 'dropped'
        WHEN old_ids = 1 AND new_ids = 1 THEN 'mapped' ELSE 'ambiguous' END AS change,
    if(old_ids = 1, min(old_id), NULL) AS old_prpr_id, if(new_ids = 1, min(new_id), NULL) AS new_prpr_id,
    coalesce(sum((SELECT sum(acpr_net_amt) FROM receivables WHERE acpr_sts = 'A' AND acpr_payee_id = old_id)), 0)
        ::DECIMAL(19, 4) AS active_net
FROM ids WHERE npi <> '' GROUP BY npi"""

PROVIDER_ID_MIGRATION = f"""
SELECT table_name, coalesce(new_id, old_prpr_id, 'none') AS prpr_id, count(*) AS row_count,
    count(*) FILTER (new_id <> old_prpr_id) AS moved_rows, coalesce(sum(figure), 0)::DECIMAL(19, 4) AS amount,
    bool_or(master_id IS NOT NULL) AS in_master
FROM (
    SELECT 'claims', prpr_id, clcl_tot_chg FROM claims
    UNION ALL SELECT 'claim_lines', prpr_id, cdml_chg_amt FROM claim_lines
    UNION ALL SELECT 'staged_claims', prpr_id, clcl_tot_chg FROM staged_claims
    UNION ALL SELECT 'receivables', acpr_payee_id, acpr_net_amt FROM receivables
    UNION ALL SELECT 'warnings', prpr_id, NULL FROM (
        SELECT DISTINCT prpr_id, unnest([w.wmds_seq_no FOR w IN warnings]) AS code FROM providers
    ) WHERE code IS NOT NULL
) AS uses (table_name, old_prpr_id, figure)
LEFT JOIN (
    SELECT old_prpr_id, min(new_prpr_id) AS new_id FROM ({PROVIDER_ID_CROSSWALK})
    WHERE change = 'mapped' GROUP BY old_prpr_id HAVING count(DISTINCT new_prpr_id) = 1
) USING (old_prpr_id)
LEFT JOIN (SELECT prpr_id AS master_id FROM ({PROVIDER_MASTER_REFRESH})) ON master_id = coalesce(new_id, old_prpr_id)
GROUP BY ALL"""

AMBIGUOUS_NPIS = """
WITH shared AS (
    SELECT upper(rtrim(prpr_npi, ' ')) AS npi, count(*) AS master_rows,
        string_agg(DISTINCT prpr_id, ',' ORDER BY prpr_id) AS prpr_ids,
        count(DISTINCT nullif(upper(trim(mctn_id, ' ')), '')) AS tax_ids
    FROM providers WHERE npi <> '' GROUP BY npi HAVING count(*) > 1
),
entries AS (
    SELECT submission_id, upper(rtrim(e.clpr_npi, ' ')) AS npi, upper(rtrim(e.clpr_type, ' ')) AS part
    FROM submissions s, unnest(s.providers) AS entry(e)
)
SELECT npi AS prpr_npi, master_rows, prpr_ids, tax_ids,
    count(DISTINCT submission_id) FILTER (part = '85') AS billing_claims,
    count(DISTINCT submission_id) FILTER (part = '77') AS servicing_claims
FROM shared LEFT JOIN entries USING (npi) GROUP BY ALL"""

# DuckDB computes Levenshtein distance on bytes, so first map each name pair's characters to single-byte placeholders.
MEMBER_MATCH_SUGGESTIONS = """
WITH patients AS (
    SELECT DISTINCT submission_id, birth_dt,
        upper(trim(left(meme_first_name, 50), ' ')) AS f1, upper(trim(left(meme_last_name, 50), ' ')) AS l1
    FROM submissions
),
enrolled AS (
    SELECT meme_id, birth_dt, upper(trim(first_name, ' ')) AS f2, upper(trim(last_name, ' ')) AS l2 FROM members
),
pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(f1 || l1 || f2 || l2, '')), '') AS used,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS stand_ins
    FROM patients JOIN enrolled USING (birth_dt) WHERE f1 <> '' AND l1 <> '' AND f2 <> '' AND l2 <> ''
),
nearest AS (
    SELECT submission_id, meme_id,
        levenshtein(translate(f1, used, stand_ins), translate(f2, used, stand_ins))
            + levenshtein(translate(l1, used, stand_ins), translate(l2, used, stand_ins)) AS edits
    FROM pairs QUALIFY edits = min(edits) OVER (PARTITION BY submission_id)
)
SELECT submission_id, min(meme_id) AS meme_id, edits::INT AS distance, count(DISTINCT meme_id) AS tied_members
FROM nearest WHERE edits IN (1, 2) GROUP BY submission_id, edits"""

MEMBER_DUPLICATE_CLUSTERS = """
WITH RECURSIVE people AS (
    SELECT meme_id, birth_dt, nullif(upper(trim(first_name, ' ')), '') AS given,
        nullif(upper(trim(last_name, ' ')), '') AS surname, nullif(upper(trim(meme_phone, ' ')), '') AS phone
    FROM members
),
links AS (
    SELECT DISTINCT a.meme_id AS here, b.meme_id AS there
    FROM people a JOIN people b USING (birth_dt, given) WHERE a.surname = b.surname OR a.phone = b.phone
),
reach(meme_id, reached) AS (
    SELECT meme_id, meme_id FROM people UNION SELECT meme_id, there FROM reach JOIN links ON reached = here
)
SELECT meme_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size FROM reach GROUP BY meme_id"""

PROVIDER_AFFILIATION_GROUPS = """
WITH RECURSIVE keyed AS (
    SELECT prpr_id, nullif(upper(trim(prpr_npi, ' ')), '') AS npi, nullif(upper(trim(mctn_id, ' ')), '') AS tax_id
    FROM providers
),
links(here, there) AS (
    SELECT * FROM (
        SELECT a.prpr_id, b.prpr_id FROM keyed a JOIN keyed b USING (npi)
        UNION SELECT a.prpr_id, b.prpr_id FROM keyed a JOIN keyed b USING (tax_id)
    )
),
reach(prpr_id, reached) AS (
    SELECT prpr_id, prpr_id FROM keyed UNION SELECT prpr_id, there FROM reach JOIN links ON reached = here
),
owed AS (SELECT acpr_payee_id AS reached, sum(acpr_net_amt) AS net FROM receivables WHERE acpr_sts = 'A' GROUP BY ALL)
SELECT prpr_id, min(reached) AS group_id, count(*) AS group_size,
    coalesce(sum(net) FILTER (reached = prpr_id), 0)::DECIMAL(19, 4) AS active_net,
    coalesce(sum(net), 0)::DECIMAL(19, 4) AS group_active_net
FROM reach LEFT JOIN owed USING (reached) GROUP BY prpr_id"""
