"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is plain SQL over the vault tables registered as views under
their own names; tests run it next to the Spark query and compare results.
Only queries whose result SQL can state exactly have an entry: keyed tokens,
regular-expression spans with look-around, and approximate or learned
outputs are tested by brute force or by their laws instead.
"""

from __future__ import annotations


# --- mask fragments --------------------------------------------------------------------

def _name(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN length({v}) < 4 THEN repeat('*', length({v})) "
            f"ELSE left({v}, 1) || repeat('*', length({v}) - 3) || right({v}, 2) END")


def _last4(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN length({v}) <= 4 THEN repeat('X', length({v})) "
            f"ELSE repeat('X', length({v}) - 4) || right({v}, 4) END")


def _email(v: str) -> str:
    local = f"(CASE WHEN strpos({v}, '@') > 0 THEN substr({v}, 1, strpos({v}, '@') - 1) ELSE {v} END)"
    domain = f"(CASE WHEN strpos({v}, '@') > 0 THEN substr({v}, strpos({v}, '@')) ELSE '' END)"
    masked = (f"(CASE WHEN length({local}) <= 2 THEN repeat('*', length({local})) "
              f"ELSE left({local}, 1) || repeat('*', length({local}) - 2) || right({local}, 1) END)")
    return f"CASE WHEN {v} IS NULL THEN NULL ELSE {masked} || {domain} END"


def _redacted(v: str) -> str:
    return f"CASE WHEN {v} IS NULL THEN NULL ELSE '*REDACTED*' END"


def _year(v: str) -> str:
    return f"CASE WHEN {v} IS NULL THEN NULL ELSE 'XXXX-' || strftime({v}, '%m-%d') END"


#: The default persons view: tokenized columns redacted, no token columns.
_PERSONS_VIEW = f"""(SELECT record_id, name, {_redacted('email')} AS email, phone_number,
  {_redacted('ssn')} AS ssn, {_redacted('card_number')} AS card_number, card_expiry, date_of_birth,
  country, counter, profile, created_at, updated_at FROM vault_persons)"""

_GET_IDS = "(SELECT record_id FROM record_ops WHERE method = 'GET' AND record_id IS NOT NULL)"

# --- reads -----------------------------------------------------------------------------------

GET_BY_IDS = f"""
SELECT record_id, name, email, phone_number, ssn, card_number, country, date_of_birth
FROM {_PERSONS_VIEW} p WHERE record_id IN {_GET_IDS}"""

GET_BY_UNIQUE_VALUES = """
SELECT email, record_id, name, phone_number FROM vault_persons
WHERE email IN (SELECT fields_email FROM record_ops
                WHERE method = 'POST' AND upsert = 'email' AND fields_email IS NOT NULL)"""

GET_TOKENS = f"""
SELECT record_id, name, country, email_token AS email, ssn_token AS ssn, card_number_token AS card_number
FROM vault_persons WHERE record_id IN {_GET_IDS}"""

PROJECT_FIELDS = "SELECT record_id, name, country, counter FROM vault_persons"

GET_MANY_TABLES = f"""
WITH r AS (SELECT DISTINCT request_index, table_name, record_id, redaction,
                  coalesce(redaction, 'DEFAULT') AS lvl FROM record_ops WHERE method = 'GET'),
j AS (SELECT r.*, p.record_id AS rid, p.name AS pname,
        CASE WHEN r.lvl NOT IN ('DEFAULT', 'PLAIN_TEXT', 'MASKED', 'REDACTED') THEN 'invalid redaction'
             WHEN r.table_name NOT IN ('persons', 'cards') THEN 'unknown table'
             WHEN p.record_id IS NULL THEN 'not found' END AS err
      FROM r LEFT JOIN vault_persons p ON r.table_name = 'persons' AND r.record_id = p.record_id)
SELECT request_index, table_name, record_id,
  CASE WHEN err IS NOT NULL THEN NULL
       WHEN lvl = 'REDACTED' THEN {_redacted('pname')}
       WHEN lvl = 'MASKED' THEN {_name('pname')}
       ELSE pname END AS name,
  err AS error
FROM j"""

REDACT_COLUMNS = f"""
WITH r AS (SELECT DISTINCT request_index, record_id, coalesce(redaction, 'DEFAULT') AS lvl
           FROM record_ops WHERE method = 'GET'),
j AS (SELECT r.request_index, r.lvl, p.* FROM r JOIN vault_persons p USING (record_id)),
v AS (SELECT *, lvl NOT IN ('DEFAULT', 'PLAIN_TEXT', 'MASKED', 'REDACTED') AS bad FROM j)
SELECT request_index, record_id,
  CASE WHEN bad THEN NULL WHEN lvl = 'REDACTED' THEN {_redacted('name')}
       WHEN lvl = 'MASKED' THEN {_name('name')} ELSE name END AS name,
  CASE WHEN bad THEN NULL WHEN lvl IN ('REDACTED', 'DEFAULT') THEN {_redacted('email')}
       WHEN lvl = 'MASKED' THEN {_email('email')} ELSE email END AS email,
  CASE WHEN bad THEN NULL WHEN lvl IN ('REDACTED', 'DEFAULT') THEN {_redacted('ssn')}
       WHEN lvl = 'MASKED' THEN {_last4('ssn')} ELSE ssn END AS ssn,
  CASE WHEN bad THEN NULL WHEN lvl IN ('REDACTED', 'DEFAULT') THEN {_redacted('card_number')}
       WHEN lvl = 'MASKED' THEN {_last4('card_number')} ELSE card_number END AS card_number,
  CASE WHEN bad THEN 'invalid redaction' END AS error
FROM v"""

MASK_COLUMNS = f"""
SELECT record_id, {_last4('card_number')} AS card_number, {_email('email')} AS email,
       {_name('name')} AS name, {_year('date_of_birth')} AS date_of_birth
FROM vault_persons"""

MASKED_EXPORT = f"""
SELECT record_id, {_name('name')} AS name, {_redacted('email')} AS email,
       {_last4('phone_number')} AS phone_number, {_redacted('ssn')} AS ssn,
       {_redacted('card_number')} AS card_number, {_year('date_of_birth')} AS date_of_birth,
       country, counter
FROM vault_persons"""

POLICY_VIEW = f"""
SELECT record_id, {_name('name')} AS name, {_email('email')} AS email, phone_number,
       {_redacted('ssn')} AS ssn, {_redacted('card_number')} AS card_number, country
FROM vault_persons WHERE country = 'US'"""

GET_ORDERED_PAGE = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY record_id DESC) AS INTEGER) AS position, record_id, name
  FROM vault_persons) WHERE position BETWEEN 51 AND 75"""

SQL_POLICY_QUERY = f"SELECT record_id, name, email, country FROM {_PERSONS_VIEW} p"

SQL_FILTER_PREDICATES = f"""
SELECT record_id, counter, country FROM {_PERSONS_VIEW} p
WHERE (counter > 900 AND NOT country = 'US') OR counter = 7"""

SQL_LIKE_MATCH = f"""
SELECT record_id, name, name LIKE 'Th%' AS starts_th FROM {_PERSONS_VIEW} p WHERE name ILIKE '%thai%'"""

SQL_NULL_FILTER = f"""
SELECT record_id, card_number FROM {_PERSONS_VIEW} p
WHERE phone_number IS NULL AND card_number IS NOT NULL"""

SQL_AGGREGATES = f"""
SELECT count(*) AS n, count(counter) AS n_counter, CAST(sum(counter) AS BIGINT) AS sum_counter,
       avg(counter) AS avg_counter, min(date_of_birth) AS min_dob, max(date_of_birth) AS max_dob
FROM {_PERSONS_VIEW} p"""

SQL_REDACTION_FUNCTION = f"""
SELECT record_id, {_last4('phone_number')} AS phone, {_name('name')} AS name, email
FROM {_PERSONS_VIEW} p"""

SQL_LIMIT_OFFSET = f"""
SELECT CAST(50 + row_number() OVER (ORDER BY created_at, record_id) AS INTEGER) AS position,
       record_id, name, created_at
FROM (SELECT record_id, name, created_at FROM {_PERSONS_VIEW} p
      ORDER BY created_at, record_id LIMIT 25 OFFSET 50)"""

_BIN_JOIN = """
  LEFT JOIN bin_ranges b8 ON length(b8.bin) = 8 AND b8.bin = substr(c.digits, 1, 8)
  LEFT JOIN bin_ranges b6 ON length(b6.bin) = 6 AND b6.bin = substr(c.digits, 1, 6)"""


def _bin_cols() -> str:
    cols = ["bin", "issuer_name", "country_code", "currency", "card_type", "card_category", "card_scheme"]
    return ", ".join(f"CASE WHEN b8.bin IS NOT NULL THEN b8.{c} ELSE b6.{c} END AS {c}" for c in cols)


BIN_LOOKUP = f"""
WITH c AS (SELECT DISTINCT fields_card_number AS card_number,
                  regexp_replace(fields_card_number, '[^0-9]', '', 'g') AS digits
           FROM record_ops WHERE fields_card_number IS NOT NULL AND fields_card_number <> '')
SELECT c.card_number, {_bin_cols()}, right(c.digits, 4) AS card_last_four_digits
FROM c {_BIN_JOIN}"""

CARD_ENRICHMENT_JOB = f"""
WITH c AS (SELECT record_id, card_expiry, regexp_replace(card_number, '[ -]', '', 'g') AS digits
           FROM vault_persons WHERE card_number IS NOT NULL)
SELECT c.record_id, {_bin_cols()}, right(c.digits, 4) AS card_last_four_digits, c.card_expiry
FROM c {_BIN_JOIN}"""

# --- tokens ------------------------------------------------------------------------------

_TM = "(SELECT DISTINCT token, column_group, value, value_type, expires_at FROM token_map)"


def _group_mask(v: str) -> str:
    return f"CASE WHEN column_group = 'email' THEN {_email(v)} ELSE {_last4(v)} END"


DETOKENIZE = f"""
WITH m AS (SELECT token, any_value(column_group) AS column_group, any_value(value_type) AS value_type,
                  any_value(value) AS value FROM {_TM} t GROUP BY token)
SELECT token, column_group, value_type, {_group_mask('value')} AS value
FROM m WHERE token IN (SELECT token FROM detok_requests)"""

DETOKENIZE_REQUEST_JOB = f"""
WITH m AS (SELECT token, any_value(column_group) AS column_group, any_value(value_type) AS value_type,
                  any_value(value) AS value FROM {_TM} t GROUP BY token),
r AS (SELECT d.req_id, d.token, coalesce(upper(trim(d.redaction)), 'DEFAULT') AS lvl0,
             m.token AS mt, m.column_group, m.value_type, m.value
      FROM detok_requests d LEFT JOIN m ON d.token = m.token),
l AS (SELECT *, CASE WHEN lvl0 = 'DEFAULT' THEN
                   CASE WHEN column_group = 'otp' THEN 'PLAIN_TEXT' ELSE 'REDACTED' END ELSE lvl0 END AS lvl,
             CASE WHEN lvl0 NOT IN ('DEFAULT', 'PLAIN_TEXT', 'MASKED', 'REDACTED') THEN 'Invalid redaction'
                  WHEN mt IS NULL THEN 'Token Not Found' END AS err
      FROM r)
SELECT req_id, token,
  CASE WHEN err IS NOT NULL THEN NULL WHEN lvl = 'PLAIN_TEXT' THEN value
       WHEN lvl = 'REDACTED' THEN '*REDACTED*' ELSE {_group_mask('value')} END AS value,
  CASE WHEN err IS NULL THEN value_type END AS value_type,
  err AS error
FROM l"""

DETOKENIZE_STRICT = """
WITH k AS (SELECT DISTINCT token FROM token_map),
r AS (SELECT d.caller, CAST(d.requested_at AS DATE) AS day, k.token IS NULL AS unknown,
             coalesce(d.continue_on_error, true) AS cont FROM detok_requests d LEFT JOIN k USING (token)),
c AS (SELECT caller, day, count(*) AS requests, count(*) FILTER (WHERE unknown) AS unknown,
             bool_or(unknown AND NOT cont) AS failed, count(*) FILTER (WHERE NOT unknown) AS known
      FROM r GROUP BY caller, day)
SELECT caller, day, requests, unknown, failed, CASE WHEN failed THEN 0 ELSE known END AS resolved FROM c"""

TOKEN_COLLISION_CHECK = """
WITH t AS (SELECT DISTINCT token, column_group, value FROM token_map),
per_token AS (SELECT column_group, token, count(DISTINCT value) AS nv FROM t GROUP BY ALL),
cross_g AS (SELECT token, count(DISTINCT column_group) AS ng FROM t GROUP BY token),
tok AS (SELECT column_group, count(*) AS tokens,
               count(*) FILTER (WHERE nv > 1 OR ng > 1) AS colliding
        FROM per_token JOIN cross_g USING (token) GROUP BY column_group),
per_value AS (SELECT column_group, value, count(DISTINCT token) AS nt FROM t GROUP BY ALL),
val AS (SELECT column_group, count(*) AS "values", count(*) FILTER (WHERE nt > 1) AS multi_token_values
        FROM per_value GROUP BY column_group)
SELECT column_group, "values", tokens, colliding, multi_token_values FROM val JOIN tok USING (column_group)"""

TOKEN_ROUNDTRIP_AUDIT = """
WITH cells AS (
  SELECT record_id, 'email' AS "column", email AS v, email_token AS t FROM vault_persons WHERE email IS NOT NULL
  UNION ALL SELECT record_id, 'ssn', ssn, ssn_token FROM vault_persons WHERE ssn IS NOT NULL
  UNION ALL SELECT record_id, 'card_number', card_number, card_number_token FROM vault_persons
            WHERE card_number IS NOT NULL),
m AS (SELECT DISTINCT column_group, token, value FROM token_map),
j AS (SELECT c.record_id, c."column", bool_or(m.value = c.v) AS eq, count(m.value) AS n
      FROM cells c LEFT JOIN m ON m.column_group = c."column" AND m.token = c.t GROUP BY ALL)
SELECT record_id, "column", CASE WHEN n = 0 THEN 'missing' WHEN eq THEN 'ok' ELSE 'mismatch' END AS status
FROM j"""

TRANSIENT_EXPIRY_JOB = """
SELECT DISTINCT token, column_group, value, expires_at FROM token_map
WHERE expires_at IS NULL OR expires_at > TIMESTAMP '2025-02-15 00:00:00'"""

ERASE_SUBJECTS = """
WITH s AS (SELECT DISTINCT record_id FROM record_ops WHERE method = 'DELETE' AND record_id IS NOT NULL
             AND record_id <> '*' AND record_id IN (SELECT record_id FROM vault_persons)),
keep AS (SELECT * FROM vault_persons WHERE record_id NOT IN (SELECT record_id FROM s)),
used AS (SELECT 'email' AS g, email_token AS t FROM keep UNION SELECT 'ssn', ssn_token FROM keep
         UNION SELECT 'card_number', card_number_token FROM keep),
m AS (SELECT DISTINCT token, column_group, value, expires_at FROM token_map)
SELECT * FROM m WHERE column_group NOT IN ('email', 'ssn', 'card_number')
   OR (column_group, token) IN (SELECT (g, t) FROM used WHERE t IS NOT NULL)"""

TOKEN_LOOKUP = """
WITH req AS (SELECT DISTINCT 'email' AS column_group, fields_email AS value FROM record_ops
             WHERE method = 'POST' AND fields_email IS NOT NULL
             UNION SELECT 'card_number', fields_card_number FROM record_ops
             WHERE method = 'POST' AND fields_card_number IS NOT NULL),
m AS (SELECT column_group, value, min(token) AS token FROM token_map GROUP BY ALL)
SELECT r.column_group, r.value, CASE WHEN r.value = '' THEN NULL ELSE m.token END AS token,
       r.value <> '' AND m.token IS NOT NULL AS found,
       CASE WHEN r.value = '' THEN 'empty value' END AS error
FROM req r LEFT JOIN m USING (column_group, value)"""

# --- audit -------------------------------------------------------------------------------------

_EVENTS = "(SELECT DISTINCT ON (context_change_id) * FROM audit_events)"

AUDIT_FILTER = f"""
SELECT context_change_id AS change_id, context_actor AS actor, request_api_name AS api_name,
       request_timestamp AS "timestamp"
FROM {_EVENTS} e
WHERE request_action_type = 'READ' AND request_resource_type IN ('RECORD', 'TOKEN')
  AND list_has_any(request_tags, ['pii', 'phi'])
  AND request_timestamp >= TIMESTAMP '2025-01-15 00:00:00' AND request_timestamp < TIMESTAMP '2025-02-15 00:00:00'"""

AUDIT_SORTED_PAGE = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY response_code DESC NULLS LAST, context_change_id) AS INTEGER)
         AS position, context_change_id AS change_id, response_code AS code FROM {_EVENTS} e)
WHERE position BETWEEN 101 AND 200"""

AUDIT_KEYSET_PAGE = f"""
WITH p AS (SELECT context_change_id, request_timestamp FROM {_EVENTS} e
           WHERE (request_timestamp, context_change_id) > (TIMESTAMP '2025-02-01 00:00:00', '')
           ORDER BY request_timestamp, context_change_id LIMIT 25),
n AS (SELECT CAST(row_number() OVER (ORDER BY request_timestamp, context_change_id) AS INTEGER) AS position,
             context_change_id AS change_id, request_timestamp AS "timestamp" FROM p)
SELECT position, change_id, "timestamp",
       last_value("timestamp") OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
         AS next_timestamp,
       last_value(change_id) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
         AS next_change_id
FROM n"""

AUDIT_KEYSET_EXPORT = f"""
WITH n AS (SELECT context_change_id, request_timestamp,
                  row_number() OVER (ORDER BY request_timestamp, context_change_id) AS rk FROM {_EVENTS} e)
SELECT context_change_id AS change_id, CAST((rk - 1) // 25 + 1 AS BIGINT) AS page,
       CAST((rk - 1) % 25 + 1 AS INTEGER) AS position, request_timestamp AS "timestamp" FROM n"""

AUDIT_ACTOR_DAILY = f"""
WITH e AS (SELECT * FROM {_EVENTS} e0),
c AS (SELECT context_actor AS actor, CAST(request_timestamp AS DATE) AS day, count(*) AS events,
             count(*) FILTER (WHERE request_api_name = 'V1.Detokenize') AS detokenize,
             count(*) FILTER (WHERE response_code >= 400) AS errors FROM e GROUP BY ALL),
r AS (SELECT actor, day, count(DISTINCT rid) AS resources FROM (
        SELECT context_actor AS actor, CAST(request_timestamp AS DATE) AS day, unnest(resource_ids) AS rid
        FROM e) WHERE rid IS NOT NULL GROUP BY ALL)
SELECT c.actor, c.day, events, detokenize, errors, coalesce(resources, 0) AS resources
FROM c LEFT JOIN r ON c.actor IS NOT DISTINCT FROM r.actor AND c.day = r.day"""

AUDIT_RECORD_ACCESS = f"""
WITH e AS (SELECT * FROM {_EVENTS} e0 WHERE request_action_type = 'READ' AND response_code < 400),
t AS (SELECT DISTINCT context_change_id, context_actor, request_timestamp, unnest(resource_ids) AS record_id
      FROM e),
a AS (SELECT record_id, count(DISTINCT context_actor) AS readers, count(*) AS reads,
             max(request_timestamp) AS last_read FROM t GROUP BY record_id)
SELECT p.record_id, coalesce(readers, 0) AS readers, coalesce(reads, 0) AS reads, last_read
FROM vault_persons p LEFT JOIN a USING (record_id)"""

AUDIT_LOG_SEARCH = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY request_timestamp DESC, context_change_id) AS INTEGER) AS position,
         context_change_id AS change_id, context_actor AS actor, request_timestamp AS "timestamp",
         request_vault_id AS vault_id, response_code AS code, resource_ids
  FROM {_EVENTS} e
  WHERE request_api_name = 'V1.Detokenize' AND request_timestamp >= TIMESTAMP '2025-02-01'
    AND request_timestamp < TIMESTAMP '2025-03-01' AND response_code < 400)
WHERE position BETWEEN 11 AND 60"""

AUDIT_WINDOW_COUNTS_STREAM = f"""
SELECT date_trunc('hour', request_timestamp) AS window_start, request_api_name AS api_name,
       count(*) AS events, count(*) FILTER (WHERE response_code >= 400) AS errors,
       count(DISTINCT context_actor) AS distinct_actors
FROM {_EVENTS} e GROUP BY ALL"""

# --- records -------------------------------------------------------------------------------

_FIELDS = ("name", "email", "phone_number", "ssn", "card_number", "card_expiry", "date_of_birth",
           "country", "profile")
_ANY_EMPTY = " OR ".join(f"fields_{f} = ''" for f in _FIELDS)

VALIDATE_RECORDS = f"""
WITH r AS (SELECT DISTINCT ON (request_index) * FROM record_ops
           WHERE method IN ('POST', 'PUT') AND table_name = 'persons'),
dup AS (SELECT fields_email AS e, count(*) AS n FROM r
        WHERE method = 'POST' AND upsert IS NULL AND fields_email IS NOT NULL GROUP BY 1),
j AS (SELECT r.*, dup.n, fields_email IN (SELECT email FROM vault_persons WHERE email IS NOT NULL) AS exists_email,
             record_id IN (SELECT record_id FROM vault_persons) AS known
      FROM r LEFT JOIN dup ON r.fields_email = dup.e),
v AS (SELECT request_index, method, list_sort(list_filter([
        {", ".join(f"CASE WHEN fields_{f} = '' THEN 'empty:{f}' END" for f in _FIELDS)},
        CASE WHEN length(fields_email) > 2500 THEN 'too_long:email' END,
        CASE WHEN fields_date_of_birth IS NOT NULL AND (NOT regexp_full_match(fields_date_of_birth,
             '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR try_strptime(fields_date_of_birth, '%Y-%m-%d') IS NULL)
             THEN 'bad_date:date_of_birth' END,
        CASE WHEN method = 'PUT' AND record_id IS NULL THEN 'missing:record_id' END,
        CASE WHEN method = 'PUT' AND record_id IS NOT NULL AND NOT coalesce(known, false)
             THEN 'unknown:record_id' END,
        CASE WHEN method = 'POST' AND upsert IS NULL AND fields_email IS NOT NULL
                  AND (coalesce(exists_email, false) OR n > 1) THEN 'duplicate:email' END
      ], lambda x: x IS NOT NULL)) AS errors FROM j)
SELECT request_index, method, len(errors) = 0 AS valid, errors FROM v"""

UPDATE_RECORDS = f"""
WITH r AS (SELECT DISTINCT ON (request_index) * FROM record_ops WHERE method = 'PUT' AND table_name = 'persons'),
j AS (SELECT r.*, p.record_id AS rid, p.phone_number AS o_phone, p.country AS o_country, p.counter AS o_counter,
             p.profile AS o_profile,
             CASE WHEN p.record_id IS NULL THEN 'not found' WHEN {_ANY_EMPTY} THEN 'empty value' END AS err
      FROM r LEFT JOIN vault_persons p ON r.record_id = p.record_id),
w AS (SELECT *,
  last_value(CASE WHEN err IS NULL THEN fields_phone_number END IGNORE NULLS) OVER win AS l_phone,
  last_value(CASE WHEN err IS NULL THEN fields_country END IGNORE NULLS) OVER win AS l_country,
  last_value(CASE WHEN err IS NULL THEN fields_counter END IGNORE NULLS) OVER win AS l_counter,
  last_value(CASE WHEN err IS NULL THEN fields_profile END IGNORE NULLS) OVER win AS l_profile
  FROM j WINDOW win AS (PARTITION BY record_id ORDER BY request_index
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT request_index, record_id,
  CASE WHEN err IS NULL THEN coalesce(l_phone, o_phone) END AS phone_number,
  CASE WHEN err IS NULL THEN coalesce(l_country, o_country) END AS country,
  CASE WHEN err IS NULL THEN coalesce(l_counter, o_counter) END AS counter,
  CASE WHEN err IS NULL THEN coalesce(l_profile, o_profile) END AS profile,
  err AS error
FROM w"""

DELETE_RECORDS = """
WITH r AS (SELECT DISTINCT request_index, record_id FROM record_ops WHERE method = 'DELETE' AND table_name = 'persons')
SELECT request_index, record_id,
       coalesce(record_id = '*' OR record_id IN (SELECT record_id FROM vault_persons), false) AS deleted,
       CASE WHEN NOT coalesce(record_id = '*' OR record_id IN (SELECT record_id FROM vault_persons), false)
            THEN 'invalid id' END AS error
FROM r"""

# --- files ---------------------------------------------------------------------------------------

_ATTACH = """
WITH up AS (SELECT * FROM file_uploads WHERE record_id IS NOT NULL AND column_name = 'file'),
k AS (SELECT up.*, p.record_id IS NOT NULL AS known FROM up LEFT JOIN vault_persons p USING (record_id)),
w AS (SELECT record_id, arg_max(file_id, (uploaded_at, file_id)) AS winner FROM k WHERE known GROUP BY 1),
a AS (SELECT k.*, coalesce(k.known AND k.file_id = w.winner, false) AS attached
      FROM k LEFT JOIN w USING (record_id))"""

ATTACH_FILES = _ATTACH + """
SELECT file_id, record_id, regexp_extract(path, '[^/]*$') AS name, CAST(octet_length(content) AS BIGINT) AS size,
       attached, CASE WHEN NOT known THEN 'invalid id' END AS error FROM a"""

DETACH_FILES = _ATTACH + """
SELECT record_id, file_id, true AS deleted FROM a WHERE attached AND scan_status = 'SCAN_INFECTED'"""

RELEASE_CLEAN_FILES = _ATTACH + """
SELECT record_id, file_id, scan_status, coalesce(scan_status = 'SCAN_CLEAN', false) AS released,
       CASE WHEN scan_status = 'SCAN_CLEAN' THEN content END AS content FROM a WHERE attached"""

# --- text ----------------------------------------------------------------------------------------

#: Unicode white space (RE2's \\s is ASCII only).
_WS = r"\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}"

TEXT_STATS = f"""
SELECT note_id, CAST(len(regexp_extract_all(text, '[^{_WS}]+')) AS INTEGER) AS word_count,
       CAST(length(text) AS INTEGER) AS char_count FROM notes"""

GUARDRAIL_DENY_TOPICS = """
WITH t AS (SELECT DISTINCT conv_id, turn, text FROM conversations WHERE text IS NOT NULL),
d AS (SELECT conv_id, turn, list_has_any(regexp_extract_all(lower(text), '\\p{L}+'),
                                         ['thtion', 'erlich', 'refund']) AS denied FROM t)
SELECT conv_id, turn, bool_or(denied) AS denied_topic,
       CASE WHEN bool_or(denied) THEN 'failed' ELSE 'passed' END AS validation FROM d GROUP BY ALL"""

TOKEN_HEAVY_HITTERS_EXACT = """
SELECT token, count(*) AS est_requests FROM detok_requests GROUP BY token"""


AUDIT_REFUSED_BURSTS = """
WITH log AS (SELECT DISTINCT context_change_id AS id, context_actor AS actor, request_timestamp AS called_at, resource_ids,
                    response_message, response_code FROM audit_events WHERE context_actor IS NOT NULL),
refused AS (SELECT *, lag(called_at) OVER (PARTITION BY actor ORDER BY called_at, id) AS before FROM log
            WHERE response_message IN ('Permission denied', 'Unauthenticated')),
numbered AS (SELECT *, sum(CASE WHEN before IS NULL OR called_at > before + INTERVAL 6 HOUR THEN 1 ELSE 0 END)
                       OVER (PARTITION BY actor ORDER BY called_at, id) AS burst FROM refused),
bursts AS (SELECT actor, burst, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS refused_calls FROM numbered GROUP BY ALL),
named AS (SELECT actor, burst, count(DISTINCT r) AS n FROM (SELECT actor, burst, unnest(resource_ids) AS r FROM numbered) GROUP BY ALL)
SELECT b.actor, started_at, ended_at, refused_calls, coalesce(n, 0) AS resources,
       EXISTS (SELECT 1 FROM log l WHERE l.actor = b.actor AND l.response_code < 400 AND l.called_at > b.ended_at
               AND l.called_at <= b.ended_at + INTERVAL 1 HOUR) AS got_through
FROM bursts b LEFT JOIN named USING (actor, burst)
"""

SUBJECT_ACCESS_REPORT = r"""
WITH mentions AS (SELECT note_id, created_at, unnest(regexp_extract_all(' ' || replace(text, ' ', '  ') || ' ',
                  '[^A-Za-z0-9]([0-9]{3}-[0-9]{2}-[0-9]{4})[^A-Za-z0-9]', 1)) AS ssn FROM notes),
accesses AS (SELECT context_change_id, request_timestamp, unnest(resource_ids) AS held FROM audit_events)
SELECT p.record_id, 'note' AS source, note_id::VARCHAR AS item_id, n.created_at AS at FROM vault_persons p JOIN notes n USING (record_id)
UNION SELECT p.record_id, 'mention', note_id::VARCHAR, m.created_at FROM vault_persons p JOIN mentions m USING (ssn)
UNION SELECT record_id, 'file', file_id::VARCHAR, uploaded_at FROM vault_persons JOIN file_uploads USING (record_id)
UNION SELECT record_id, 'request', request_index::VARCHAR, received_at FROM vault_persons JOIN record_ops USING (record_id)
UNION SELECT record_id, 'access', context_change_id, request_timestamp FROM accesses
      JOIN (SELECT record_id, unnest([record_id, email_token, ssn_token, card_number_token]) AS held FROM vault_persons) USING (held)
"""

TRANSIENT_FIELD_EXPIRY = """
SELECT record_id, CASE WHEN due THEN NULL ELSE card_number END AS card_number,
       CASE WHEN due THEN NULL ELSE card_number_token END AS card_number_token,
       due AND (card_number IS NOT NULL OR card_number_token IS NOT NULL) AS expired
FROM (SELECT DISTINCT *, coalesce(updated_at + INTERVAL 30 DAY <= TIMESTAMP '2025-03-01', false) AS due FROM vault_persons)
"""

INSERT_HOMOGENEOUS = """
SELECT batch_id, with_upsert, requests, differing_fields,
       CASE WHEN with_upsert THEN 'upsert not supported' WHEN has_empty THEN 'empty value'
            WHEN len(differing_fields) > 0 THEN 'fields differ' END AS error
FROM (SELECT batch_id, upsert IS NOT NULL AS with_upsert, count(*) AS requests,
       coalesce(bool_or(fields_card_expiry = '' OR fields_card_number = '' OR fields_country = '' OR fields_date_of_birth = '' OR fields_email = '' OR fields_name = '' OR fields_phone_number = '' OR fields_profile = '' OR fields_ssn = ''), false) AS has_empty,
       list_filter([
         CASE WHEN count(fields_card_expiry) BETWEEN 1 AND count(*) - 1 THEN 'card_expiry' END,
         CASE WHEN count(fields_card_number) BETWEEN 1 AND count(*) - 1 THEN 'card_number' END,
         CASE WHEN count(fields_country) BETWEEN 1 AND count(*) - 1 THEN 'country' END,
         CASE WHEN count(fields_counter) BETWEEN 1 AND count(*) - 1 THEN 'counter' END,
         CASE WHEN count(fields_date_of_birth) BETWEEN 1 AND count(*) - 1 THEN 'date_of_birth' END,
         CASE WHEN count(fields_email) BETWEEN 1 AND count(*) - 1 THEN 'email' END,
         CASE WHEN count(fields_name) BETWEEN 1 AND count(*) - 1 THEN 'name' END,
         CASE WHEN count(fields_phone_number) BETWEEN 1 AND count(*) - 1 THEN 'phone_number' END,
         CASE WHEN count(fields_profile) BETWEEN 1 AND count(*) - 1 THEN 'profile' END,
         CASE WHEN count(fields_ssn) BETWEEN 1 AND count(*) - 1 THEN 'ssn' END], lambda f: f IS NOT NULL) AS differing_fields
      FROM (SELECT DISTINCT * FROM record_ops WHERE method = 'POST' AND table_name = 'persons') GROUP BY ALL)
"""


MASKED_EXPORT_RISK = f"""
WITH shown AS (
  SELECT country, counter, strftime(date_of_birth, '%m-%d') AS date_of_birth,
         {_name('name')} AS name, {_last4('phone_number')} AS phone_number
  FROM vault_persons),
sets AS (
  SELECT concat_ws(',', CASE WHEN grouping(counter) = 0 THEN 'counter' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                   CASE WHEN grouping(date_of_birth) = 0 THEN 'date_of_birth' END, CASE WHEN grouping(name) = 0 THEN 'name' END,
                   CASE WHEN grouping(phone_number) = 0 THEN 'phone_number' END) AS column_set, count(*) AS size
  FROM shown GROUP BY CUBE (country, counter, date_of_birth, name, phone_number))
SELECT column_set, count(*) AS groups, count(*) FILTER (size = 1) AS unique_records,
       coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS exposed_records
FROM sets WHERE column_set <> '' GROUP BY column_set
"""

REFERENCE_SQL = {
    "get_by_ids": GET_BY_IDS,
    "get_by_unique_values": GET_BY_UNIQUE_VALUES,
    "get_tokens": GET_TOKENS,
    "project_fields": PROJECT_FIELDS,
    "get_many_tables": GET_MANY_TABLES,
    "redact_columns": REDACT_COLUMNS,
    "mask_columns": MASK_COLUMNS,
    "masked_export": MASKED_EXPORT,
    "masked_export_risk": MASKED_EXPORT_RISK,
    "policy_view": POLICY_VIEW,
    "get_ordered_page": GET_ORDERED_PAGE,
    "sql_policy_query": SQL_POLICY_QUERY,
    "sql_filter_predicates": SQL_FILTER_PREDICATES,
    "sql_like_match": SQL_LIKE_MATCH,
    "sql_null_filter": SQL_NULL_FILTER,
    "sql_aggregates": SQL_AGGREGATES,
    "sql_redaction_function": SQL_REDACTION_FUNCTION,
    "sql_limit_offset": SQL_LIMIT_OFFSET,
    "bin_lookup": BIN_LOOKUP,
    "card_enrichment_job": CARD_ENRICHMENT_JOB,
    "detokenize": DETOKENIZE,
    "detokenize_request_job": DETOKENIZE_REQUEST_JOB,
    "detokenize_strict": DETOKENIZE_STRICT,
    "token_collision_check": TOKEN_COLLISION_CHECK,
    "token_roundtrip_audit": TOKEN_ROUNDTRIP_AUDIT,
    "transient_expiry_job": TRANSIENT_EXPIRY_JOB,
    "erase_subjects": ERASE_SUBJECTS,
    "token_lookup": TOKEN_LOOKUP,
    "audit_filter": AUDIT_FILTER,
    "audit_sorted_page": AUDIT_SORTED_PAGE,
    "audit_keyset_page": AUDIT_KEYSET_PAGE,
    "audit_keyset_export": AUDIT_KEYSET_EXPORT,
    "audit_actor_daily": AUDIT_ACTOR_DAILY,
    "audit_record_access": AUDIT_RECORD_ACCESS,
    "audit_log_search": AUDIT_LOG_SEARCH,
    "validate_records": VALIDATE_RECORDS,
    "update_records": UPDATE_RECORDS,
    "delete_records": DELETE_RECORDS,
    "attach_files": ATTACH_FILES,
    "detach_files": DETACH_FILES,
    "release_clean_files": RELEASE_CLEAN_FILES,
    "text_stats": TEXT_STATS,
    "guardrail_deny_topics": GUARDRAIL_DENY_TOPICS,
    "audit_refused_bursts": AUDIT_REFUSED_BURSTS,
    "subject_access_report": SUBJECT_ACCESS_REPORT,
    "transient_field_expiry": TRANSIENT_FIELD_EXPIRY,
    "insert_homogeneous": INSERT_HOMOGENEOUS,
}
