"""DuckDB SQL equivalents of the queries in :mod:`tablegate.queries.jobs`."""

from tablegate.queries.checks_sql import VALIDATED
from tablegate.queries.common_sql import (
    INTEGER_TYPES,
    fits_data_type,
    is_date,
    is_ignored,
    is_number,
    snake_case_sql,
)
from tablegate.queries.staged_sql import DEDUPLICATED_VALUES
from tablegate.queries.target_sql import TARGET_ROWS

_EXCLUDE_INVALID_SUBMISSIONS = (
    "ANTI JOIN (FROM findings WHERE severity = 'error') USING (submission_id)"
)

IMPORT_LOADED_SUBMISSIONS = f"""{VALIDATED}
SELECT submission_id, system_id AS local_db_id,
       max(try_cast(text AS INT)) FILTER (column_name = 'abundance') AS abundance,
       max(fk_system_id) FILTER (column_name = 'analysis_entity_id') AS analysis_entity_id,
       max(fk_public_id) FILTER (column_name = 'analysis_entity_id') AS analysis_entity_public_id,
       max(fk_system_id) FILTER (column_name = 'taxon_id') AS taxon_id,
       max(fk_public_id) FILTER (column_name = 'taxon_id') AS taxon_public_id,
       max(fk_system_id) FILTER (column_name = 'abundance_element_id') AS abundance_element_id,
       max(fk_public_id) FILTER (column_name = 'abundance_element_id') AS abundance_element_public_id
FROM repaired_ids JOIN repaired_grid USING (submission_id, table_name, added, row_no)
LEFT JOIN repaired_resolved USING (submission_id, table_name, added, row_no, column_name) {_EXCLUDE_INVALID_SUBMISSIONS}
WHERE table_name = 'abundances' AND public_id IS NULL GROUP BY ALL
"""

WRITE_CSV_BUNDLE = f"""{VALIDATED}
SELECT submission_id, table_name, column_name, n_rows, count(*) AS n_values, sum(length(text))::BIGINT AS n_chars
FROM repaired_values JOIN repaired_tables USING (submission_id, table_name) {_EXCLUDE_INVALID_SUBMISSIONS} GROUP BY ALL
"""

_ENTITY_CELLS = f"""
entity_cells AS (
    SELECT submission_id, v.class_name, system_id, c.column_name, column_value, text, fk_system_id, fk_public_id,
           NOT (is_fk OR c.column_name IS NOT DISTINCT FROM pk_name OR {is_ignored("c.column_name")}) AS counted,
           ltrim(split_part(text, '.', 1), '+-') || rpad(split_part(text, '.', 2), coalesce(numeric_scale, 18) + 1, '0')
               AS scaled,
           text IS NOT NULL AND CASE
               WHEN data_type IN {INTEGER_TYPES} THEN {fits_data_type("text")}
               WHEN data_type = 'numeric' THEN {is_number("text")}
                   AND length((try_cast(scaled AS BIGNUM) + 5::BIGNUM)::VARCHAR) <= coalesce(numeric_precision, 38) + 1
               WHEN data_type = 'date' OR data_type LIKE 'timestamp%' THEN {is_date("text")}
               WHEN data_type = 'boolean' THEN lower(text) IN ('true', 'false')
               ELSE true END AS filled
    FROM {DEDUPLICATED_VALUES} v JOIN catalog_tables t ON java_class = v.class_name
    LEFT JOIN catalog_columns c ON c.table_name = t.table_name AND xml_column_name = v.column_name)"""

EXPLODE_STORED_SUBMISSIONS = f"""
WITH {_ENTITY_CELLS},
classes AS (
    SELECT submission_id, class_name FROM staged_records UNION SELECT submission_id, class_name FROM staged_values)
SELECT submission_id, class_name, table_name, count(DISTINCT system_id) AS n_rows,
       count(*) FILTER (counted AND filled) AS n_filled,
       count(*) FILTER (counted AND NOT filled AND column_value NOT IN ('', 'NULL')) AS n_rejected
FROM classes LEFT JOIN entity_cells USING (submission_id, class_name)
LEFT JOIN catalog_tables ON java_class = class_name GROUP BY ALL
"""

CHECK_TARGET_CONSTRAINTS = f"""
WITH {_ENTITY_CELLS},
entity_rows AS (SELECT DISTINCT submission_id, class_name, system_id FROM entity_cells),
tested AS (
    SELECT java_class AS class_name, c.class_name AS parent_class, c.* EXCLUDE (class_name)
    FROM catalog_columns c JOIN catalog_tables USING (table_name)
    WHERE column_name IS DISTINCT FROM pk_name AND NOT {is_ignored("column_name")}),
grid AS (
    FROM entity_rows JOIN tested USING (class_name)
    LEFT JOIN entity_cells USING (submission_id, class_name, system_id, column_name)),
known AS (SELECT java_class, public_id FROM {TARGET_ROWS} JOIN catalog_tables USING (table_name)),
violations AS (
    SELECT *, 'required_null' AS code, NULL::VARCHAR AS offender FROM grid
    WHERE NOT is_nullable AND if(is_fk, coalesce(fk_system_id, fk_public_id) IS NULL, filled IS NOT TRUE)
    UNION ALL SELECT *, 'bad_value', column_value FROM grid
    WHERE counted AND NOT filled AND column_value NOT IN ('', 'NULL')
    UNION ALL SELECT *, 'too_long', column_value FROM grid
    WHERE counted AND data_type IN ('character varying', 'text') AND length(text) > character_maximum_length
    UNION ALL SELECT *, 'unknown_public_key', fk_public_id::VARCHAR FROM grid
    ANTI JOIN known ON java_class = parent_class AND public_id = fk_public_id WHERE is_fk AND fk_public_id IS NOT NULL
    UNION ALL SELECT *, 'missing_parent', fk_system_id::VARCHAR FROM grid g
    ANTI JOIN entity_rows p
        ON p.submission_id = g.submission_id AND p.class_name = parent_class AND p.system_id = fk_system_id
    WHERE is_fk AND fk_public_id IS NULL AND fk_system_id IS NOT NULL)
SELECT submission_id, table_name, system_id, column_name, code, offender FROM violations
"""

EVOLVE_ENTITY_SCHEMA = f"""
WITH fields AS (
    SELECT table_name, submission_id, system_id, {snake_case_sql("v.column_name")} AS name, text
    FROM {DEDUPLICATED_VALUES} v JOIN catalog_tables ON java_class = class_name
    QUALIFY row_number() OVER (PARTITION BY table_name, submission_id, system_id, name ORDER BY value_id DESC) = 1),
sizes AS (SELECT table_name, count(DISTINCT (submission_id, system_id)) AS n_rows FROM fields GROUP BY ALL)
SELECT table_name, name AS column_name, 'string' AS spark_type, n_rows, count(text) AS n_filled
FROM fields JOIN sizes USING (table_name)
ANTI JOIN (SELECT table_name, column_name AS name FROM catalog_columns) USING (table_name, name)
WHERE name != 'cloned_id' GROUP BY ALL
"""

SUBMISSION_LEDGER = """
WITH registered AS (
    FROM submission_log WHERE event_type = 'register' AND submission_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY happened_at, event_id) = 1),
claimed AS (
    FROM submission_log WHERE event_type = 'claim'
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY happened_at DESC, event_id DESC) = 1),
pending AS (SELECT DISTINCT submission_id, true AS is_pending FROM submission_log WHERE event_type = 'pending')
SELECT submission_id, r.submission_name, r.source_name, r.data_types, r.user_id AS upload_user_id,
       r.happened_at AS upload_date, if(is_pending, 2, 1) AS state_id, if(is_pending, 'Pending', 'New') AS status_text,
       c.user_id AS claim_user_id, c.happened_at AS claim_date_time
FROM registered r LEFT JOIN claimed c USING (submission_id) LEFT JOIN pending USING (submission_id)
"""

FIND_SUBMISSIONS = """
WITH requests AS (
    SELECT DISTINCT event_id, remove_key, if(regexp_full_match(remove_key, '[0-9]+'), 'id', 'name') AS key_kind
    FROM submission_log WHERE event_type = 'remove')
SELECT q.event_id, q.remove_key, key_kind,
       if(key_kind = 'id', try_cast(q.remove_key AS BIGINT), min(r.submission_id)) AS submission_id,
       count(DISTINCT r.submission_id) AS n_matches
FROM requests q LEFT JOIN submission_log r
    ON r.event_type = 'register'
   AND if(key_kind = 'id', r.submission_id = try_cast(q.remove_key AS BIGINT), r.submission_name = q.remove_key)
GROUP BY q.event_id, q.remove_key, key_kind
"""

REMOVE_SUBMISSIONS = f"""
WITH removals AS (
    SELECT f.submission_id, bool_or(clear_header IS TRUE) AS header_gone,
           bool_or(clear_exploded IS NOT FALSE) AS entities_gone
    FROM ({FIND_SUBMISSIONS}) f JOIN submission_log USING (event_id) GROUP BY ALL),
holdings AS (
    SELECT submission_id, 'header' AS item FROM submission_log
    WHERE event_type = 'register' AND submission_id IS NOT NULL
    UNION ALL SELECT submission_id, 'record' FROM staged_records
    UNION ALL SELECT submission_id, 'value' FROM staged_values
    UNION ALL SELECT submission_id, 'entity'
    FROM (SELECT DISTINCT submission_id, class_name, system_id FROM staged_values
          WHERE system_id IS NOT NULL AND class_name IN (SELECT java_class FROM catalog_tables)))
SELECT submission_id, bool_or(item = 'header' AND header_gone IS NOT TRUE) AS has_header,
       count(*) FILTER (item = 'record' AND header_gone IS NULL) AS n_records,
       count(*) FILTER (item = 'value' AND header_gone IS NULL) AS n_values,
       count(*) FILTER (item = 'entity' AND entities_gone IS NOT TRUE) AS n_entity_rows
FROM holdings LEFT JOIN removals USING (submission_id) GROUP BY ALL
"""

DIFF_STORED_RECORDS = """
WITH staged AS (SELECT submission_id FROM staged_records UNION SELECT submission_id FROM staged_values),
pairs AS (
    SELECT DISTINCT previous_id AS prev_id, submission_id AS next_id FROM submission_log
    WHERE event_type = 'register' AND previous_id IN (FROM staged) AND submission_id IN (FROM staged)),
ids AS (FROM staged_records WHERE public_id IS NOT NULL),
older AS (SELECT prev_id, next_id, class_name, public_id FROM pairs JOIN ids ON submission_id = prev_id),
newer AS (SELECT prev_id, next_id, class_name, public_id FROM pairs JOIN ids ON submission_id = next_id)
SELECT *, 'added' AS change FROM (FROM newer EXCEPT FROM older)
UNION ALL SELECT *, 'removed' FROM (FROM older EXCEPT FROM newer)
"""
