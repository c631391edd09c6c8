"""DuckDB SQL equivalents of the queries in :mod:`tablegate.queries.repairs`."""

from tablegate.queries.common_sql import (
    INTEGER_TYPES,
    REPAIRED,
    SUBMITTED,
    as_id,
    fits_data_type,
    is_number,
)
from tablegate.queries.target_sql import SPARK_TYPE

REPAIR = f"""{REPAIRED}
SELECT submission_id, table_name, added, row_no AS row_key, column_name, text AS value FROM repaired_values
"""

REPAIR_LOG = f"""{REPAIRED}
SELECT submission_id, table_name, rule, count(*) AS n_changed
FROM (SELECT submission_id, table_name, 'add_missing_pk' AS rule FROM added_keys
      UNION ALL SELECT submission_id, table_name, 'fill_default_fk' FROM filled
      UNION ALL SELECT submission_id, table_name, 'add_missing_parents' FROM created
      UNION ALL SELECT submission_id, table_name, 'cast_to_catalog' FROM recast WHERE plain != text
      UNION ALL SELECT submission_id, table_name, 'backfill_system_id' FROM backfilled
      UNION ALL SELECT submission_id, table_name, 'complete_lookup_keys' FROM appended
      UNION ALL SELECT submission_id, table_name, 'drop_ignored_columns' FROM dropped
      UNION ALL SELECT submission_id, table_name, 'prune_unchanged_lookups' FROM pruned)
GROUP BY ALL
"""

ADD_MISSING_PK = f"""{REPAIRED}
SELECT submission_id, table_name, row_no, pk_name, key_text AS pk_value, column_name IS NOT NULL AS column_added
FROM given_ids JOIN catalog_tables USING (table_name) LEFT JOIN added_keys USING (submission_id, table_name)
WHERE pk_name IS NOT NULL
"""

FILL_DEFAULT_FK = f"""{SUBMITTED}
SELECT submission_id, row_no, coalesce(kind_text, '2') AS contact_type_id, coalesce(contact_text, '1') AS contact_id,
       (kind_text IS NULL)::INT + (contact_text IS NULL)::INT AS n_filled
FROM (SELECT submission_id, row_no, max(text) FILTER (column_name = 'contact_type_id') AS kind_text,
             max(text) FILTER (column_name = 'contact_id') AS contact_text
      FROM known_cells WHERE table_name = 'dataset_contacts' AND row_no > 1 GROUP BY ALL)
"""

ADD_MISSING_PARENTS = f"""{SUBMITTED}
SELECT submission_id, table_name, key_id AS system_id, pk_name, key_id AS public_id
FROM given_references JOIN catalog_tables USING (table_name) ANTI JOIN given_tables USING (submission_id, table_name)
"""

CAST_TO_CATALOG = rf"""{SUBMITTED}
SELECT submission_id, table_name, row_no, column_name, data_type,
       CASE WHEN NOT {is_number("text")} THEN 'not_number' WHEN regexp_matches(text, '\..*[1-9]') THEN 'fraction'
            WHEN NOT {fits_data_type("text")} THEN 'out_of_range' ELSE 'ok' END AS status,
       CASE WHEN {fits_data_type("text")} THEN {as_id("text")} END AS int_value
FROM given_values JOIN catalog_columns USING (table_name, column_name) WHERE data_type IN {INTEGER_TYPES}
"""

BACKFILL_SYSTEM_ID = f"""{SUBMITTED}
SELECT submission_id, table_name, row_no,
       CASE WHEN column_name IS NOT NULL THEN coalesce(system_text, key_text) END AS system_id,
       CASE WHEN column_name IS NULL THEN 'no_column' WHEN system_text IS NOT NULL THEN 'kept'
            WHEN key_text IS NOT NULL THEN 'filled' ELSE 'still_null' END AS status
FROM given_ids LEFT JOIN (FROM given_columns WHERE column_name = 'system_id') USING (submission_id, table_name)
"""

COMPLETE_LOOKUP_KEYS = f"""{SUBMITTED}
FROM (SELECT submission_id, table_name, added, row_no AS row_key, system_id, public_id FROM given_ids
      UNION ALL
      SELECT submission_id, table_name, true, key_id, key_id, key_id
      FROM given_references
      ANTI JOIN (SELECT *, system_id AS key_id FROM given_ids) USING (submission_id, table_name, key_id))
SEMI JOIN (FROM given_columns JOIN catalog_tables USING (table_name) WHERE is_lookup AND column_name = 'system_id')
    USING (submission_id, table_name)
"""

TYPE_NULL_COLUMNS = f"""{SUBMITTED}
SELECT submission_id, table_name, column_name, n_rows, {SPARK_TYPE} AS spark_type
FROM given_columns JOIN given_tables USING (submission_id, table_name)
JOIN catalog_columns USING (table_name, column_name)
ANTI JOIN given_values USING (submission_id, table_name, column_name)
"""

DROP_IGNORED_COLUMNS = f"""{SUBMITTED}
SELECT submission_id, table_name, row_no, column_name, text AS value
FROM given_values WHERE column_name != 'date_updated' AND NOT ends_with(column_name, '_uuid')
"""

PRUNE_UNCHANGED_LOOKUPS = f"""{SUBMITTED}
SELECT submission_id, table_name, row_no, column_name, text AS value, n_keyless = 0 AS pruned
FROM given_values JOIN given_tables USING (submission_id, table_name)
WHERE is_lookup AND (n_keyless > 0 OR column_name IN ('system_id', pk_name))
"""

PROVISIONAL_IDS = f"""{SUBMITTED}
SELECT submission_id, table_name, row_no, system_id, if(key_text IS NULL, try(-system_id), public_id) AS public_id,
       key_text IS NULL AND system_id IS NOT NULL AS provisional
FROM given_ids
SEMI JOIN (FROM given_columns JOIN catalog_tables USING (table_name) WHERE is_lookup AND column_name = pk_name)
    USING (submission_id, table_name)
"""
