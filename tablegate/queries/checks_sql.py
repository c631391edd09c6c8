"""DuckDB SQL reference implementations of :mod:`tablegate.queries.checks`."""

from tablegate.queries.common_sql import (
    INTEGER_TYPES,
    REPAIRED,
    SUBMITTED,
    as_id,
    fits_data_type,
    is_date,
    is_ignored,
    is_number,
)
from tablegate.queries.target_sql import TARGET_ROWS

_ACTIVE_COLUMNS = f"(FROM catalog_columns WHERE NOT {is_ignored('column_name')})"
_CHECKS = (
    "type_clashes",
    "bad_numbers",
    "bad_keys",
    "bad_system_ids",
    "loose_ids",
    "bad_fk_values",
    "bad_fk_targets",
    "bad_columns",
    "empty_required",
)


def _build_check_ctes(stage: str) -> str:
    """Build the standard check CTEs listed in ``_CHECKS`` for the ``given`` or ``repaired`` stage."""
    return f"""
typed AS (FROM {stage}_values JOIN {_ACTIVE_COLUMNS} USING (table_name, column_name)),
type_clashes AS (
    SELECT submission_id, table_name, column_name, 'type_clash' AS code, 'warning' AS severity, data_type, found_type
    FROM (SELECT submission_id, table_name, column_name, data_type,
                 CASE WHEN bool_and(coalesce(kind, '') = 'number' AND {as_id("text")} IS NOT NULL) THEN 'integer'
                      WHEN bool_and(coalesce(kind, '') = 'number') THEN 'float'
                      WHEN bool_and(coalesce(kind, '') = 'date') THEN 'datetime'
                      WHEN bool_and(coalesce(kind, '') = 'boolean') THEN 'boolean' ELSE 'text' END AS found_type
          FROM typed GROUP BY ALL)
    WHERE NOT list_contains(
        CASE WHEN data_type = 'bigint' THEN ['integer']
             WHEN data_type IN ('smallint', 'integer', 'numeric') THEN ['integer', 'float']
             WHEN data_type = 'date' OR data_type LIKE 'timestamp%' THEN ['datetime', 'text']
             WHEN data_type = 'boolean' THEN ['boolean'] ELSE ['text'] END, found_type)),
bad_numbers AS (
    SELECT submission_id, table_name, column_name, if({is_number("text")}, 'not_integer', 'not_numeric') AS code,
           'error' AS severity, count(*) AS n_rows,
           left(array_to_string(list_sort(list(DISTINCT text)), ' '), 200) AS offenders
    FROM typed
    WHERE data_type = 'numeric' AND NOT {is_number("text")} OR data_type IN {INTEGER_TYPES} AND NOT {fits_data_type("text")}
    GROUP BY ALL),
bad_keys AS (
    SELECT submission_id, table_name, coalesce(pk_name, '') AS column_name, code, 'error' AS severity
    FROM (SELECT *, 'key_column_absent' AS code FROM {stage}_tables
          ANTI JOIN (SELECT *, column_name AS pk_name FROM {stage}_columns) USING (submission_id, table_name, pk_name)
          UNION ALL
          SELECT *, 'no_key_in_catalog' FROM {stage}_tables
          ANTI JOIN (FROM catalog_columns WHERE is_pk) USING (table_name))),
id_columns AS (FROM {stage}_columns WHERE column_name = 'system_id'),
bad_system_ids AS (
    SELECT submission_id, table_name, 'system_id' AS column_name, code, 'error' AS severity, n_rows, offenders
    FROM (SELECT submission_id, table_name, 'system_id_absent' AS code, n_rows, NULL::VARCHAR AS offenders
          FROM {stage}_tables ANTI JOIN id_columns USING (submission_id, table_name)
          UNION ALL
          SELECT submission_id, table_name, 'system_id_missing', count(*), NULL
          FROM {stage}_ids SEMI JOIN id_columns USING (submission_id, table_name) WHERE system_id IS NULL GROUP BY ALL
          UNION ALL
          SELECT submission_id, table_name, 'system_id_repeated', count(*),
                 left(array_to_string(list_sort(list(DISTINCT system_id)), ' '), 200)
          FROM (FROM {stage}_ids WHERE system_id IS NOT NULL
                QUALIFY count(*) OVER (PARTITION BY submission_id, table_name, system_id) > 1)
          GROUP BY ALL)),
expected AS (
    SELECT submission_id, table_name, column_name, pk_name, is_lookup, n_rows, n_keyless, is_nullable, is_pk, is_fk,
           fk_table_name, coalesce(listed, false) AS present, n_rows - coalesce(n_values, 0) AS n_nulls
    FROM {stage}_tables JOIN {_ACTIVE_COLUMNS} USING (table_name)
    LEFT JOIN (SELECT *, true AS listed FROM {stage}_columns) USING (submission_id, table_name, column_name)
    LEFT JOIN (SELECT submission_id, table_name, column_name, count(*) AS n_values FROM typed GROUP BY ALL)
        USING (submission_id, table_name, column_name)),
loose_ids AS (
    SELECT submission_id, table_name, column_name, 'id_without_constraint' AS code, 'warning' AS severity
    FROM expected WHERE ends_with(column_name, '_id') AND NOT is_pk AND NOT is_fk),
live_keys AS (FROM expected WHERE is_fk AND n_rows > 0 AND (n_keyless > 0 OR NOT is_lookup)),
bad_fk_values AS (
    SELECT submission_id, table_name, column_name,
           unnest(CASE WHEN NOT present THEN ['fk_column_absent'] WHEN is_nullable OR n_nulls = 0 THEN []
                       WHEN n_nulls = n_rows THEN ['fk_has_nulls', 'fk_all_null'] ELSE ['fk_has_nulls'] END) AS code,
           if(is_nullable, 'info', 'error') AS severity, n_nulls AS n_rows
    FROM live_keys),
bad_fk_targets AS (
    SELECT submission_id, table_name, column_name, if(present, 'parent_absent', 'fk_column_absent') AS code,
           if(is_nullable AND n_nulls = n_rows, 'warning', 'error') AS severity, fk_table_name AS parent_table
    FROM live_keys k
    WHERE NOT present
       OR NOT EXISTS (FROM {stage}_tables p WHERE p.submission_id = k.submission_id AND p.table_name = fk_table_name)),
bad_columns AS (
    FROM (SELECT submission_id, table_name, column_name,
                 if(is_nullable, 'missing_nullable', 'missing_required') AS code,
                 if(is_nullable, 'info', 'error') AS severity
          FROM expected WHERE NOT present
          UNION ALL
          SELECT *, 'extra_column', 'warning' FROM {stage}_columns
          ANTI JOIN catalog_columns USING (table_name, column_name)
          WHERE column_name != 'system_id' AND NOT {is_ignored("column_name")})
    ANTI JOIN (SELECT submission_id, table_name FROM {stage}_columns JOIN catalog_tables USING (table_name)
               GROUP BY ALL HAVING count(*) = 2 AND count(*) FILTER (column_name IN ('system_id', pk_name)) = 2)
        USING (submission_id, table_name)),
empty_required AS (
    SELECT submission_id, table_name, column_name, 'required_value_null' AS code, 'error' AS severity,
           count(*) AS n_rows
    FROM {stage}_grid JOIN {stage}_ids USING (submission_id, table_name, added, row_no)
    JOIN {_ACTIVE_COLUMNS} USING (table_name, column_name)
    WHERE text IS NULL AND coalesce(public_id, 0) <= 0 AND NOT (is_nullable OR is_pk OR is_fk) GROUP BY ALL)"""


_CHECK_CTES = f"{SUBMITTED}, {_build_check_ctes('given')}"
_FINDING_COLUMNS = "submission_id, table_name, column_name, code, severity"
_ALL_FINDINGS = " UNION ".join(
    f"SELECT {_FINDING_COLUMNS} FROM {check}" for check in _CHECKS
)

# CTEs for the repaired tables and their findings.
VALIDATED = (
    f"{REPAIRED}, {_build_check_ctes('repaired')}, findings AS ({_ALL_FINDINGS})"
)

# The full validation result, excluding the message text.
VALIDATION_FINDINGS = f"""{VALIDATED}
SELECT *, submission_id NOT IN (SELECT submission_id FROM findings WHERE severity = 'error') AS passed FROM findings
"""

REPORT_OFFENDERS = f"""{VALIDATED},
offences AS (
    SELECT submission_id, table_name, column_name, if({is_number("text")}, 'not_integer', 'not_numeric') AS code,
           text AS offender, 'error' AS severity, added, row_no
    FROM typed
    WHERE data_type = 'numeric' AND NOT {is_number("text")} OR data_type IN {INTEGER_TYPES} AND NOT {fits_data_type("text")}
    UNION ALL
    (SELECT submission_id, table_name, 'system_id', 'system_id_repeated', system_id::VARCHAR, 'error', added, row_no
     FROM repaired_ids WHERE system_id IS NOT NULL
     QUALIFY count(*) OVER (PARTITION BY submission_id, table_name, system_id) > 1)
    UNION ALL
    SELECT submission_id, table_name, column_name, 'unknown_public_key', key_id::VARCHAR, 'warning', added, row_no
    FROM (SELECT *, {as_id("text")} AS key_id FROM after_fill JOIN catalog_columns USING (table_name, column_name))
    ANTI JOIN (SELECT submission_id, table_name AS fk_table_name FROM given_tables) USING (submission_id, fk_table_name)
    ANTI JOIN (SELECT table_name AS fk_table_name, public_id AS key_id FROM {TARGET_ROWS}) USING (fk_table_name, key_id)
    WHERE is_fk AND key_id IS NOT NULL AND fk_table_name IS NOT NULL)
SELECT *, submission_id NOT IN (SELECT submission_id FROM findings WHERE severity = 'error') AS passed
FROM (SELECT * EXCLUDE (added, row_no), count(*) AS n_rows, min(row_no) FILTER (NOT added) AS first_row_no
      FROM offences GROUP BY ALL)
"""

FINDING_SUMMARY = f"""{VALIDATED}
SELECT table_name, column_name, code, severity, count(*) AS n_submissions,
       count(*) FILTER (severity = 'error' AND submission_id IN (
           SELECT submission_id FROM findings WHERE severity = 'error' GROUP BY ALL
           HAVING count(DISTINCT (table_name, column_name)) = 1)) AS n_blocked
FROM findings GROUP BY ALL
"""

CHECK_COLUMN_TYPES = f"{_CHECK_CTES} FROM type_clashes"
CHECK_NUMERIC_VALUES = f"{_CHECK_CTES} FROM bad_numbers"
CHECK_PRIMARY_KEY = f"{_CHECK_CTES} FROM bad_keys"
CHECK_SYSTEM_ID = f"{_CHECK_CTES} FROM bad_system_ids"
CHECK_ID_COLUMNS = f"{_CHECK_CTES} FROM loose_ids"
CHECK_FK_VALUES = f"{_CHECK_CTES} FROM bad_fk_values"
CHECK_FK_TARGETS = f"{_CHECK_CTES} FROM bad_fk_targets"
CHECK_COLUMNS = f"{_CHECK_CTES} FROM bad_columns"
CHECK_REQUIRED_VALUES = f"{_CHECK_CTES} FROM empty_required"

COLUMN_PROFILE = f"""{SUBMITTED}
SELECT submission_id, table_name, column_name, n_rows, n_rows - count(text) AS n_nulls, n_nulls > 0 AS any_null,
       n_nulls = n_rows AS all_null, n_keyless > 0 AS has_new_rows
FROM given_columns JOIN given_tables USING (submission_id, table_name)
LEFT JOIN given_values USING (submission_id, table_name, column_name)
GROUP BY submission_id, table_name, column_name, n_rows, n_keyless
"""

# Exact distinct counts, the baseline for the approximate column cardinalities.
EXACT_COLUMN_CARDINALITY = f"""{_CHECK_CTES}
SELECT table_name, column_name, count(*) AS n_values, max(length(text))::INT AS max_length,
       count(DISTINCT text) AS approx_distinct, count(DISTINCT submission_id) AS approx_submissions
FROM typed GROUP BY ALL
"""

CHECK_NO_NEW_LOOKUPS = f"""{SUBMITTED}
SELECT submission_id, table_name, pk_name AS column_name,
       if(listed, 'new_lookup_rows', 'lookup_key_absent') AS code, 'error' AS severity, n_keyless AS n_rows
FROM given_tables
LEFT JOIN (SELECT submission_id, table_name, column_name AS pk_name, true AS listed FROM given_columns)
    USING (submission_id, table_name, pk_name)
WHERE is_lookup AND (listed IS NULL OR n_keyless > 0)
"""

CHECK_TABLES_PRESENT = f"""{SUBMITTED}
SELECT submission_id, table_name, 'table_absent' AS code, 'error' AS severity
FROM (SELECT submission_id,
             unnest(['sites', 'sample_groups', 'physical_samples', 'datasets', 'analysis_entities']) AS table_name
      FROM (SELECT DISTINCT submission_id FROM sheet_cells))
ANTI JOIN given_tables USING (submission_id, table_name)
"""

CHECK_TABLE_ALIASES = """
SELECT submission_id, sheet_name, if(table_name IS NULL, 'unknown_table', 'keyed_by_alias') AS code,
       if(table_name IS NULL, 'warning', 'error') AS severity, table_name,
       count(DISTINCT row_no) FILTER (row_no > 1) AS n_rows
FROM sheet_cells LEFT JOIN catalog_tables ON sheet_name = excel_sheet
WHERE table_name != sheet_name OR table_name IS NULL AND sheet_name NOT IN (SELECT table_name FROM catalog_tables)
GROUP BY ALL
"""

CHECK_ORPHAN_KEYS = f"""{_CHECK_CTES}
SELECT v.submission_id, v.table_name, column_name, 'orphan_keys' AS code, 'warning' AS severity,
       fk_table_name AS parent_table, count(*) AS n_rows, count(DISTINCT {as_id("text")}) AS n_keys
FROM typed v JOIN given_tables child USING (submission_id, table_name)
JOIN given_tables parent ON parent.submission_id = v.submission_id AND parent.table_name = fk_table_name
WHERE is_fk AND NOT parent.is_lookup AND (child.n_keyless > 0 OR NOT child.is_lookup)
  AND NOT EXISTS (FROM given_ids p WHERE p.submission_id = v.submission_id AND p.table_name = fk_table_name
                                     AND p.system_id = {as_id("v.text")})
GROUP BY ALL
"""

CHECK_VALUE_LIMITS = f"""{_CHECK_CTES}
SELECT submission_id, table_name, column_name, code, count(*) AS n_rows, min(row_no) AS first_row_no
FROM (SELECT *, unnest([
          if(length(text) > character_maximum_length, 'too_long', NULL),
          if(data_type = 'numeric' AND {is_number("text")}
             AND length((try_cast(scaled AS BIGNUM) + 5::BIGNUM)::VARCHAR) > numeric_precision + 1,
             'numeric_overflow', NULL),
          if((data_type = 'date' OR data_type LIKE 'timestamp%') AND NOT {is_date("text")}, 'bad_date', NULL),
          if(data_type = 'boolean' AND lower(text) NOT IN ('true', 'false'), 'bad_boolean', NULL)]) AS code
      FROM (SELECT *, ltrim(split_part(text, '.', 1), '+-') || rpad(split_part(text, '.', 2), numeric_scale + 1, '0')
                          AS scaled
            FROM typed JOIN given_ids USING (submission_id, table_name, added, row_no) WHERE public_id IS NULL))
WHERE code IS NOT NULL GROUP BY ALL
"""

CHECK_EXISTING_IDS = f"""{SUBMITTED}
SELECT submission_id, table_name, public_id, count(*) AS n_rows, min(row_no) AS first_row_no
FROM given_ids ANTI JOIN {TARGET_ROWS} USING (table_name, public_id) WHERE public_id IS NOT NULL GROUP BY ALL
"""

CHECK_DISCARDED_VALUES = f"""{_CHECK_CTES}
SELECT submission_id, table_name, column_name, 'discarded_values' AS code, 'info' AS severity, count(*) AS n_rows,
       min(row_no) AS first_row_no
FROM typed JOIN given_ids USING (submission_id, table_name, added, row_no) JOIN catalog_tables USING (table_name)
WHERE public_id IS NOT NULL AND column_name != pk_name GROUP BY ALL
"""
