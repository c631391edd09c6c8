"""DuckDB SQL equivalents of the queries in :mod:`tablegate.queries.staged`."""

from tablegate.queries.common_sql import (
    as_id,
    clean_value_sql,
    is_date,
    is_number,
    parent_class,
    snake_case_sql,
)

_CLEANED_VALUE = clean_value_sql("column_value", "column_type")

# The latest value (highest value_id) for each field of each record, with its cleaned text.
DEDUPLICATED_VALUES = f"""(
    SELECT *, {_CLEANED_VALUE} AS text FROM staged_values WHERE system_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY submission_id, class_name, system_id, column_name ORDER BY value_id DESC) = 1)"""

NORMALIZE_VALUES = f"""
SELECT value_id, text AS column_value, text IS NULL AND coalesce(raw, '') NOT IN ('', 'NULL') AS malformed
FROM (SELECT value_id, column_value AS raw, {_CLEANED_VALUE} AS text FROM staged_values)
"""

PIVOT_ENTITIES = f"""
SELECT submission_id, system_id AS local_db_id,
       max(fk_system_id) FILTER (column_name = 'sampleGroupId') AS sample_group_id,
       max(fk_public_id) FILTER (column_name = 'sampleGroupId') AS sample_group_public_id,
       max(fk_system_id) FILTER (column_name = 'sampleTypeId') AS sample_type_id,
       max(fk_public_id) FILTER (column_name = 'sampleTypeId') AS sample_type_public_id,
       max(text) FILTER (column_name = 'sampleName') AS sample_name,
       max(try_cast(text[:10] AS DATE)) FILTER (column_name = 'dateSampled' AND {is_date("text")}) AS date_sampled,
       max(try_cast({as_id("text")} AS SMALLINT)) FILTER (column_name = 'depthCm') AS depth_cm,
       max(try_cast(round(try_cast(text AS DECIMAL(38, 20)), 3) AS DECIMAL(10, 3)))
           FILTER (column_name = 'weightG' AND {is_number("text")}) AS weight_g,
       max(lower(text) = 'true') FILTER (column_name = 'isSieved' AND lower(text) IN ('true', 'false')) AS is_sieved
FROM {DEDUPLICATED_VALUES} WHERE class_name = 'PhysicalSamples' GROUP BY ALL
"""

LIST_RECORDS = f"""
SELECT record_id, submission_id, {snake_case_sql("class_name")} AS table_name, system_id, public_id,
       row_number() OVER (PARTITION BY submission_id ORDER BY table_name, system_id NULLS LAST, record_id) AS line_no
FROM staged_records
"""

SUBMISSION_TABLES = f"SELECT DISTINCT submission_id, {snake_case_sql('class_name')} AS table_name FROM staged_records"

STAGING_COUNTS = """
SELECT *, count(*) OVER (PARTITION BY relation) AS n_submissions
FROM (SELECT 'content_tables' AS relation, submission_id, count(DISTINCT class_name) AS n_rows
      FROM staged_records GROUP BY ALL
      UNION ALL SELECT 'content_records', submission_id, count(*) FROM staged_records GROUP BY ALL
      UNION ALL SELECT 'content_columns', submission_id, count(DISTINCT (class_name, column_name))
      FROM staged_values GROUP BY ALL
      UNION ALL SELECT 'content_values', submission_id, count(*) FROM staged_values GROUP BY ALL)
"""

AUDIT_STAGED_REFERENCES = f"""
SELECT submission_id, class_name, column_name, problem, count(*) AS n_values, count(DISTINCT fk_system_id) AS n_keys
FROM (SELECT v.submission_id, v.class_name, column_name, fk_system_id,
             CASE WHEN count(record_id) = 0 THEN 'missing' WHEN count(record_id) > 1 THEN 'ambiguous'
                  WHEN min(public_id) IS DISTINCT FROM fk_public_id THEN 'public_id_differs' END AS problem
      FROM (SELECT *, {parent_class("column_type")} AS parent FROM staged_values) v
      LEFT JOIN staged_records r
          ON r.submission_id = v.submission_id AND r.class_name = parent AND r.system_id = fk_system_id
      WHERE parent IS NOT NULL AND fk_system_id IS NOT NULL
      GROUP BY value_id, v.submission_id, v.class_name, column_name, fk_system_id, fk_public_id)
WHERE problem IS NOT NULL GROUP BY ALL
"""


def _revision_pair_ctes(source_query: str) -> str:
    """Build the ``earlier`` and ``later`` CTEs with the ``source_query`` rows for each side of a revision pair."""
    return f"""
WITH pairs AS (
    SELECT DISTINCT previous_id AS prev_id, submission_id AS next_id FROM submission_log
    WHERE event_type = 'register' AND previous_id IN (SELECT submission_id FROM staged_records)
      AND submission_id IN (SELECT submission_id FROM staged_records)),
facts AS ({source_query}),
earlier AS (FROM pairs JOIN facts ON submission_id = prev_id),
later AS (FROM pairs JOIN facts ON submission_id = next_id)"""


_RECORD_COUNTS = (
    "SELECT submission_id, class_name, count(*) AS n FROM staged_records GROUP BY ALL"
)
_FIRST_VALUES = """FROM staged_values
    QUALIFY row_number() OVER (PARTITION BY submission_id, class_name, column_name ORDER BY value_id) = 1"""
_PUBLIC_IDS = "SELECT DISTINCT submission_id, class_name, public_id FROM staged_records WHERE public_id IS NOT NULL"

DIFF_TABLES = f"""{_revision_pair_ctes(_RECORD_COUNTS)}
SELECT prev_id, next_id, class_name, earlier.n AS prev_count, later.n AS next_count
FROM earlier FULL JOIN later USING (prev_id, next_id, class_name) WHERE earlier.n IS DISTINCT FROM later.n
"""

DIFF_COLUMNS = f"""{_revision_pair_ctes(_FIRST_VALUES)}
SELECT prev_id, next_id, class_name, column_name,
       CASE WHEN earlier.value_id IS NULL THEN 'added' WHEN later.value_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       earlier.column_type AS prev_type, later.column_type AS next_type,
       {parent_class("earlier.column_type")} AS prev_fk_class, {parent_class("later.column_type")} AS next_fk_class
FROM earlier FULL JOIN later USING (prev_id, next_id, class_name, column_name)
WHERE earlier.value_id IS NULL OR later.value_id IS NULL OR earlier.column_type IS DISTINCT FROM later.column_type
"""

DIFF_RECORDS = f"""{_revision_pair_ctes(_PUBLIC_IDS)}
SELECT prev_id, next_id, class_name, public_id, if(earlier.submission_id IS NULL, 'added', 'removed') AS change
FROM earlier FULL JOIN later USING (prev_id, next_id, class_name, public_id)
WHERE earlier.submission_id IS NULL OR later.submission_id IS NULL
"""

DIFF_VALUES = f"""{_revision_pair_ctes(f"FROM {DEDUPLICATED_VALUES}")}
SELECT prev_id, next_id, class_name, system_id, column_name, earlier.text AS prev_value, later.text AS next_value,
       earlier.fk_system_id AS prev_fk_id, later.fk_system_id AS next_fk_id
FROM earlier JOIN later USING (prev_id, next_id, class_name, system_id, column_name)
WHERE earlier.text IS DISTINCT FROM later.text OR earlier.fk_system_id IS DISTINCT FROM later.fk_system_id
"""
