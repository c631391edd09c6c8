"""DuckDB SQL reference implementations of the :mod:`tablegate.queries.exchange` queries that need no XML parser."""

from tablegate.queries.checks_sql import VALIDATED
from tablegate.queries.common_sql import SUBMITTED, clean_value_sql, is_ignored

_INVALID_XML_CHARS = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def _fields(stage: str) -> str:
    """Build the CTEs for the exported fields of new rows in the ``given`` or ``repaired`` stage."""
    return f"""
new_rows AS (
    FROM {stage}_ids JOIN catalog_tables USING (table_name) WHERE system_id IS NOT NULL AND public_id IS NULL),
fields AS (
    SELECT submission_id, java_class, row_no, system_id, ordinal_position, xml_column_name AS tag, is_fk,
           if(is_fk, 'org.example.db.', '') || class_name AS column_type, fk_system_id, fk_public_id,
           CASE WHEN is_fk THEN NULL WHEN column_name = pk_name THEN system_id::VARCHAR ELSE text END AS raw
    FROM new_rows JOIN {stage}_grid USING (submission_id, table_name, added, row_no)
    JOIN catalog_columns USING (table_name, column_name)
    LEFT JOIN {stage}_resolved USING (submission_id, table_name, added, row_no, column_name)
    WHERE NOT {is_ignored("column_name")}
    UNION ALL
    SELECT submission_id, java_class, row_no, system_id, 2147483647, 'clonedId', false, 'java.util.Integer',
           NULL, NULL, NULL
    FROM new_rows),
staged AS (
    SELECT submission_id, java_class AS class_name, row_no, tag AS column_name, system_id, column_type, fk_system_id,
           fk_public_id, {clean_value_sql("raw", "column_type")} AS column_value
    FROM fields)"""


UNPIVOT_BUNDLE = f"{SUBMITTED}, {_fields('given')} FROM staged"

XML_ROUND_TRIP = f"""{SUBMITTED}, {_fields("given")}
SELECT submission_id, class_name, count(*) AS n_direct, count(*) AS n_via_xml,
       coalesce(sum(length(column_value)), 0)::BIGINT AS n_chars,
       count(*) FILTER (regexp_matches(column_value, '{_INVALID_XML_CHARS}')) AS n_changed
FROM staged GROUP BY ALL
"""

WRITE_XML = f"""{SUBMITTED}, {_fields("given")},
elements AS (
    SELECT *, '<' || tag || ' class="' || column_type || '"' || if(is_fk,
        ' id="' || coalesce(fk_system_id::VARCHAR, 'NULL') || '"'
            || coalesce(' clonedId="' || fk_public_id || '"', '') || '/>',
        '>' || coalesce(regexp_replace(
            replace(replace(replace(replace(raw, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(13), '&#13;'),
            '{_INVALID_XML_CHARS}', chr(65533), 'g'), 'NULL') || '</' || tag || '>') AS element
    FROM fields)
SELECT submission_id, java_class AS class_name, false AS is_stub, row_no AS row_key,
       '<org.example.db.' || java_class || ' id="' || system_id || '">'
           || string_agg(element, '' ORDER BY ordinal_position)
           || '</org.example.db.' || java_class || '>' AS record_xml
FROM elements GROUP BY submission_id, java_class, row_no, system_id
UNION ALL
SELECT submission_id, class_name, is_stub, row_key,
       '<org.example.db.' || class_name || ' id="' || local_id || '" clonedId="' || public_id || '"/>'
FROM (SELECT submission_id, java_class AS class_name, false AS is_stub, row_no AS row_key,
             coalesce(system_id, public_id) AS local_id, public_id
      FROM given_ids JOIN catalog_tables USING (table_name) WHERE public_id IS NOT NULL
      UNION ALL SELECT submission_id, class_name, true, system_id, system_id, public_id FROM stubs)
"""

EXPORT_PROBLEMS = f"""{SUBMITTED}, {_fields("given")}
SELECT submission_id, table_name, row_no, column_name, 'forbidden_character' AS problem
FROM fields JOIN catalog_tables USING (java_class) JOIN catalog_columns USING (table_name, ordinal_position)
WHERE regexp_matches(raw, '{_INVALID_XML_CHARS}')
UNION ALL
SELECT submission_id, table_name, row_no, NULL, 'no_id' FROM given_ids WHERE system_id IS NULL AND public_id IS NULL
"""

CONVERT_SUBMISSIONS_TO_XML = f"""{VALIDATED}, {_fields("repaired")}
SELECT submission_id, java_class AS class_name, count(*) FILTER (item = 'new') AS n_new,
       count(*) FILTER (item = 'existing') AS n_existing, count(*) FILTER (item LIKE 'field%') AS n_fields,
       count(*) FILTER (item = 'field to new parent') AS n_new_parents
FROM (SELECT submission_id, java_class, if(public_id IS NULL, 'new', 'existing') AS item
      FROM repaired_ids JOIN catalog_tables USING (table_name)
      UNION ALL
      SELECT submission_id, java_class, 'existing'
      FROM repaired_references JOIN repaired_tables USING (submission_id, table_name)
      ANTI JOIN (SELECT *, system_id AS key_id FROM repaired_ids) USING (submission_id, table_name, key_id)
      WHERE n_rows > 0
      UNION ALL
      SELECT submission_id, java_class,
             if(fk_system_id IS NOT NULL AND fk_public_id IS NULL, 'field to new parent', 'field')
      FROM fields)
ANTI JOIN (FROM findings WHERE severity = 'error') USING (submission_id)
GROUP BY ALL
"""

ARCHIVE_DOCUMENTS = """
SELECT submission_id, document_id, file_name, strlen(xml_text) AS n_bytes, sha256(xml_text) AS sha256,
       count(*) OVER (PARTITION BY submission_id) AS n_uploads
FROM (SELECT DISTINCT * FROM exchange_documents WHERE xml_text IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY sent_at DESC, document_id DESC) = 1
"""
