"""DuckDB SQL equivalents of the queries in :mod:`tablegate.queries.keys`."""

from tablegate.queries.common_sql import SUBMITTED, is_number
from tablegate.queries.target_sql import TARGET_ROWS

CLASSIFY_ROWS = f"""{SUBMITTED}
SELECT submission_id, table_name, row_no,
       CASE WHEN public_id IS NOT NULL THEN 'existing' WHEN system_id IS NOT NULL THEN 'new' ELSE 'skipped' END
           AS row_kind,
       coalesce(system_id, public_id) AS local_id, public_id
FROM given_ids
"""

REFERENCED_KEYS = f"""{SUBMITTED}
SELECT submission_id, table_name AS parent_table, key_id, n_references FROM given_references
"""

RESOLVE_FOREIGN_KEYS = f"""{SUBMITTED}
SELECT * EXCLUDE (added) FROM given_resolved
"""

UNKNOWN_PUBLIC_KEYS = f"""{SUBMITTED}
SELECT submission_id, table_name AS parent_table, key_id, n_references
FROM given_references ANTI JOIN given_tables USING (submission_id, table_name)
ANTI JOIN (SELECT table_name, public_id AS key_id FROM {TARGET_ROWS}) USING (table_name, key_id)
"""

DANGLING_REFERENCE_STUBS = f"""{SUBMITTED}
FROM stubs
"""

FK_COVERAGE = f"""{SUBMITTED}
SELECT t.submission_id, t.table_name, c.column_name, t.pk_name, c.fk_table_name AS parent_table,
       c.fk_column_name AS parent_column,
       EXISTS (FROM given_columns g WHERE g.submission_id = t.submission_id AND g.table_name = t.table_name
                                      AND g.column_name = c.column_name) AS column_present,
       EXISTS (FROM given_tables p WHERE p.submission_id = t.submission_id AND p.table_name = c.fk_table_name)
           AS parent_submitted,
       (SELECT count(DISTINCT o.table_name) FROM catalog_columns o WHERE o.is_fk AND o.fk_table_name = c.fk_table_name)
           AS n_referencing
FROM given_tables t JOIN catalog_columns c ON c.table_name = t.table_name AND c.is_fk
"""

# All child-parent row pairs linked by a foreign key.
_LINKS = """
links AS (
    SELECT f.submission_id, f.table_name AS child_table, f.row_no AS child_row, f.column_name,
           p.table_name AS parent_table, p.row_no AS parent_row
    FROM given_resolved f JOIN catalog_columns c USING (table_name, column_name)
    JOIN given_ids p
        ON p.submission_id = f.submission_id AND p.system_id = f.fk_system_id AND p.table_name = {parent})"""


def _child_rows_sql(parent_cte: str, fk_column: str, *child_tables: str) -> str:
    return f"""SELECT DISTINCT l.submission_id, child_table AS table_name, child_row AS row_no
        FROM links l JOIN {parent_cte} k
            ON k.submission_id = l.submission_id AND k.table_name = parent_table AND k.row_no = parent_row
        WHERE column_name = '{fk_column}' AND child_table IN {list(child_tables)}"""


def _parent_rows_sql(child_cte: str, fk_column: str) -> str:
    return f"""SELECT DISTINCT l.submission_id, parent_table AS table_name, parent_row AS row_no
        FROM links l JOIN {child_cte} k
            ON k.submission_id = l.submission_id AND k.table_name = child_table AND k.row_no = child_row
        WHERE column_name = '{fk_column}'"""


SUBSET_BUNDLE = f"""{SUBMITTED},
{_LINKS.format(parent="(SELECT t.table_name FROM catalog_tables t WHERE t.java_class = c.class_name)")},
first_sites AS (
    SELECT submission_id, table_name, row_no FROM given_ids WHERE table_name = 'sites'
    QUALIFY system_id = min(system_id) OVER (PARTITION BY submission_id)),
at_sites AS ({_child_rows_sql("first_sites", "site_id", "site_locations", "site_references", "sample_groups")}),
two_samples AS (
    FROM ({_child_rows_sql("at_sites", "sample_group_id", "physical_samples")})
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY row_no) <= 2),
of_samples AS ({_child_rows_sql("two_samples", "physical_sample_id", "sample_notes", "analysis_entities")}),
measurements AS ({_child_rows_sql("of_samples", "analysis_entity_id", "abundances", "dendro")}),
their_datasets AS ({_parent_rows_sql("of_samples", "dataset_id")}),
their_contacts AS ({_child_rows_sql("their_datasets", "dataset_id", "dataset_contacts")}),
their_projects AS ({_parent_rows_sql("their_datasets", "project_id")})
SELECT submission_id, table_name, row_no, system_id
FROM (FROM first_sites UNION FROM at_sites UNION FROM two_samples UNION FROM of_samples UNION FROM measurements
      UNION FROM their_datasets UNION FROM their_contacts UNION FROM their_projects)
JOIN given_ids USING (submission_id, table_name, row_no)
"""

SUBSET_CLOSURE = f"""{SUBMITTED},
{_LINKS.format(parent="c.fk_table_name")},
starts AS (
    SELECT submission_id, table_name, row_no FROM given_values
    WHERE table_name = 'sites' AND column_name = 'latitude' AND {is_number("text")}
      AND try_cast(text AS DOUBLE) >= 66.5),
below AS (
    FROM starts UNION
    SELECT l.submission_id, child_table, child_row FROM links l JOIN below k
        ON k.submission_id = l.submission_id AND k.table_name = parent_table AND k.row_no = parent_row),
above AS (
    FROM below UNION
    SELECT l.submission_id, parent_table, parent_row FROM links l JOIN above k
        ON k.submission_id = l.submission_id AND k.table_name = child_table AND k.row_no = child_row)
SELECT *, 'start' AS role FROM starts
UNION ALL SELECT *, 'descendant' FROM (FROM below EXCEPT FROM starts)
UNION ALL SELECT *, 'ancestor' FROM (FROM above EXCEPT FROM below)
"""
