"""Shared DuckDB SQL for the ``*_sql`` modules. It operates on individual cells, unlike the Spark code it verifies."""

NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
INTEGER_TYPES = "('smallint', 'integer', 'bigint')"


def is_number(text: str) -> str:
    return f"regexp_full_match({text}, '{NUMBER_PATTERN}')"


def as_id(text: str) -> str:
    is_integer = rf"regexp_full_match({text}, '[+-]?[0-9]+(\.0+)?')"
    return f"CASE WHEN {is_integer} THEN try_cast(split_part({text}, '.', 1) AS BIGINT) END"


def fits_data_type(text: str) -> str:
    return f"""coalesce(CASE data_type
        WHEN 'smallint' THEN {as_id(text)} BETWEEN -32768 AND 32767
        WHEN 'integer' THEN {as_id(text)} BETWEEN -2147483648 AND 2147483647
        ELSE {as_id(text)} IS NOT NULL END, false)"""


def is_date(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    return f"(regexp_full_match({text}, '{pattern}') AND {text} >= '0001' AND try_cast({text} AS TIMESTAMP) IS NOT NULL)"


def is_ignored(name: str) -> str:
    return f"({name} = 'date_updated' OR ends_with({name}, '_uuid') OR starts_with({name}, '('))"


def snake_case_sql(name: str) -> str:
    return rf"lower(left({name}, 1) || regexp_replace(substr({name}, 2), '([A-Z])', '_\1', 'g'))"


def parent_class(column_type: str) -> str:
    return f"CASE WHEN starts_with({column_type}, 'org.example.db.') THEN substr({column_type}, 16) END"


def clean_value_sql(text: str, column_type: str) -> str:
    digits = f"regexp_extract({text}, '^[+-]?0*([0-9]+)', 1)"
    return f"""CASE
        WHEN {text} IN ('', 'NULL') THEN NULL
        WHEN {column_type} IN ('java.lang.Integer', 'java.lang.Long', 'java.lang.Short')
            OR starts_with({column_type}, 'org.example.db.')
        THEN CASE WHEN {is_number(text)} THEN if({text}[1] = '-' AND {digits} != '0', '-', '') || {digits} END
        ELSE {text} END"""


def _build_stage_ctes(stage: str) -> str:
    """Build the CTEs derived from ``<stage>_columns``, ``<stage>_rows`` and ``<stage>_values``."""
    return f"""
{stage}_ids AS (
    SELECT r.*, s.text AS system_text, k.text AS key_text,
           {as_id("s.text")} AS system_id, {as_id("k.text")} AS public_id
    FROM {stage}_rows r
    LEFT JOIN (FROM {stage}_values WHERE column_name = 'system_id') s USING (submission_id, table_name, added, row_no)
    LEFT JOIN (FROM {stage}_values JOIN catalog_tables USING (table_name) WHERE column_name = pk_name) k
        USING (submission_id, table_name, added, row_no)),
{stage}_tables AS (
    SELECT submission_id, table_name, pk_name, java_class, is_lookup,
           count(row_no) AS n_rows, count(row_no) - count(key_text) AS n_keyless
    FROM (SELECT DISTINCT submission_id, table_name FROM {stage}_columns)
    JOIN catalog_tables USING (table_name) LEFT JOIN {stage}_ids USING (submission_id, table_name)
    GROUP BY ALL),
{stage}_references AS (
    SELECT submission_id, fk_table_name AS table_name, {as_id("text")} AS key_id, count(*) AS n_references
    FROM {stage}_values JOIN catalog_columns USING (table_name, column_name)
    WHERE is_fk AND key_id IS NOT NULL GROUP BY 1, 2, 3),
{stage}_grid AS (
    FROM {stage}_rows JOIN {stage}_columns USING (submission_id, table_name)
    LEFT JOIN {stage}_values USING (submission_id, table_name, added, row_no, column_name)),
{stage}_resolved AS (
    SELECT f.submission_id, f.table_name, f.added, f.row_no, f.column_name, f.key_id AS fk_system_id,
           if(p.n = 1, p.public_id, f.key_id) AS fk_public_id,
           CASE WHEN f.key_id IS NULL THEN 'null' WHEN p.n IS DISTINCT FROM 1 THEN 'assumed_public'
                WHEN p.public_id IS NULL THEN 'new' ELSE 'existing' END AS resolution
    FROM (SELECT *, {as_id("text")} AS key_id
          FROM {stage}_grid JOIN catalog_columns USING (table_name, column_name) WHERE is_fk) f
    LEFT JOIN (SELECT submission_id, table_name, system_id, count(*) AS n, min(public_id) AS public_id
               FROM {stage}_ids GROUP BY ALL) p
        ON p.submission_id = f.submission_id AND p.table_name = f.fk_table_name AND p.system_id = f.key_id)"""


# CTEs for the raw submitted tables, named given_*.
SUBMITTED = f"""
WITH RECURSIVE known_cells AS (
    SELECT submission_id, table_name, false AS added, row_no, col_no, column_header AS column_name,
           cell_text AS text, cell_type AS kind
    FROM sheet_cells JOIN catalog_tables ON sheet_name = excel_sheet),
given_columns AS (SELECT DISTINCT submission_id, table_name, column_name FROM known_cells),
given_rows AS (SELECT DISTINCT submission_id, table_name, added, row_no FROM known_cells WHERE row_no > 1),
given_values AS (SELECT * EXCLUDE (col_no) FROM known_cells WHERE row_no > 1 AND text IS NOT NULL),
{_build_stage_ctes("given")},
stubs AS (
    SELECT submission_id, table_name, key_id AS system_id, java_class AS class_name, key_id AS public_id
    FROM given_references JOIN given_tables USING (submission_id, table_name)
    ANTI JOIN (SELECT submission_id, table_name, coalesce(system_id, public_id) AS key_id FROM given_ids)
        USING (submission_id, table_name, key_id)
    WHERE n_rows > 0)"""

# CTEs for the tables after all repair steps, named repaired_*. Each step's changes also have their own CTE.
REPAIRED = f"""{SUBMITTED},
added_keys AS (
    FROM (SELECT submission_id, table_name, pk_name AS column_name FROM given_tables WHERE pk_name IS NOT NULL)
    ANTI JOIN given_columns USING (submission_id, table_name, column_name)),
key_defaults(table_name, column_name, text) AS (
    VALUES ('dataset_contacts', 'contact_type_id', '2'), ('dataset_contacts', 'contact_id', '1')),
filled AS (
    SELECT submission_id, table_name, added, row_no, column_name, text, 'number' AS kind
    FROM given_rows JOIN key_defaults USING (table_name)
    ANTI JOIN given_values USING (submission_id, table_name, row_no, column_name)),
after_fill AS (FROM given_values UNION ALL FROM filled),
wanted AS (
    SELECT DISTINCT submission_id, fk_table_name AS table_name, {as_id("text")} AS row_no
    FROM after_fill JOIN catalog_columns USING (table_name, column_name)
    WHERE is_fk AND {as_id("text")} IS NOT NULL),
created AS (
    FROM wanted SEMI JOIN catalog_tables USING (table_name) ANTI JOIN given_tables USING (submission_id, table_name)),
recast AS (
    SELECT v.*, CASE WHEN column_name = 'system_id' OR data_type IN {INTEGER_TYPES}
                     THEN ({as_id("text")})::VARCHAR END AS plain
    FROM after_fill v LEFT JOIN catalog_columns USING (table_name, column_name)),
after_cast AS (
    SELECT submission_id, table_name, added, row_no, column_name, coalesce(plain, text) AS text,
           if(plain IS NULL, kind, 'number') AS kind
    FROM recast),
with_system_id AS (FROM given_columns WHERE column_name = 'system_id'),
backfilled AS (
    SELECT submission_id, table_name, added, row_no, 'system_id' AS column_name, text, kind
    FROM (FROM after_cast JOIN catalog_tables USING (table_name) WHERE column_name = pk_name)
    SEMI JOIN with_system_id USING (submission_id, table_name)
    ANTI JOIN (FROM after_cast WHERE column_name = 'system_id') USING (submission_id, table_name, row_no)),
after_backfill AS (FROM after_cast UNION ALL FROM backfilled),
appended AS (
    FROM wanted SEMI JOIN (FROM catalog_tables WHERE is_lookup) USING (table_name)
    SEMI JOIN with_system_id USING (submission_id, table_name)
    ANTI JOIN (SELECT submission_id, table_name, {as_id("text")} AS row_no
               FROM after_backfill WHERE column_name = 'system_id') USING (submission_id, table_name, row_no)),
identity_values AS (
    SELECT submission_id, table_name, true AS added, row_no, unnest(['system_id', pk_name]) AS column_name,
           row_no::VARCHAR AS text, 'number' AS kind
    FROM (FROM created UNION ALL FROM appended) JOIN catalog_tables USING (table_name)),
every_column AS (
    FROM given_columns UNION FROM added_keys
    UNION SELECT submission_id, table_name, column_name FROM given_tables JOIN key_defaults USING (table_name)
    UNION SELECT submission_id, table_name, column_name FROM identity_values),
dropped AS (FROM every_column WHERE column_name = 'date_updated' OR ends_with(column_name, '_uuid')),
pruned AS (
    SELECT submission_id, table_name, column_name
    FROM (FROM every_column EXCEPT FROM dropped) JOIN given_tables USING (submission_id, table_name)
    WHERE is_lookup AND n_keyless = 0 AND column_name NOT IN ('system_id', pk_name)),
repaired_columns AS (FROM every_column EXCEPT FROM dropped EXCEPT FROM pruned),
repaired_rows AS (FROM given_rows UNION SELECT submission_id, table_name, added, row_no FROM identity_values),
repaired_values AS (
    FROM (FROM after_backfill UNION ALL FROM identity_values)
    SEMI JOIN repaired_columns USING (submission_id, table_name, column_name)),
{_build_stage_ctes("repaired")}"""
