"""DuckDB SQL equivalents of the queries in :mod:`tablegate.queries.target`."""

from tablegate.queries.common_sql import is_ignored

TARGET_ROWS = "(SELECT table_name, public_id FROM public_rows UNION SELECT table_name, public_id FROM public_lookups)"

SPARK_TYPE = """CASE data_type
    WHEN 'smallint' THEN 'smallint' WHEN 'integer' THEN 'int' WHEN 'bigint' THEN 'bigint'
    WHEN 'boolean' THEN 'boolean' WHEN 'date' THEN 'date'
    WHEN 'numeric' THEN coalesce('decimal(' || numeric_precision || ',' || numeric_scale || ')', 'decimal(38,18)')
    WHEN 'timestamp without time zone' THEN 'timestamp_ntz' WHEN 'timestamp with time zone' THEN 'timestamp'
    ELSE 'string' END"""

LOAD_CATALOG = f"""
SELECT table_name, column_name, (rank() OVER (PARTITION BY table_name ORDER BY ordinal_position))::INT AS column_no,
       java_class, excel_sheet, is_lookup, is_nullable, is_pk, fk_table_name, {SPARK_TYPE} AS spark_type
FROM catalog_columns JOIN catalog_tables USING (table_name) WHERE NOT {is_ignored("column_name")}
"""

CATALOG_DRIFT = """
WITH live AS (
    SELECT *,
           CASE WHEN is_fk THEN array_to_string([upper(w[1]) || w[2:] FOR w IN split(fk_table_name, '_')], '')
                WHEN data_type IN ('integer', 'bigint') THEN 'java.lang.Integer'
                WHEN data_type = 'smallint' THEN 'java.lang.Short'
                WHEN data_type = 'date' THEN 'java.sql.Date'
                WHEN data_type = 'boolean' THEN 'java.lang.Boolean'
                WHEN data_type IN ('character varying', 'text') THEN 'java.lang.String'
                WHEN data_type LIKE 'timestamp%' THEN 'java.util.Date'
                WHEN data_type = 'numeric' THEN 'java.math.BigDecimal'
                ELSE 'error[' || data_type || ']' END AS live_class,
           column_name[1] || array_to_string([upper(w[1]) || w[2:] FOR w IN split(column_name, '_')], '')[2:]
               AS camel_name
    FROM catalog_columns WHERE table_name != 'updates_log')
SELECT table_name, column_name, d.class_name AS declared_class, live_class, live.data_type,
       if(xml_name = camel_name, 'OK', 'DIFF') AS name_check,
       if(d.ordinal_position = live.ordinal_position, 'OK', 'DIFF') AS position_check,
       if(d.data_type = live.data_type, 'OK', 'DIFF') AS type_check,
       if(coalesce(max_length, 0) = coalesce(character_maximum_length, 0), 'OK', 'DIFF') AS length_check
FROM live JOIN declared_columns d USING (table_name, column_name)
WHERE lower(d.class_name) != lower(live_class)
  AND NOT (d.class_name = 'java.long.Short' AND live_class = 'java.lang.Short')
"""

DISTINCT_PRIMARY_KEYS = f"""
SELECT table_name, public_id, pk_name
FROM {TARGET_ROWS} JOIN catalog_tables USING (table_name) WHERE pk_name IS NOT NULL
"""

CATEGORY_SUMMARY = """
WITH analyses AS (
    SELECT m.display_name AS category, d.public_id AS dataset, e.public_id AS analysis, e.physical_sample_id
    FROM public_lookups m
    JOIN public_rows d ON d.table_name = 'datasets' AND d.master_set_id = m.public_id
    LEFT JOIN public_rows e ON e.table_name = 'analysis_entities' AND e.dataset_id = d.public_id
    WHERE m.table_name = 'dataset_masters'),
places AS (
    SELECT category, count(DISTINCT dataset) AS dataset_count, count(DISTINCT analysis) AS analysis_count,
           count(DISTINCT a.physical_sample_id) AS sample_count,
           count(DISTINCT s.sample_group_id) AS sample_group_count,
           count(DISTINCT g.site_id) AS site_count, count(DISTINCT l.location_id) AS location_count
    FROM analyses a
    LEFT JOIN public_rows s ON s.table_name = 'physical_samples' AND s.public_id = a.physical_sample_id
    LEFT JOIN public_rows g ON g.table_name = 'sample_groups' AND g.public_id = s.sample_group_id
    LEFT JOIN public_rows l ON l.table_name = 'site_locations' AND l.site_id = g.site_id
    GROUP BY ALL),
measurements AS (
    SELECT category, count(*) FILTER (table_name = 'abundances') AS abundance_count,
           count(*) FILTER (table_name = 'measured_values') AS value_count,
           count(*) FILTER (table_name = 'isotopes') AS isotope_count,
           count(*) FILTER (table_name = 'ceramics') AS ceramic_count,
           count(*) FILTER (table_name = 'dendro') AS dendro_count
    FROM analyses LEFT JOIN public_rows ON analysis_entity_id = analysis GROUP BY ALL)
SELECT p.*, m.* EXCLUDE (category) FROM places p JOIN measurements m ON p.category IS NOT DISTINCT FROM m.category
"""

DATASET_VERSION_ROOTS = """
WITH RECURSIVE versions AS (
    SELECT public_id AS dataset_id, updated_dataset_id AS earlier FROM public_rows WHERE table_name = 'datasets'),
traced AS (
    SELECT dataset_id, dataset_id AS root_id, 0 AS depth
    FROM versions v WHERE NOT EXISTS (FROM versions p WHERE p.dataset_id = v.earlier)
    UNION ALL
    SELECT v.dataset_id, root_id, depth + 1 FROM versions v JOIN traced t ON v.earlier = t.dataset_id)
SELECT dataset_id, root_id, depth, NOT EXISTS (FROM versions n WHERE n.earlier = v.dataset_id) AS is_latest
FROM versions v LEFT JOIN traced USING (dataset_id)
"""
