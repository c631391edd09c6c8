"""Schemas of the library's input tables."""

SCHEMAS = {
    # Table and column metadata of the target database, plus a manually maintained copy of the column metadata.
    "catalog_tables": "table_name string, pk_name string, java_class string, excel_sheet string, is_lookup boolean",
    "catalog_columns": """
        table_name string, column_name string, xml_column_name string, ordinal_position int, data_type string,
        numeric_precision int, numeric_scale int, character_maximum_length int, is_nullable boolean,
        is_pk boolean, is_fk boolean, fk_table_name string, fk_column_name string, class_name string""",
    "declared_columns": """
        table_name string, column_name string, xml_name string, ordinal_position int, data_type string,
        max_length int, class_name string""",
    # Existing rows in the target database.
    "public_lookups": "table_name string, public_id bigint, display_name string",
    "public_rows": """
        table_name string, public_id bigint, master_set_id bigint, updated_dataset_id bigint, dataset_id bigint,
        physical_sample_id bigint, sample_group_id bigint, site_id bigint, location_id bigint,
        analysis_entity_id bigint""",
    # Submission formats: uploaded workbooks, loaded cells, whole or multipart documents, and previously staged rows.
    "workbook_files": "submission_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary",
    "sheet_cells": """
        submission_id bigint, sheet_name string, row_no bigint, col_no int, column_header string,
        cell_type string, cell_text string""",
    "exchange_documents": """
        document_id bigint, submission_id bigint, file_name string, sent_at timestamp_ntz,
        received_at timestamp_ntz, xml_text string""",
    "document_parts": """
        part_id bigint, submission_id bigint, part_no int, part_count int, file_name string, sent_at timestamp_ntz,
        received_at timestamp_ntz, xml_text string""",
    "staged_records": "record_id bigint, submission_id bigint, class_name string, system_id bigint, public_id bigint",
    "staged_values": """
        value_id bigint, submission_id bigint, class_name string, system_id bigint, column_name string,
        column_type string, fk_system_id bigint, fk_public_id bigint, column_value string""",
    # Event log of user requests to the importer: register, pending, claim and remove.
    "submission_log": """
        event_id bigint, event_type string, happened_at timestamp_ntz, logged_at timestamp_ntz, user_id bigint,
        submission_id bigint, submission_name string, source_name string, data_types string, previous_id bigint,
        remove_key string, clear_header boolean, clear_exploded boolean""",
    # Delimited text files to load into plain tables.
    "delimited_files": """
        file_id bigint, file_name string, target_table string, field_delimiter string, quoting int,
        file_text string""",
}
