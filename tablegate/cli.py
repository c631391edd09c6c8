"""Command-line interface with one subcommand per job, for schedulers and ``spark-submit``."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablegate.catalog import Catalog
from tablegate.functions.wire import DEFAULT_FORMAT, ExchangeFormat
from tablegate.plans import imports
from tablegate.plans.checking import Policy
from tablegate.plans.compaction import FILE_BYTES, compact
from tablegate.plans.constraints import check_constraints
from tablegate.plans.explode import explode_submissions
from tablegate.plans.ledger import Registration
from tablegate.plans.promotion import HELD_BACK, promote_submissions
from tablegate.plans.removal import remove
from tablegate.plans.revisions import compare_revisions
from tablegate.plans.table_load import describe_table, load_table
from tablegate.queries.inputs import Inputs
from tablegate.runtime import build_session
from tablegate.sources.delimited import MAX_FIELD_CHARS, DelimitedSource, Quoting
from tablegate.sources.documents import documents_from_folder
from tablegate.sources.files import read_uploads
from tablegate.sources.jdbc import Database
from tablegate.sources.live import read_catalog, read_target_keys
from tablegate.store import Batch, Store, Target


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job. Return exit code 1 if it completed but a submission was rejected or a key had no match."""
    arguments = _parser().parse_args(argv)
    return arguments.job(spark or build_session(), arguments)


def _import_workbooks(spark: SparkSession, arguments: Namespace) -> int:
    """Repair and validate a folder of xlsx workbooks, and import those that pass."""
    store, catalog = _open_store_and_catalog(spark, arguments)
    options = _build_import_options(
        arguments,
        check_only=arguments.check_only,
        csv_folder=arguments.csv_folder,
        xml_folder=arguments.xml_folder,
        register=arguments.register,
        archive=arguments.archive,
        table_names=arguments.tables,
        policy=Policy(
            target_keys=_load_target_keys(spark, arguments, catalog),
            log_repairs=arguments.log_repairs,
        ),
    )
    results = imports.import_workbooks(
        store, catalog, read_uploads(spark, arguments.folder), options
    )
    results.submissions.groupBy("verdict").count().orderBy("verdict").show()
    return int(not results.where("verdict != 'passed'").is_empty())


def _import_documents(spark: SparkSession, arguments: Namespace) -> int:
    """Import a folder of exchange documents."""
    documents = documents_from_folder(spark, arguments.folder)
    batch = imports.import_documents(
        *_open_store_and_catalog(spark, arguments),
        documents,
        _build_import_options(arguments),
    )
    print(
        f"{batch.submissions.count()} submission(s) were new or newer than the stored version."
    )
    return 0


def _explode(spark: SparkSession, arguments: Namespace) -> int:
    """Build or rebuild the entity tables of staged submissions."""
    batch = _get_requested_batch(spark, arguments)
    tables = explode_submissions(
        *_open_store_and_catalog(spark, arguments),
        batch,
        arguments.dry_run,
        arguments.add_missing_columns,
        _build_exchange_format(arguments),
    )
    print("\n".join(tables))
    return 0


def _resume(spark: SparkSession, arguments: Namespace) -> int:
    """Finish the submissions that an interrupted import left open."""
    options = imports.ImportOptions(
        add_missing_columns=arguments.add_missing_columns,
        wire=_build_exchange_format(arguments),
    )
    finished = imports.resume_import(
        *_open_store_and_catalog(spark, arguments), options
    )
    print(f"{finished.submissions.count()} submission(s) were finished.")
    return 0


def _check_constraints(spark: SparkSession, arguments: Namespace) -> int:
    """Find the stored entity rows that the target would refuse."""
    store, catalog = _open_store_and_catalog(spark, arguments)
    if (target_keys := _load_target_keys(spark, arguments, catalog)) is None:
        raise SystemExit(
            "The keys of the target are needed: give --target or --database."
        )
    results = check_constraints(
        store, catalog, target_keys, _get_requested_batch(spark, arguments)
    )
    store.violations.read(results).groupBy("code").count().orderBy("code").show()
    return int(not results.where("n_violations > 0").is_empty())


def _compare(spark: SparkSession, arguments: Namespace) -> int:
    """Write the public ids that only one of two versions of a submission refers to."""
    pairs = arguments.pair and spark.createDataFrame(
        arguments.pair, "prev_id bigint, next_id bigint"
    )
    compare_revisions(Store(spark, arguments.store), pairs).write.parquet(
        arguments.output
    )
    return 0


def _compact(spark: SparkSession, arguments: Namespace) -> int:
    """Merge the small files of a store, and list the superseded files, which no job reads and which can be deleted."""
    result = compact(Store(spark, arguments.store), arguments.file_megabytes * 2**20)
    print(
        f"{result.n_written} file(s) took the place of {result.n_superseded}.",
        file=sys.stderr,
    )
    for path in result.left_over:
        print(path)
    return 0


def _promote(spark: SparkSession, arguments: Namespace) -> int:
    """Insert the rows of the pending submissions into the target, under new public ids."""
    (store, catalog), batch = _open_store_and_catalog(
        spark, arguments
    ), _get_requested_batch(spark, arguments)
    outcomes = promote_submissions(
        store, Target(spark, arguments.target, catalog), batch, arguments.strict
    )
    outcomes.submissions.groupBy("outcome").count().orderBy("outcome").show()
    return int(not outcomes.where(f"outcome = '{HELD_BACK}'").is_empty())


def _remove(spark: SparkSession, arguments: Namespace) -> int:
    """Delete submissions by id or name."""
    unmatched = remove(
        *_open_store_and_catalog(spark, arguments),
        arguments.keys,
        arguments.clear_header,
        arguments.clear_exploded,
    )
    unmatched_keys = [row.remove_key for row in unmatched.take(len(arguments.keys))]
    if unmatched_keys:
        print(f"No submission matches: {', '.join(unmatched_keys)}")
    return int(bool(unmatched_keys))


def _load_csv(spark: SparkSession, arguments: Namespace) -> int:
    """Load delimited files into a plain table with inferred types."""
    quoting = Quoting[arguments.quoting.upper()]
    source = DelimitedSource(
        arguments.path, arguments.delimiter, quoting, arguments.max_field_chars
    )
    table = load_table(
        spark,
        [source],
        arguments.warehouse,
        arguments.table,
        arguments.overwrite,
        arguments.max_columns,
    )
    if arguments.jdbc_url:
        Database(arguments.jdbc_url).write(
            table, arguments.table, replace=arguments.overwrite
        )
    describe_table(table).show(len(table.columns), truncate=False)
    return 0


def _open_store_and_catalog(
    spark: SparkSession, arguments: Namespace
) -> tuple[Store, Catalog]:
    database = _get_database(arguments)
    catalog = (
        Inputs(spark, arguments.catalog).catalog()
        if database is None
        else read_catalog(spark, database)
    )
    return Store(spark, arguments.store), catalog


def _get_database(arguments: Namespace) -> Database | None:
    return arguments.database and Database(
        arguments.database, dict(arguments.database_property)
    )


def _load_target_keys(
    spark: SparkSession, arguments: Namespace, catalog: Catalog
) -> DataFrame | None:
    if arguments.target:
        return Target(spark, arguments.target, catalog).keys()
    return arguments.database and read_target_keys(
        spark, _get_database(arguments), catalog
    )


def _get_requested_batch(spark: SparkSession, arguments: Namespace) -> Batch | None:
    return Batch.of_ids(spark, arguments.ids) if arguments.ids else None


def _build_exchange_format(arguments: Namespace) -> ExchangeFormat:
    return ExchangeFormat(
        arguments.root_tag, arguments.class_prefix, arguments.stamp_updates
    )


def _build_import_options(
    arguments: Namespace, **extra_options: object
) -> imports.ImportOptions:
    return imports.ImportOptions(
        transfer=arguments.transfer,
        database=_get_database(arguments),
        explode=arguments.explode,
        add_missing_columns=arguments.add_missing_columns,
        registration=Registration(
            arguments.name, arguments.data_types, arguments.user_id
        ),
        wire=_build_exchange_format(arguments),
        **extra_options,
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tablegate",
        fromfile_prefix_chars="@",
        epilog="@FILE reads arguments from a file.",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        job: Callable[[SparkSession, Namespace], int],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    store_args = ArgumentParser(add_help=False)
    store_args.add_argument("--store", required=True, help="folder of the store")

    common_args = ArgumentParser(add_help=False, parents=[store_args])
    source = common_args.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--catalog", help="folder with catalog_tables and catalog_columns as Parquet"
    )
    source.add_argument(
        "--database",
        help="JDBC url: has the catalog and the keys, and is sent the upload tables",
    )
    common_args.add_argument(
        "--database-property",
        nargs=2,
        metavar=("NAME", "VALUE"),
        action="append",
        default=[],
    )

    explode_args = ArgumentParser(add_help=False)
    explode_args.add_argument(
        "--add-missing-columns",
        action="store_true",
        help="keep fields that the catalog lacks",
    )
    explode_args.add_argument("--root-tag", default=DEFAULT_FORMAT.root_tag)
    explode_args.add_argument("--class-prefix", default=DEFAULT_FORMAT.class_prefix)
    explode_args.add_argument(
        "--stamp-updates",
        action="store_true",
        help="end new records in an empty dateUpdated",
    )

    import_args = ArgumentParser(add_help=False)
    import_args.add_argument("folder", help="upload folder")
    import_args.add_argument("--name", help="submission name; by default the file's")
    import_args.add_argument("--data-types", help="short description of the data")
    import_args.add_argument("--user-id", type=int)
    import_args.add_argument(
        "--transfer",
        choices=imports.TRANSFERS,
        default="xml",
        help="how rows reach staging",
    )
    import_args.add_argument(
        "--explode",
        action=BooleanOptionalAction,
        default=True,
        help="build the entity tables",
    )

    workbooks_cmd = add_command(
        "import-workbooks", _import_workbooks, common_args, import_args, explode_args
    )
    workbooks_cmd.add_argument(
        "--check-only", action="store_true", help="store the findings and nothing else"
    )
    workbooks_cmd.add_argument(
        "--register",
        action=BooleanOptionalAction,
        default=True,
        help="register and stage",
    )
    workbooks_cmd.add_argument(
        "--archive",
        action="store_true",
        help="keep each accepted workbook as exchange XML",
    )
    workbooks_cmd.add_argument(
        "--target",
        help="folder of the target's tables, to warn about unknown public ids",
    )
    workbooks_cmd.add_argument(
        "--log-repairs", action="store_true", help="store what each repair rule changed"
    )
    workbooks_cmd.add_argument(
        "--csv-folder", help="new folder for the repaired tables as CSV"
    )
    workbooks_cmd.add_argument("--xml-folder", help="new folder for exchange documents")
    workbooks_cmd.add_argument(
        "--tables", nargs="+", help="export and stage only these tables"
    )

    add_command(
        "import-documents", _import_documents, common_args, import_args, explode_args
    )
    add_command("resume", _resume, common_args, explode_args)

    explode_cmd = add_command("explode", _explode, common_args, explode_args)
    explode_cmd.add_argument(
        "ids",
        type=int,
        nargs="*",
        help="submission ids; by default all that are staged",
    )
    explode_cmd.add_argument(
        "--dry-run", action="store_true", help="list the tables and write nothing"
    )

    constraints_cmd = add_command("check-constraints", _check_constraints, common_args)
    constraints_cmd.add_argument(
        "ids",
        type=int,
        nargs="*",
        help="submission ids; by default all that are staged",
    )
    constraints_cmd.add_argument("--target", help="folder of the target's tables")

    compare_cmd = add_command("compare", _compare, store_args)
    compare_cmd.add_argument("output", help="new folder for the differences")
    compare_cmd.add_argument(
        "--pair",
        type=int,
        nargs=2,
        metavar=("PREV", "NEXT"),
        action="append",
        help="by default all logged revisions",
    )

    compact_cmd = add_command("compact", _compact, store_args)
    compact_cmd.add_argument(
        "--file-megabytes",
        type=int,
        default=FILE_BYTES // 2**20,
        help="size to merge up to",
    )

    promote_cmd = add_command("promote", _promote, common_args)
    promote_cmd.add_argument(
        "ids",
        type=int,
        nargs="*",
        help="submission ids; by default all that are pending",
    )
    promote_cmd.add_argument(
        "--strict",
        action="store_true",
        help="hold back what breaks a constraint of the target",
    )
    promote_cmd.add_argument(
        "--target", required=True, help="folder of the target's tables"
    )

    remove_cmd = add_command("remove", _remove, common_args)
    remove_cmd.add_argument("keys", nargs="+", help="submission ids or names")
    remove_cmd.add_argument("--clear-header", action="store_true")
    remove_cmd.add_argument(
        "--clear-exploded", action=BooleanOptionalAction, default=True
    )

    load_cmd = add_command("load-csv", _load_csv)
    load_cmd.add_argument("path", help="a file or a folder of files")
    load_cmd.add_argument("table")
    load_cmd.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    load_cmd.add_argument("--delimiter", default=",")
    load_cmd.add_argument(
        "--quoting", choices=[mode.name.lower() for mode in Quoting], default="minimal"
    )
    load_cmd.add_argument(
        "--max-columns",
        type=int,
        help="quarantine the files with the rarest names beyond this many",
    )
    load_cmd.add_argument(
        "--max-field-chars",
        type=int,
        default=MAX_FIELD_CHARS,
        help="quarantine longer fields",
    )
    load_cmd.add_argument("--jdbc-url", help="also write the table to this database")
    load_cmd.add_argument("--overwrite", action="store_true")
    return parser
