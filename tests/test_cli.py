from __future__ import annotations

from tablegate.cli import main
from tablegate.sources.jdbc import Database
from tests import samples
from tests.helpers import data_files, collect_sorted


def test_check_import_explode_and_remove(spark, data_dir, store, tmp_path, capsys):
    def run_cli(*args: str) -> int:
        return main(
            [*args, "--store", store.path, "--catalog", str(data_dir / "sf0.001")],
            spark,
        )

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1~bog.xlsx").write_bytes(
        samples.build_workbook({"sites": [["system_id", "site_name"], [1, "Bog"]]})
    )
    (tmp_path / "in" / "2~twins.xlsx").write_bytes(
        samples.build_workbook(samples.INVALID_SHEETS)
    )
    assert (
        run_cli(
            "import-workbooks",
            str(tmp_path / "in"),
            "--no-register",
            "--xml-folder",
            str(tmp_path / "xml"),
        )
        == 1
    )
    assert store.headers.read().isEmpty()

    assert (
        run_cli(
            "import-documents", str(tmp_path / "xml"), "--no-explode", "--name", "bog"
        )
        == 0
    )
    capsys.readouterr()
    assert run_cli("explode", "1", "--dry-run") == 0
    assert capsys.readouterr().out == "sites\n"
    assert run_cli("resume") == 0
    assert collect_sorted(store.headers.read(), "submission_id", "status_text") == [
        (1, "Pending")
    ]

    assert run_cli("remove", "bog", "nothing", "--clear-header") == 1
    assert "nothing" in capsys.readouterr().out
    assert store.headers.read().isEmpty() and store.entity_ids().isEmpty()

    assert (
        main(["compare", str(tmp_path / "differences"), "--store", store.path], spark)
        == 0
    )
    assert main(["compact", "--store", store.path], spark) == 0
    assert not data_files(store.entity_tables.path)


def test_load_csv(spark, tmp_path):
    (tmp_path / "depths.csv").write_text("core;depth\nA;1.5\n")
    jdbc_url = "jdbc:derby:memory:depths;create=true"
    options = ["--warehouse", str(tmp_path), "--delimiter", ";", "--jdbc-url", jdbc_url]
    assert (
        main(["load-csv", str(tmp_path / "depths.csv"), "depths", *options], spark) == 0
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "tables" / "depths"))) == [
        ("A", 1.5)
    ]
    assert collect_sorted(Database(jdbc_url).read(spark, "SELECT * FROM depths")) == [
        ("A", 1.5)
    ]
