from salesloom.cli import main
from salesloom.loads.workbook import export_sheets
from salesloom.sources.csv_files import write_csv
from salesloom.sources.run_log import RunLog
from salesloom.sources.warehouse import Warehouse
from tests.tables import HEADER, sale
from tests.test_history import SHEETS


def test_end_to_end_from_migration_to_report(spark, dataset, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "march.csv").write_text(f"{HEADER}\nN1,2026-03-09,KA,CN,1,30,0,0\n")

    assert main(["load-backlog", warehouse_dir, str(inbox)]) == 1
    assert main(["load-history", warehouse_dir, dataset(**SHEETS).folder]) == 0
    assert main(["check", warehouse_dir]) == 1
    assert main(["load-extract", warehouse_dir, str(inbox), "april.csv"]) == 1
    assert main(["load-backlog", warehouse_dir, str(inbox)]) == 0
    assert (
        main(["load-extract", warehouse_dir, str(inbox), "march.csv", "--strict"]) == 1
    )
    assert main(["check", warehouse_dir]) == 0
    assert main(["snapshot-forecast", warehouse_dir, "FC 1"]) == 1
    captured = capsys.readouterr()
    assert "OK\tmarch.csv\t1 of 1 lines loaded" in captured.out
    assert "FAIL\tmarch.csv\tperiod overlap" in captured.out
    assert "there is no warehouse" in captured.err
    assert "version FC 1 exists already" in captured.err

    output_dir = str(tmp_path / "report")
    assert (
        main(
            [
                "--output",
                output_dir,
                "report",
                warehouse_dir,
                "regions",
                "--year",
                "2026",
                "--region",
                "North",
            ]
        )
        == 0
    )
    assert dict(
        spark.read.parquet(output_dir).select("region", "net_sales_eur").collect()
    ) == {"North": 100, None: 100}


def test_loads_history_from_csv_or_stored_sales(spark, dataset, tmp_path):
    data = dataset(**SHEETS, stored_sales=[sale("S1", "2026-01-10", "KA", "CN", 1, 10)])
    exports_dir, versions_dir, csv_warehouse_dir, migrated_warehouse_dir = (
        str(tmp_path / name) for name in ("exports", "versions", "first", "second")
    )
    export_sheets(data, exports_dir, RunLog(spark, exports_dir))
    write_csv(data.versions, versions_dir)
    assert (
        main(["load-history", csv_warehouse_dir, exports_dir, "--csv", versions_dir])
        == 0
    )
    assert main(["migrate", migrated_warehouse_dir, "--tables", data.folder]) == 0
    assert [
        Warehouse.open(spark, root).sales.count()
        for root in (csv_warehouse_dir, migrated_warehouse_dir)
    ] == [4, 1]


def test_query_command_prints_results(dataset, capsys):
    assert main(["query", dataset().folder, "build_dim_brand"]) == 0
    assert "Alpha" in capsys.readouterr().out
    assert main(["--rows", "1", "query", dataset().folder, "build_dim_brand"]) == 0
    assert "only showing top 1 row" in capsys.readouterr().out
