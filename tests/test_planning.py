from pathlib import Path

import pytest

from salesloom.errors import InputRejectedError, VersionExistsError
from salesloom.loads.month_end import MonthEndConfig, close_month, outlook
from salesloom.plans import analysis, exchange, forecasts, versions
from salesloom.sandbox import new_inbox, new_warehouse
from tests.compare import assert_same_rows
from tests.tables import HEADER, extracts, sale, build_populated_warehouse


@pytest.fixture
def data(dataset):
    """``FC 1`` forecasts 100 per month for Alpha, which has net sales of 90 in January and none in February."""
    return dataset(
        stored_sales=[
            sale("X1", "2026-01-10", "KA", "CN", 10, 100, 5, 5),
            sale("X2", "2026-02-07", "KB", "CS", 6, 60),
        ],
        budget_sheet=[("Budget 2026", 202601, "KA", "TN", 1, 300)],
        forecast_sheet=[
            ("FC 1", month, "KA", "TN", 1, 100) for month in range(202601, 202605)
        ],
        **extracts(march=[HEADER, "X3,2026-03-01,KA,CN,1,40,0,0"]),
    )


@pytest.fixture
def warehouse(data):
    return build_populated_warehouse(data)


def figures(warehouse) -> dict[str, list]:
    net_sales_by_version = {}
    for row in sorted(warehouse.fact_plan.read().collect()):
        net_sales_by_version.setdefault(row.version_name, []).append(row.net_sales_eur)
    return net_sales_by_version


def outage(*_args):
    raise OSError("storage is down")


def test_snapshot_freezes_closed_months_and_becomes_latest_forecast(warehouse):
    forecasts.snapshot_forecast(warehouse, "FC 2")
    assert figures(warehouse) == {
        "Budget 2026": [300],
        "FC 1": [100] * 4,
        "FC 2": [90, 0, 100, 100],
    }
    assert versions.latest_forecast(warehouse.versions) == "FC 2"
    assert ("FC 2", "Forecast", 2026, 202602) in warehouse.versions.collect()

    for existing_name in ("FC 2", "fc 2", "BUDGET 2026"):
        with pytest.raises(InputRejectedError):
            forecasts.snapshot_forecast(warehouse, existing_name)
    assert [run.status for run in sorted(warehouse.log.read().collect())] == [
        "OK",
        "FAIL",
        "FAIL",
        "FAIL",
    ]
    assert len(figures(warehouse)) == 3


def test_snapshot_rejects_unknown_source_version(warehouse):
    with pytest.raises(InputRejectedError, match="no forecast"):
        forecasts.snapshot_forecast(warehouse, "FC 2", "FC one")
    assert versions.latest_forecast(warehouse.versions) == "FC 1"


def test_snapshot_keeps_forecast_values_when_no_month_is_closed(warehouse):
    warehouse.dim_calendar.replace(warehouse.calendar.drop("is_closed"))
    forecasts.snapshot_forecast(warehouse, "FC 2")
    assert figures(warehouse)["FC 2"] == [100] * 4
    assert ("FC 2", "Forecast", 2026, None) in warehouse.versions.collect()


def test_snapshot_can_be_retried_after_failed_registration(warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.dim_version, "upsert", outage)
        forecasts.snapshot_forecast(warehouse, "FC 2")
    forecasts.snapshot_forecast(warehouse, "FC 2", "FC 1", cutoff=202601)
    assert figures(warehouse)["FC 2"] == [90, 100, 100, 100]


def test_roll_forecasts_resumes_from_last_complete_version(warehouse, monkeypatch):
    assert forecasts.roll_forecasts(warehouse, "FC 1", 202601, 202601) == ["FC 202601"]
    original_files = sorted(
        Path(warehouse.fact_plan.path, "version_name=snapshot FC 202601").iterdir()
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.dim_version, "upsert", outage)
        forecasts.roll_forecasts(warehouse, "FC 1", 202601, 202612)

    for _ in range(2):
        rolled_versions = forecasts.roll_forecasts(warehouse, "FC 1", 202601, 202612)
    assert sorted(
        forecasts.summarise_outlook_changes(
            warehouse, "FC 1", rolled_versions
        ).collect()
    ) == [
        ("FC 202601", "KA", 202601, 90, 300, 390, -10),
        ("FC 202602", "KA", 202602, 90, 200, 290, -100),
    ]
    assert [
        run.message
        for run in sorted(warehouse.log.successes("roll_forecasts").collect())
    ] == [
        "FC 202601 made from FC 1",
        "FC 202602 made from FC 202601",
    ]
    assert (
        sorted(
            Path(warehouse.fact_plan.path, "version_name=snapshot FC 202601").iterdir()
        )
        == original_files
    )


def test_reloading_version_replaces_only_its_own_rows(dataset, warehouse):
    incoming = dataset(
        budget_sheet=[
            ("Budget 2026", 202601, "KA", "TN", 1, 1),
            ("Budget 2026", 202601, "KA", "TN", 1, 2),
        ],
        forecast_sheet=[
            ("FC 1", 202607, "KB", "TS", 1, 7),
            ("Draft", 202607, "KB", "TS", 1, 7),
        ],
    )
    for _ in range(2):
        report = versions.load_versions(
            versions.union_plans(incoming), incoming.versions, incoming, warehouse
        )
        assert dict(report.select("version_name", "status").collect()) == {
            "Budget 2026": "repeated keys",
            "FC 1": "loaded",
            "Draft": "unregistered",
        }
        assert figures(warehouse) == {"Budget 2026": [300], "FC 1": [7]}


def test_volume_and_price_effects_sum_to_variance(dataset):
    data = dataset(
        stored_sales=[
            sale("X1", "2026-01-10", "KA", "CN", 12, 108),
            sale("X2", "2026-02-10", "KB", "CN", 1, 7),
            sale("X3", "2026-03-10", "KA", "CN", 1, 9),
        ],
        budget_sheet=[
            ("Budget 2026", month, "KA", "TN", 5, 50)
            for month in (202601, 202602, 202603)
        ],
    )
    assert sorted(analysis.price_volume_variance(data).collect()) == [
        (2026, "Alpha", 108, 100, 20, -12, 0),
        (2026, "Beta", 7, 0, 0, 0, 7),
    ]


def test_close_month_can_be_rerun(data, warehouse):
    inbox = new_inbox(data)
    config = MonthEndConfig(202603, "march.csv", "FC 1", "FC 2")
    for _ in range(2):
        assert sorted(close_month(config, inbox, warehouse).collect()) == [
            ("Alpha", "North", 40, 130, 300, 400, 230, -70),
            ("Beta", "South", None, 60, None, None, None, None),
        ]
    stages = ["load_extract", "check_warehouse", "snapshot_forecast", "outlook"]
    runs = sorted(warehouse.log.read().collect())
    assert [(run.job, run.status) for run in runs] == list(
        zip(stages * 2, ["OK"] * 6 + ["FAIL", "OK"])
    )


def test_manual_draft_is_preserved_and_excluded_from_new_forecast(
    dataset, data, warehouse
):
    warehouse.fact_plan.append(
        versions.union_plans(
            dataset(forecast_sheet=[("FC 2", 202601, "KA", "TN", 1, 1)])
        )
    )
    inbox = new_inbox(data)
    config = MonthEndConfig(202603, "march.csv", "FC 1", "FC 2")
    with pytest.raises(VersionExistsError):
        close_month(config, inbox, warehouse)
    assert {row.new_forecast_eur for row in outlook(config, warehouse).collect()} == {
        None
    }
    assert (
        min(
            close_month(config, inbox, warehouse, strict=False).collect()
        ).new_forecast_eur
        == 230
    )
    assert sorted(figures(warehouse)["FC 2"]) == [0, 1, 40, 90, 100]


def test_roll_forecasts_does_not_overwrite_or_reuse_manual_version_with_same_name(
    dataset, warehouse
):
    manual_data = dataset(
        forecast_sheet=[
            (f"FC {month}", 202601, "KA", "TN", 1, 1) for month in (202601, 202602)
        ],
        plan_versions=[("FC 202601", "Forecast", 2026, 202512)],
    )
    warehouse.fact_plan.append(versions.union_plans(manual_data))
    warehouse.dim_version.append(manual_data.versions)
    with pytest.raises(VersionExistsError):
        forecasts.roll_forecasts(warehouse, "FC 1", 202601, 202612)
    rolled_versions = forecasts.roll_forecasts(
        warehouse, "FC 1", 202601, 202612, supersede=True
    )
    outlook_changes = sorted(
        forecasts.summarise_outlook_changes(
            warehouse, "FC 1", rolled_versions
        ).collect()
    )
    assert [row.total_net_eur for row in outlook_changes] == [390, 290]
    assert all(1 in figures(warehouse)[name] for name in rolled_versions)


def test_snapshot_succeeds_and_preserves_budget_row_with_same_name(dataset, warehouse):
    warehouse.fact_plan.append(
        versions.union_plans(dataset(budget_sheet=[("FC 2", 202612, "KA", "TN", 1, 1)]))
    )
    forecasts.snapshot_forecast(warehouse, "FC 2")
    assert figures(warehouse)["FC 2"] == [90, 0, 100, 100, 1]


def test_load_versions_preserves_empty_version_name(spark, dataset):
    incoming = dataset(
        budget_sheet=[("", 202601, "KA", "TN", 1, 5)],
        plan_versions=[("", "Budget", 2026, None)],
    )
    report = versions.load_versions(
        versions.union_plans(incoming),
        incoming.versions,
        incoming,
        new_warehouse(spark),
    )
    assert report.collect() == [("", "loaded", 1, 0, 0, 1, 5)]


def test_close_month_fails_when_extract_is_missing(data, warehouse):
    with pytest.raises(InputRejectedError, match="not in the inbox"):
        close_month(
            MonthEndConfig(202604, "april.csv", "FC 1", "FC 2"),
            new_inbox(data),
            warehouse,
        )
    assert "FC 2" not in figures(warehouse)


def test_import_skips_actuals_and_case_variant_of_budget_name(spark, dataset):
    version_types = {
        "Actual": "Actual",
        "BUDGET 2026": "Budget",
        "FC 1": "Forecast",
        '5% off, "A/B"': "Scenario",
    }
    data = dataset(
        returned_versions=[
            (name, version_type, 2026, None)
            for name, version_type in version_types.items()
        ],
        returned_plan_rows=[(name, 202605, "KA", "TN", 1, 1) for name in version_types],
    )
    report = exchange.load_returned_versions(
        data.returned_versions, data.returned_plan_rows, data, new_warehouse(spark)
    )
    assert dict(report.select("version_name", "rows_stored").collect()) == dict(
        zip(version_types, [0, 0, 1, 1])
    )


def test_exchange_exports_actuals_and_imports_valid_versions(spark, data, tmp_path):
    exported = exchange.export_to_planning(spark, data, str(tmp_path / "out"))
    assert sorted(exported["actuals"].collect()) == [
        (202601, "KA", "TN", 10, 90),
        (202602, "KB", "TS", 6, 60),
    ]

    version_lines = [
        "Budget 2027,Budget,2027,",
        "Upside,Scenario,2026,",
        "Twice,Scenario,2026,",
        "Twice,Forecast,2026,",
    ]
    (tmp_path / "versions").write_text(
        "\n".join(["version_name,version_type,plan_year,cutoff_month", *version_lines])
    )
    plan_lines = [
        f"{name},202605,KA,TN,1,12.50"
        for name in ("Budget 2027", "Upside", "Twice", "Unlisted")
    ]
    header = "version_name,month_key,sku_code,territory_code,units,net_sales_eur"
    (tmp_path / "plans").write_text("\n".join([header, *plan_lines]))

    warehouse = new_warehouse(spark)
    imported = exchange.import_from_planning(str(tmp_path), data, warehouse)
    assert_same_rows(
        exchange.exchange_report(exported, imported)
        .select("item", "item_type", "status", "rows_stored")
        .collect(),
        [
            ("actuals", "Actual", "exported", 2),
            ("calendar", "Hierarchy", "exported", 12),
            ("products", "Hierarchy", "exported", 2),
            ("territories", "Hierarchy", "exported", 2),
            ("Budget 2027", "Budget", "loaded", 1),
            ("Upside", "Scenario", "loaded", 1),
            ("Twice", None, "unregistered", 0),
            ("Unlisted", None, "unregistered", 0),
        ],
    )
    assert sorted(row.version_name for row in warehouse.versions.collect()) == [
        "Budget 2027",
        "Upside",
    ]
    assert [row.version_name for row in warehouse.budgets.collect()] == ["Budget 2027"]
