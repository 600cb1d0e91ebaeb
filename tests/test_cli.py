import csv
from datetime import datetime

import pytest

from starmart.catalog import discover_jobs
from starmart.cli import main
from starmart.sources.export import Sources
from starmart.sources.schemas import RAW_TABLES
from starmart.warehouse.storage import Warehouse
from tests.exports import order, write_sample_export


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


def test_run_rejects_unsupported_date_filter():
    with pytest.raises(SystemExit, match="clean_products takes no months or years"):
        main(["run", "clean_products", "anywhere", "--years", "2023"])


def test_csv_to_report_end_to_end(spark, tmp_path, capsys):
    orders = [
        order("a", "2022-03-01"),
        order("b", "2023-01-01"),
        order("c", "2023-02-01"),
        order("d", "2023-03-01"),
    ]
    sources = Sources(spark, write_sample_export(tmp_path / "export", orders[:2]))
    for name, table in RAW_TABLES.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([table.columns, *sources[name].collect()])
    source_dir, warehouse_dir, report_dir = (
        str(tmp_path / name) for name in ("sources", "warehouse", "report")
    )

    main(
        [
            "ingest",
            "--crlf",
            source_dir,
            *(f"{name}={tmp_path / name}.csv" for name in RAW_TABLES),
        ]
    )
    main(["run", "build_warehouse", source_dir, "--target", warehouse_dir])
    main(
        [
            "refresh",
            write_sample_export(tmp_path / "february", orders[:3]),
            warehouse_dir,
        ]
    )
    main(["increment", write_sample_export(tmp_path / "march", orders), warehouse_dir])
    main(
        [
            "run",
            "revenue_by_month",
            warehouse_dir,
            "--years",
            "2023",
            "--output",
            report_dir,
        ]
    )
    assert sorted(spark.read.parquet(report_dir).collect()) == [
        ("01", 10),
        ("02", 10),
        ("03", 10),
    ]

    main(
        [
            "sql",
            warehouse_dir,
            "SELECT max(holiday_name) FROM fact_orders JOIN dim_date ON purchase_date_fk = date_sk",
        ]
    )
    assert "New Year's Day" in capsys.readouterr().out

    main(
        [
            "browse",
            "orders",
            warehouse_dir,
            "--axes",
            "weekday",
            "--role",
            "approved",
            "--years",
            "2022",
        ]
    )
    assert "|0|Tuesday|1|1|10.00|1.00|" in capsys.readouterr().out.replace(" ", "")
    main(
        [
            "run",
            "build_orders_cube",
            warehouse_dir,
            "--axes",
            "category",
            "--months",
            "3",
        ]
    )
    assert "|0|books|2|2|20.00|2.00|" in capsys.readouterr().out.replace(" ", "")


def test_later_csv_batches_update_customer_history_and_orders(spark, tmp_path):
    def ingest(**records):
        """Write each table's synthetic record to a CSV file and ingest the files."""
        for name, text in records.items():
            (tmp_path / f"{name}.csv").write_text(text + "\n")
        main(
            [
                "ingest",
                source_dir,
                *(f"{name}={tmp_path / name}.csv" for name in records),
            ]
        )

    source_dir = str(tmp_path / "sources")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    sources = Sources(
        spark, write_sample_export(tmp_path / "export", [order("a", "2022-03-01")])
    )
    ingest(
        **{
            name: ",".join(str(value or "") for value in sources[name].first() or ())
            for name in RAW_TABLES
        }
    )
    main(["refresh", source_dir, warehouse.path])
    ingest(
        raw_customers="c,u,1,brava,AA",
        customer_updates="1,n,u,1,cedro,AA,2023-01-01 00:00:00",
        order_updates="1,a,c,canceled,2022-03-01 00:00:00,,,,,2023-01-01 00:00:00",
    )
    main(["refresh", source_dir, warehouse.path, "--extracted-at", "2023-06-01"])
    assert sorted(
        warehouse.customer_history()
        .select("customer_id", "customer_city", "end_date")
        .collect()
    ) == [
        ("c", "alba", datetime(2023, 6, 1)),
        ("c", "brava", None),
        ("n", "cedro", None),
    ]
    assert warehouse.fact_orders.read().select(
        "order_status", "customer_fk"
    ).collect() == [("canceled", 1)]
