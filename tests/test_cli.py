import pytest

from tests.support import (
    make_order_line,
    make_order_lines_df,
    make_staged_df,
    read_table_values,
    values,
    write_csv,
)
from tillhouse.cli import main
from tillhouse.plans.warehouse import BRONZE, SILVER, STAGING
from tillhouse.star.stable import read_stable_star


def test_builds_report_tables_from_source_csv(spark, warehouse, tmp_path, capsys):
    source_path = write_csv(
        tmp_path / "orders.csv",
        [make_order_line(1), make_order_line(2, product_name="Chair, pine")],
    )
    root_args = ["--root", warehouse.root]
    main(["build", warehouse.name, source_path, *root_args])
    main(["materialize", warehouse.name, "--line-grain", *root_args])
    main(["reports", warehouse.name, "--from-stored-star", *root_args])
    main(["log", warehouse.name, *root_args])

    report_df = spark.table(f"{warehouse.name}_gold.report_sales_by_category")
    assert values(report_df) == [("Furniture", 200, 40)]
    assert capsys.readouterr().out.count("succeeded") == 3


def test_layer_and_maintenance_commands_run_individually(spark, warehouse, tmp_path):
    def run_command(command, *args):
        main([command, warehouse.name, *map(str, args), "--root", warehouse.root])
        return [
            len(read_table_values(warehouse, layer))
            for layer in (STAGING, BRONZE, SILVER)
        ]

    source_path = write_csv(
        tmp_path / "a.csv", [make_order_line(1), make_order_line(2, sales="$5")]
    )
    assert run_command("staging", source_path) == [2, 0, 0]
    assert run_command("bronze") == [2, 1, 0]
    assert run_command("silver") == [2, 1, 1]
    assert run_command("replay", "--repair", "sales", "ltrim('$', sales)") == [2, 2, 1]
    make_staged_df(spark, [make_order_line(3)]).write.parquet(str(tmp_path / "batches"))
    assert (
        run_command("backfill", tmp_path / "batches")
        == run_command("compact")
        == run_command("stable")
        == [2, 3, 3]
    )
    assert len(warehouse.table(BRONZE).read().inputFiles()) == 1
    assert values(read_stable_star(warehouse).fact, "sales") == [(5,), (100,), (100,)]

    make_order_lines_df(spark, [make_order_line(3), make_order_line(4)]).write.parquet(
        str(tmp_path / "lines")
    )
    with pytest.raises(SystemExit, match="key_violations=1"):
        run_command("adopt", "silver", tmp_path / "lines")


def test_query_command_writes_full_result(spark, small_data, tmp_path):
    main(["query", "fact_orders", small_data, "--output", str(tmp_path / "orders")])
    orders_df = spark.read.parquet(str(tmp_path / "orders"))
    lines_df = spark.read.parquet(f"{small_data}/order_lines.parquet")
    assert values(orders_df, "order_number") == values(
        lines_df.select("order_id").distinct()
    )
