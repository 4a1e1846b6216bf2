import pytest
from pyspark.sql import functions as F

from tests.support import (
    get_executed_plan,
    make_df,
    make_order_line,
    make_order_lines_df,
    values,
    make_line_version,
)
from tillhouse.datasets import ORDER_LINES
from tillhouse.operators.rules import ConstraintViolation
from tillhouse.plans.cleansing import enrich_sales
from tillhouse.plans.silver import import_silver
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import LINE_VERSION
from tillhouse.session import overridden
from tillhouse.sources.folders import Folder
from tillhouse.star import changing, stable
from tillhouse.star.build import build_star, dim_date
from tillhouse.star.model import CUSTOMER, PRODUCT
from tillhouse.star.stored import store_star, read_stored_star
from tillhouse.star.views import publish_gold, read_view


def silver(spark, *rows):
    return enrich_sales(make_order_lines_df(spark, rows))


def test_conflicting_descriptions_fan_out_fact_rows_unless_line_grain_is_set(spark):
    lines_df = silver(
        spark,
        make_order_line(1, postal_code=None),
        make_order_line(2, postal_code=-1, product_name="Chair, pine"),
        make_order_line(3, postal_code=None, product_id="P2"),
    )
    key_cols = ("sales_key", "product_key", "location_key")
    line_grain_keys = [(1, 1, 1), (2, 2, 2), (3, 3, 1)]
    assert values(build_star(lines_df).fact, *key_cols) == sorted(
        [*line_grain_keys, (1, 2, 1), (2, 1, 2)]
    )
    assert (
        values(build_star(lines_df, line_grain=True).fact, *key_cols) == line_grain_keys
    )


def test_dim_date_includes_ship_dates_when_requested(spark):
    lines_df = silver(spark, make_order_line(1, ship_date="2023-01-10"))
    assert values(dim_date(lines_df), "date_key") == [(20230107,)]
    all_dates_df = dim_date(lines_df, ["order_date", "ship_date"])
    assert values(all_dates_df, "date_key") == [(20230107,), (20230110,)]


def test_gold_views_match_built_star_schema(spark, warehouse, small_data):
    lines_df = enrich_sales(ORDER_LINES.read(spark, small_data))
    publish_gold(warehouse)
    assert read_view(warehouse, "dim_customer").isEmpty()
    import_silver(warehouse, lines_df)

    star = build_star(lines_df)
    dim_tables = {
        f"dim_{dimension.name}": dim_df for dimension, dim_df in star.members.items()
    }
    for view, expected_df in {
        **dim_tables,
        "dim_date": star.dates,
        "fact_sales": star.fact,
    }.items():
        assert read_view(warehouse, view).dtypes == expected_df.dtypes
        assert values(read_view(warehouse, view)) == values(expected_df)

    customers_df = read_view(warehouse, "dim_customer")
    customers_df.collect()
    plan = customers_df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange [member" in plan and "ReusedExchange [customer_id" in plan
    assert "borders#" not in plan


def test_gold_views_assign_surrogate_keys_at_scale_and_use_skew_join(
    spark, warehouse, as_if_large
):
    lines_df = (
        silver(spark, make_order_line(0))
        .withColumn("row_id", F.explode(F.sequence(F.lit(1), F.lit(40_000))))
        .withColumn(
            "customer_id", F.expr("format_string('C%05d', greatest(row_id - 20000, 1))")
        )
    )
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": "2000"}):
        import_silver(warehouse, lines_df)
    publish_gold(warehouse)
    keys = values(read_view(warehouse, "dim_customer"), "customer_key", "customer_id")
    assert keys == [(key, f"C{key:05}") for key in range(1, 20_001)]

    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with overridden(spark, skew_join_conf):
        plan = get_executed_plan(read_view(warehouse, "fact_sales"))
    assert "SortMergeJoin(skew=true) [customer_id" in plan


def test_store_star_replaces_no_tables_if_one_write_fails(spark, warehouse):
    store_star(warehouse, build_star(silver(spark, make_order_line(1))))
    new_lines_df = silver(spark, make_order_line(2, customer_id="C0"))
    with pytest.raises(Exception, match="broken"):
        store_star(
            warehouse,
            build_star(new_lines_df.withColumn("quantity", F.raise_error("broken"))),
        )
    stored_df = read_stored_star(warehouse).join("customer_id")
    assert values(stored_df, "sales_key", "customer_id") == [(1, "C1")]


def test_store_star_is_atomic_when_interrupted_at_any_commit_marker(
    spark, warehouse, monkeypatch
):
    store_star(warehouse, build_star(silver(spark, make_order_line(1))))
    new_star = build_star(
        silver(spark, make_order_line(1), make_order_line(2, customer_id="C0"))
    )
    original_write = Folder.write
    for marker_count, expected in [
        (1, [(1, "C1")]),
        (5, [(1, "C1")]),
        (6, [(1, "C1"), (2, "C0")]),
    ]:
        remaining_writes = iter(range(marker_count - 1))
        with monkeypatch.context() as patched, pytest.raises(StopIteration):
            patched.setattr(
                Folder,
                "write",
                lambda *args: original_write(*args) or next(remaining_writes),
            )
            store_star(warehouse, new_star)
        star = read_stored_star(Warehouse(spark, warehouse.name, warehouse.root))
        assert values(star.join("customer_id"), "sales_key", "customer_id") == expected
        assert spark.table(f"{warehouse.name}_gold.stored_fact_sales").count() == len(
            expected
        )


def test_surrogate_keys_are_stable_when_new_members_sort_first(spark, warehouse):
    stable.load_stable_star(warehouse, silver(spark, make_order_line(1)))
    for _ in range(2):
        stable.load_stable_star(
            warehouse,
            silver(spark, make_order_line(1), make_order_line(2, customer_id="C0")),
        )
        customers_df = stable.read_stable_star(warehouse).members[CUSTOMER]
        assert values(customers_df, "customer_key", "customer_id") == [
            (1, "C1"),
            (2, "C0"),
        ]

    fact_df = stable.read_stable_star(warehouse).fact
    assert values(fact_df, "sales_key", "customer_key") == [(1, 1), (2, 2)]
    with pytest.raises(ConstraintViolation, match=r"customer_key \(1 rows\)"):
        stable.enforce_foreign_keys(
            fact_df, {CUSTOMER: customers_df.filter("customer_key = 1")}
        )


def test_refresh_is_idempotent_and_preserves_members_and_unaffected_partitions(
    spark, warehouse
):
    lines_df = silver(
        spark,
        make_order_line(1),
        make_order_line(2),
        make_order_line(3, order_date="2020-05-05"),
    )
    stable.load_stable_star(warehouse, lines_df)
    files_before = set(stable.read_stable_star(warehouse).fact.inputFiles())
    new_line = make_line_version(3, 4, order_date="2024-02-29")
    changes = [
        make_line_version(1, 1, customer_id="C0"),
        make_line_version(2, 2, sales=0),
        new_line,
    ]
    versions_df = make_df(spark, LINE_VERSION, changes)
    for expected_actions in ([(1, "updated"), (2, "deleted"), (4, "inserted")], []):
        assert (
            values(stable.refresh_stable_star(warehouse, versions_df))
            == expected_actions
        )

    star = stable.read_stable_star(warehouse)
    assert values(star.fact, "sales_key", "customer_key") == [(1, 2), (3, 1), (4, 1)]
    assert values(star.dates, "date_key") == [(20200505,), (20230107,), (20240229,)]
    (unchanged_file,) = files_before & set(star.fact.inputFiles())
    assert "month_key=202005" in unchanged_file


def test_scd1_upsert_overwrites_attributes_and_is_idempotent(spark, warehouse):
    changing.upsert_dimension(warehouse, silver(spark, make_order_line(1)), PRODUCT)
    renamed_line = make_order_line(1, order_date="2024-01-01", product_name="New")
    lines_df = silver(
        spark, renamed_line, make_order_line(2), make_order_line(3, product_id="P0")
    )
    assert values(changing.upsert_dimension(warehouse, lines_df, PRODUCT)) == [
        (1, "updated"),
        (2, "inserted"),
    ]
    assert values(changing.upsert_dimension(warehouse, lines_df, PRODUCT)) == []
    products_df = warehouse.table(changing.scd1_table_spec(PRODUCT)).read()
    assert values(products_df, "product_key", "product_name") == [
        (1, "New"),
        (2, "Chair, oak"),
    ]
