"""Multi-level sales aggregations by location, segment and category."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analysis.measures import (
    line_items,
    loss_lines,
    order_year,
    total_profit,
    total_sales,
)
from tillhouse.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    money_sum,
    percent,
    percent_change,
)
from tillhouse.functions.calendar import month_index, month_start
from tillhouse.operators.series import fill_gaps

CUBE_DIMENSIONS = ("year", "region", "segment", "category")


def sales_cube(lines_df: DataFrame) -> DataFrame:
    """Build a cube of totals and exact distinct counts over year, region, segment and category.

    ``grouping_level`` is a bitmask of the rolled-up dimensions, from 8 for year to 1 for category.
    """
    lines_df = lines_df.withColumn(
        "finest", F.struct(order_year(), *CUBE_DIMENSIONS[1:])
    )
    base_cells_df = lines_df.groupBy("finest").agg(
        line_items(), total_sales(), total_profit()
    )
    partial_aggregates = (
        base_cells_df.select(
            "*", F.explode(_expand_to_cube_cells("array(finest)")).alias("cell")
        ),
        _count_distinct_per_cell(lines_df, "order_id", "total_orders"),
        _count_distinct_per_cell(lines_df, "customer_id", "customer_count"),
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            partial_aggregates,
        )
        .groupBy(*(f"cell.{name}" for name in ("grouping_level", *CUBE_DIMENSIONS)))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_items", "total_orders", "customer_count")
            ),
            *(money_sum(name).alias(name) for name in ("total_sales", "total_profit")),
        )
    )


def location_performance(lines_df: DataFrame) -> DataFrame:
    """Compute country, state and city totals, with sales share and profit rank within the parent.

    The windows run on one row per location, so they scale with location count, not sales volume.
    """
    location_cols = ("country", "state", "city")
    city_totals_df = lines_df.groupBy(*location_cols).agg(
        line_items(), loss_lines(), total_sales(), total_profit()
    )
    rollup_df = city_totals_df.groupingSets(
        [location_cols[:1], location_cols[:2], location_cols], *location_cols
    ).agg(
        F.lit(list(reversed(location_cols)))[F.bit_count(F.grouping_id())].alias(
            "place_level"
        ),
        *(F.sum(name).alias(name) for name in ("line_items", "loss_lines")),
        *(money_sum(name).alias(name) for name in ("total_sales", "total_profit")),
    )
    parent_window = Window.partitionBy(
        "place_level",
        F.expr("IF(place_level = 'country', NULL, country)"),
        F.expr("IF(place_level = 'city', state, NULL)"),
    )
    return rollup_df.select(
        "place_level",
        *(name for name in rollup_df.columns if name != "place_level"),
        percent("total_sales", F.sum("total_sales").over(parent_window)).alias(
            "pct_of_parent_sales"
        ),
        F.rank()
        .over(parent_window.orderBy(F.desc("total_profit")))
        .cast("bigint")
        .alias("profit_rank"),
    )


def top_products_per_state(lines_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the products with the highest profit and the largest losses per year and state.

    Spark keeps only the top ``limit`` rows of each ranking in every task before the window shuffle.
    """
    market_cols = ("year", "country", "state")
    product_totals_df = lines_df.groupBy(
        order_year(), "country", "state", "product_id"
    ).agg(total_sales(), total_profit())
    candidates_df = product_totals_df.selectExpr(
        "*",
        "stack(2, 'profit', total_profit, 'loss', -total_profit) AS (ranking, score)",
    ).filter("ranking = 'profit' OR total_profit < 0")
    rank_window = Window.partitionBy(*market_cols, "ranking").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates_df.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= limit)
        .select(
            *market_cols,
            "ranking",
            "rank_no",
            "product_id",
            "total_sales",
            "total_profit",
        )
    )


def monthly_growth(lines_df: DataFrame) -> DataFrame:
    """Compute gap-filled monthly sales, growth and running totals per region and sub-category."""
    series_keys = ("region", "sub_category")
    monthly_sales_df = lines_df.groupBy(
        *series_keys, month_index("order_date").alias("month")
    ).agg(total_sales())
    monthly_window = Window.partitionBy(*series_keys).orderBy("month")
    ytd_window = Window.partitionBy(*series_keys, F.floor(F.col("month") / 12)).orderBy(
        "month"
    )
    sales_sum = F.sum("total_sales")
    return (
        fill_gaps(monthly_sales_df, series_keys, "month")
        .withColumns(
            {
                "month_ago": F.lag("total_sales", 1).over(monthly_window),
                "year_ago": F.lag("total_sales", 12).over(monthly_window),
            }
        )
        .select(
            *series_keys,
            month_start(F.col("month")).alias("month_start"),
            "total_sales",
            percent_change("total_sales", "month_ago", precision=18).alias(
                "mom_growth_pct"
            ),
            percent_change("total_sales", "year_ago", precision=18).alias(
                "yoy_growth_pct"
            ),
            sales_sum.over(ytd_window).cast(MONEY_TOTAL_TYPE).alias("ytd_sales"),
            sales_sum.over(monthly_window.rowsBetween(-11, 0))
            .cast(MONEY_TOTAL_TYPE)
            .alias("trailing_12m_sales"),
        )
    )


def _count_distinct_per_cell(
    lines_df: DataFrame, distinct_col: str, output_col: str
) -> DataFrame:
    """Return partial distinct counts of ``distinct_col`` that can be summed per ``cell``.

    A plain cube would expand every line into 16 rows before the shuffle. Instead, each value is
    aggregated to the set of base (finest-grain) cells it occurs in, which is bounded by the cube
    size. Values with the same set are counted together before expanding to all grouping levels.
    """
    cell_set_counts_df = (
        lines_df.groupBy(distinct_col)
        .agg(F.sort_array(F.collect_set("finest")).alias("footprint"))
        .groupBy("footprint")
        .agg(F.count("*").alias(output_col))
    )
    return cell_set_counts_df.select(
        F.explode(_expand_to_cube_cells("footprint")).alias("cell"), output_col
    )


def _expand_to_cube_cells(base_cells_expr: str) -> Column:
    """Expand an array of base cells to the distinct cells containing them at every grouping level."""

    def roll_up_to_level(level: int) -> Column:
        rollup_bits = format(level, f"0{len(CUBE_DIMENSIONS)}b")
        fields_sql = ", ".join(
            f"IF({bit} = 1, NULL, cell.{dim}) AS {dim}"
            for dim, bit in zip(CUBE_DIMENSIONS, rollup_bits)
        )
        rollup_sql = f"transform({base_cells_expr}, cell -> struct({level} AS grouping_level, {fields_sql}))"
        return F.array_distinct(F.expr(rollup_sql))

    return F.concat(*map(roll_up_to_level, range(2 ** len(CUBE_DIMENSIONS))))
