"""Linear regression of quantity ordered on discount rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstar.functions.numbers import is_positive
from tillstar.registry import job
from tillstar.reports.joins import with_product
from tillstar.reports.measures import line_count
from tillstar.sources.inputs import read_stored


def fit_discount_response(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount rate per category, with its RMSE.

    All categories are fitted in one pass from mergeable moments. Categories with only one
    distinct discount rate get null coefficients.
    """
    lines = (
        facts.filter(is_positive("quantity"))
        .filter("discount_percent BETWEEN 0 AND 100")
        .selectExpr("item_id", "quantity AS y", "discount_percent AS x")
    )
    by_category = with_product(lines, products, "category", how="inner").groupBy(
        "category"
    )
    return by_category.agg(
        line_count(),
        expr(
            "if(min(x) < max(x), try_divide(covar_pop(x, y), var_pop(x)), NULL) AS slope"
        ),
        expr("avg(x) AS mean_x"),
        expr("avg(y) AS mean_y"),
        expr("var_pop(x) AS variance_x"),
        expr("var_pop(y) AS variance_y"),
    ).selectExpr(
        "category",
        "line_count",
        "mean_y - slope * mean_x AS intercept",
        "slope",
        "sqrt(abs(variance_y - slope * slope * variance_x)) AS rmse",
    )


@job
def discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how the quantity ordered responds to the discount rate in each category."""
    return fit_discount_response(*read_stored(spark, data_dir, "orders", "products"))
