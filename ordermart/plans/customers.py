"""What each customer has bought so far, how valuable they are, and how likely they are to leave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.functions.sqltext import LINE_REVENUE
from ordermart.operators.filters import completed_orders
from ordermart.operators.ids import assign_ids
from ordermart.operators.joins import order_line_totals
from ordermart.sources.storage import cut_lineage
from ordermart.sources.tables import RetailTables


def orders_with_revenue(t: RetailTables, orders: DataFrame) -> DataFrame:
    """``orders`` with order_revenue: the exact revenue of their lines, 0 without any."""
    totals = order_line_totals(t.order_items).select("order_id", "revenue_sum")
    return orders.join(totals, "order_id", "left").select(*orders.columns, E.money("revenue_sum").alias("order_revenue"))


# ------------------------------------------------------------ order history


def customer_order_history(t: RetailTables) -> DataFrame:
    """Every order with its place in its customer's sequence and the revenue up to it.

    Returns order_id, customer_id, order_date, status, order_no, days_since_previous
    (null for the first order), order_revenue and revenue_to_date (completed orders
    only). Each customer's days are summed up first, and their totals carried on
    from day to day. So an account with very many orders is sorted day by day in
    many tasks, and only one row for each of its days comes together.
    """
    orders = t.orders.select("order_id", "customer_id", "order_date", "status")
    counted = F.when(F.col("status") == "completed", F.col("order_revenue")).otherwise(0).cast(E.MONEY)
    orders = cut_lineage(orders_with_revenue(t, orders).withColumn("counted", counted))
    days = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("orders"), F.sum("counted").alias("counted"))
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        "customer_id",
        "order_date",
        F.coalesce(F.sum("orders").over(earlier), F.lit(0)).alias("orders_before"),
        E.money(F.sum("counted").over(earlier)).alias("revenue_before"),
        F.lag("order_date").over(by_day).alias("day_before"),
    )
    in_day = Window.partitionBy("customer_id", "order_date").orderBy("order_id")
    placed = orders.select(
        "*",
        F.row_number().over(in_day).alias("place"),
        F.sum("counted").over(in_day.rowsBetween(Window.unboundedPreceding, 0)).alias("revenue_in_day"),
    )
    return placed.join(before, ["customer_id", "order_date"]).select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        (F.col("orders_before") + F.col("place")).cast("long").alias("order_no"),
        F.when(F.col("place") > 1, 0).otherwise(F.datediff("order_date", "day_before")).alias("days_since_previous"),
        "order_revenue",
        (F.col("revenue_before") + F.col("revenue_in_day")).cast(E.MONEY).alias("revenue_to_date"),
    )


CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH r AS (SELECT order_id, sum({LINE_REVENUE}) AS v FROM order_items GROUP BY order_id),
o AS (SELECT o.*, CAST(coalesce(r.v, 0) AS DECIMAL(38,6)) AS v FROM store_orders o LEFT JOIN r USING (order_id))
SELECT order_id, customer_id, order_date, status, row_number() OVER w AS order_no,
       CAST(order_date - lag(order_date) OVER w AS INTEGER) AS days_since_previous, v AS order_revenue,
       CAST(sum(CASE WHEN status = 'completed' THEN v ELSE 0 END) OVER w AS DECIMAL(38,6)) AS revenue_to_date
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

HISTORY_FOLDERS = 64


def _history_folder(customer_id: str | Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(folders))


def write_customer_history(history: DataFrame, path: str, folders: int = HISTORY_FOLDERS) -> None:
    """Writes the history so that one customer's orders lie together.

    Customers are dealt out over ``folders`` folders, and the files within one
    follow each other by customer and date. A customer with very many orders is
    spread over several files of one folder.
    """
    (
        history.withColumn("folder", _history_folder("customer_id", folders))
        .repartitionByRange("folder", "customer_id", "order_date", "order_id")
        .sortWithinPartitions("folder", "customer_id", "order_date", "order_id")
        .write.mode("overwrite")
        .partitionBy("folder")
        .parquet(path)
    )


def read_customer_history(
    spark: SparkSession, path: str, customer_id: int | None = None, folders: int = HISTORY_FOLDERS
) -> DataFrame:
    """The written history; that of one customer opens its folder only, and skips other customers' row groups."""
    rows = spark.read.parquet(path)
    if customer_id is not None:
        number = spark.range(1).select(_history_folder(F.lit(customer_id).cast("long"), folders)).first()[0]
        rows = rows.where((F.col("folder") == number) & (F.col("customer_id") == customer_id))
    return rows.drop("folder")


# ------------------------------------------------------------ value scores

MEASURES = ("recency", "frequency", "monetary")


def buyer_measures(t: RetailTables) -> DataFrame:
    """Per buyer: recency_days before the latest purchase of all, frequency and monetary of completed orders."""
    bought = orders_with_revenue(t, completed_orders(t.orders).select("order_id", "customer_id", "order_date"))
    buyers = cut_lineage(
        bought.groupBy("customer_id").agg(
            F.max("order_date").alias("last"), F.count(F.lit(1)).alias("frequency"), F.sum("order_revenue").cast(E.MONEY).alias("monetary")
        )
    )
    (latest,) = buyers.agg(F.max("last")).first()
    return buyers.select("customer_id", F.datediff(F.lit(latest).cast("date"), "last").alias("recency_days"), "frequency", "monetary")


def customer_value_scores(t: RetailTables) -> DataFrame:
    """Every buyer's recency, frequency and spending, each scored from 1 to 5 (best).

    A score is 5 less the fifths of all buyers that are strictly better, so equal
    values score alike. Buyers are numbered in order of each measure over range
    partitions; the four values at which a score changes then follow from the
    numbers, and each row is compared with these. No task sorts all buyers.
    """
    buyers = buyer_measures(t)
    count = buyers.count()
    value = {"recency": -F.col("recency_days"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    each = [F.struct(F.lit(i).alias("measure"), (-value[m]).cast(E.MONEY).alias("loss")) for i, m in enumerate(MEASURES)]
    numbered = assign_ids(buyers.select("customer_id", F.inline(F.array(*each))), ["measure", "loss", "customer_id"], "nth")
    first = numbered.groupBy("measure", "loss").agg(F.min("nth").alias("first"))
    better = F.col("first") - 1 - F.col("measure") * count
    limits = first.groupBy("measure").agg(*[F.min(F.when(better * 5 >= fifth * count, F.col("loss"))).alias(f"fifth{fifth}") for fifth in range(1, 5)])
    worse_from = {row.measure: [x for x in row[1:] if x is not None] for row in limits.collect()}

    def score(i: int, measure: str) -> Column:
        points = F.lit(5)
        for limit in worse_from.get(i, []):
            points = points - F.when(-value[measure] >= F.lit(limit), 1).otherwise(0)
        return points.cast("int").alias(f"{measure}_score")

    return buyers.select("customer_id", "recency_days", "frequency", "monetary", *[score(i, m) for i, m in enumerate(MEASURES)])


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH r AS (SELECT order_id, sum({LINE_REVENUE}) AS v FROM order_items GROUP BY order_id),
c AS (SELECT customer_id, max(order_date) AS d, count(*) AS frequency, CAST(coalesce(sum(r.v), 0) AS DECIMAL(38,6)) AS monetary
      FROM store_orders o LEFT JOIN r USING (order_id) WHERE status = 'completed' GROUP BY customer_id),
s AS (SELECT *, CAST((SELECT max(d) FROM c) - d AS INTEGER) AS recency_days, count(*) OVER () AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(5 - 5 * (rank() OVER (ORDER BY recency_days) - 1) // n AS INTEGER) AS recency_score,
       CAST(5 - 5 * (rank() OVER (ORDER BY frequency DESC) - 1) // n AS INTEGER) AS frequency_score,
       CAST(5 - 5 * (rank() OVER (ORDER BY monetary DESC) - 1) // n AS INTEGER) AS monetary_score
FROM s
"""


# ------------------------------------------------------------ groups of buyers


def customer_clusters(t: RetailTables, k: int = 3, searches: int = 4) -> DataFrame:
    """Buyers in ``k`` natural groups by recency, frequency and spending; group 1 spends most per buyer.

    The measures are taken as ln(1 + value) and brought to mean 0 and deviation 1.
    k-means finds a good split, not always the best one, so it starts ``searches``
    times and the closest split counts. Buyers with equal measures are one point
    with their number as its weight, and so share a group.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    buyers = buyer_measures(t)
    measures = ("recency_days", "frequency", "monetary")
    logs = {m: F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m in measures}
    fit = buyers.agg(*[f(logs[m]).alias(f"{name}_{m}") for m in measures for name, f in (("mean", F.mean), ("sd", F.stddev_pop))]).first()
    scaled = [
        ((logs[m] - F.lit(fit[f"mean_{m}"])) / F.lit(fit[f"sd_{m}"]) if fit[f"sd_{m}"] else F.lit(0.0)).alias(f"x_{m}") for m in measures
    ]
    place = [f"x_{m}" for m in measures]
    points = cut_lineage(buyers.select("*", *scaled).groupBy(*place).agg(F.count(F.lit(1)).cast("double").alias("buyers")))
    if len(points.take(k + 1)) <= k:
        grouped = points.withColumn("part", F.xxhash64(*place))
    else:
        vectors = VectorAssembler(inputCols=place, outputCol="features").transform(points)
        start = KMeans(k=k, maxIter=100, weightCol="buyers", predictionCol="part")
        models = [start.copy({start.seed: seed}).fit(vectors) for seed in range(searches)]
        grouped = min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
    parted = cut_lineage(buyers.select("*", *scaled).join(grouped.select(*place, "part"), place).select(*buyers.columns, "part"))
    by_spending = parted.groupBy("part").agg((F.sum("monetary").cast("double") / F.count(F.lit(1))).alias("mean")).orderBy(F.desc("mean"), "part")
    numbers = [(row.part, i) for i, row in enumerate(by_spending.collect(), start=1)]
    numbered = t.spark.createDataFrame(numbers, "part long, cluster int")
    return parted.join(F.broadcast(numbered), "part").select(*buyers.columns, "cluster")


# ------------------------------------------------------------ churn forecast

# Upper ends of the bands, in days, into which tenure and time since the last order are cut.
TENURE_BANDS = tuple(range(90, 1441, 90))
RECENCY_BANDS = (30, 90, 180, 365)
TRAITS = ("tenure", "recency", "orders", "region", "segment")


def customer_traits(t: RetailTables, day: dt.date) -> DataFrame:
    """Customers not yet gone on ``day``, by what was known then: customer_id, traits and churn_dt.

    Orders dated later, or that arrived later (in UTC), don't count.
    """
    on = F.lit(day).cast("date")
    arrived = F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000))
    known = t.orders.where((F.col("order_date") <= on) & (arrived <= F.unix_date(on)))
    past = known.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max("order_date").alias("last"))
    here = t.customers.where((F.col("registration_dt") <= on) & (F.col("churn_dt").isNull() | (F.col("churn_dt") > on)))

    def band(days: Column, ends: tuple[int, ...]) -> Column:
        return F.coalesce(sum((days >= end).cast("int") for end in ends).cast("string"), F.lit("none"))

    label = lambda column: F.coalesce(F.lower(F.trim(column)), F.lit("none")).alias(column)
    return here.join(past, "customer_id", "left").select(
        "customer_id",
        "churn_dt",
        band(F.datediff(on, "registration_dt"), TENURE_BANDS).alias("tenure"),
        band(F.datediff(on, "last"), RECENCY_BANDS).alias("recency"),
        F.when(F.col("n").isNull(), "none").otherwise(E.frequency_tier("n")).alias("orders"),
        label("region"),
        label("segment"),
    )


def churn_forecast(t: RetailTables, cutoff: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """How likely each customer still active on ``cutoff`` is to churn within 365 days: customer_id, churn_probability.

    A logistic regression learns from the customers active a year before the
    cutoff and from who of them has churned since. It uses nothing that became
    known later. Customers with the same traits are counted together first, so
    the fit takes as many rows as there are combinations, however many customers.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    gone = (F.col("churn_dt") <= F.lit(cutoff).cast("date")).cast("double")
    a_year_ago = customer_traits(t, cutoff - dt.timedelta(days=365)).withColumn("label", F.coalesce(gone, F.lit(0.0)))
    cells = a_year_ago.groupBy(*TRAITS, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    # Half a customer of no known traits for each outcome keeps the fit defined on any table.
    neither = t.spark.createDataFrame([("none",) * len(TRAITS) + (label, 0.5) for label in (0.0, 1.0)], [*TRAITS, "label", "weight"])
    cells = cells.unionByName(neither).coalesce(1).sortWithinPartitions(*TRAITS, "label", "weight")
    numbers, flags = [f"{trait}_number" for trait in TRAITS], [f"{trait}_flags" for trait in TRAITS]
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=list(TRAITS), outputCols=numbers, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=numbers, outputCols=flags, handleInvalid="keep"),
            VectorAssembler(inputCols=flags, outputCol="features"),
            LogisticRegression(weightCol="weight", regParam=1e-3, standardization=False, maxIter=60),
        ]
    ).fit(cut_lineage(cells))
    found = model.transform(customer_traits(t, cutoff).drop("churn_dt"))
    return found.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


# ------------------------------------------------------------ lifetimes


def customer_lifetime_curve(t: RetailTables, as_of: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Share of each segment's customers still there after each month since registration.

    Returns segment, month_no, at_risk, churned and survival. Customers who have not
    left by ``as_of`` count until their last known month and then drop out without
    lowering the share (the product-limit estimate). Only counts per segment and month
    are sorted. Churn dates before the registration are errors and left out.
    """
    month = lambda day: F.year(day) * 12 + F.month(day)
    known = t.customers.where(F.col("registration_dt") <= F.lit(as_of)).where("churn_dt IS NULL OR churn_dt >= registration_dt")
    left = F.coalesce(F.col("churn_dt") <= F.lit(as_of), F.lit(False))
    last = F.when(left, F.col("churn_dt")).otherwise(F.lit(as_of))
    lives = known.select("segment", (month(last) - month("registration_dt")).alias("month_no"), left.alias("left"))
    ended = lives.groupBy("segment", "month_no").agg(F.count(F.lit(1)).alias("ended"), F.count_if("left").alias("churned"))
    ended = cut_lineage(ended)
    months = ended.groupBy("segment").agg(F.max("month_no").alias("longest")).select(
        "segment", F.explode(F.sequence(F.lit(0), "longest")).alias("month_no"), F.lit(0).alias("ended"), F.lit(0).alias("churned")
    )
    every = ended.unionByName(months).groupBy("segment", "month_no").agg(F.sum("ended").alias("ended"), F.sum("churned").alias("churned"))
    order = Window.partitionBy("segment").orderBy("month_no")
    at_risk = F.sum("ended").over(order.rowsBetween(0, Window.unboundedFollowing))
    return every.select("segment", "month_no", at_risk.alias("at_risk"), "churned").withColumn(
        "survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(order)
    )


CUSTOMER_LIFETIME_CURVE_SQL = """
WITH c AS (SELECT segment, registration_dt AS r, coalesce(churn_dt <= DATE '2025-03-31', false) AS gone,
                  CASE WHEN gone THEN churn_dt ELSE DATE '2025-03-31' END AS l
           FROM customers WHERE registration_dt <= DATE '2025-03-31' AND (churn_dt IS NULL OR churn_dt >= registration_dt)),
m AS (SELECT segment, gone, date_diff('month', date_trunc('month', r), date_trunc('month', l)) AS life FROM c),
n AS (SELECT segment, unnest(range(max(life) + 1)) AS month_no FROM m GROUP BY segment),
k AS (SELECT n.segment, month_no, count(*) AS at_risk, count(*) FILTER (WHERE gone AND life = month_no) AS churned
      FROM n JOIN m ON n.segment IS NOT DISTINCT FROM m.segment AND life >= month_no GROUP BY 1, 2)
SELECT segment, CAST(month_no AS INT) AS month_no, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY segment ORDER BY month_no) AS survival
FROM k
"""
