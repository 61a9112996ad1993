"""Learned and statistical jobs over work items, built on Spark ML and plain
aggregates so training and scoring run distributed.

* ``train_task_classifier`` / ``predict_unmapped_tasks``: category of an item
  from its normalised text and sales fields (multinomial naive Bayes, one pass).
* ``train_resolution_model`` / ``predict_open_resolution``: whole days spent
  from task, plant, agent, unit and quantity (random forest regression).
* ``agent_volume_anomalies``: days whose volume departs from the agent's
  weekday pattern, by a robust z-score.
* ``issue_text_clusters``: groups of similar wording (TF-IDF, weighted k-means
  over distinct texts).
* ``category_volume_forecast``: next month's rows per agent and category from a
  least-squares trend over recent months.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    Normalizer,
    OneHotEncoder,
    StringIndexer,
    Tokenizer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.config import COMPLETED_STATE, OTHER_CATEGORY
from worklens.functions import days_spent, lenient_integer, serial_to_timestamp
from worklens.operators.history import STATE_ORDER, latest_per_id
from worklens.operators.trends import with_start_month
from worklens.session import checkpointed, stored

SALES_FIELDS = ("sales_office", "sales_group", "sales_district")


def _indexed(cols, handle="keep"):
    """Index (one pass for all columns) and one-hot encode text columns."""
    outputs = [f"{c}_v" for c in cols]
    stages = [
        StringIndexer(inputCols=[f"{c}_s" for c in cols], outputCols=[f"{c}_i" for c in cols],
                      handleInvalid=handle),
        OneHotEncoder(inputCols=[f"{c}_i" for c in cols], outputCols=outputs, handleInvalid=handle),
    ]
    return stages, outputs


def _as_text(df, cols):
    """Text levels for encoding; null and empty text become named levels."""
    def level(c):
        text = F.col(c).cast("string")
        return (F.when(text.isNull(), F.lit("(none)")).when(text == "", F.lit("(empty)"))
                .otherwise(text))
    return df.withColumns({f"{c}_s": level(c) for c in cols})


# -- unmapped task classifier --------------------------------------------------------------

def _classifier_features(df: DataFrame) -> DataFrame:
    return _as_text(df.withColumn("_text", F.coalesce("work_item_text", F.lit(""))), SALES_FIELDS)


def train_task_classifier(categorized: DataFrame, num_features: int = 1 << 14):
    """Fit a category model on items whose task the taxonomy knows.

    Features: hashed word counts of the normalised text plus one-hot sales
    office, group and district.  The training columns are checkpointed once,
    so the indexing and the naive Bayes pass read them instead of recomputing
    the input.
    """
    known = checkpointed(
        _classifier_features(categorized.filter(F.col("category") != OTHER_CATEGORY))
        .select("category", "_text", *[f"{c}_s" for c in SALES_FIELDS]))
    encode, sales = _indexed(SALES_FIELDS)
    stages = [
        StringIndexer(inputCol="category", outputCol="label"),
        Tokenizer(inputCol="_text", outputCol="_words"),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        *encode,
        VectorAssembler(inputCols=["_tf", *sales], outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=1.0),
    ]
    return Pipeline(stages=stages).fit(known)


def _labels(model):
    return model.stages[0].labels


def predict_categories(model, items: DataFrame) -> DataFrame:
    """Items with ``predicted_category`` and its probability ``confidence``."""
    scored = model.transform(_classifier_features(items))
    labels = F.array(*[F.lit(x) for x in _labels(model)])
    return scored.withColumns({
        "predicted_category": labels[F.col("prediction").cast("int")],
        "confidence": F.array_max(vector_to_array("probability")),
    })


def predict_unmapped_tasks(categorized: DataFrame, num_features: int = 1 << 14) -> DataFrame:
    """Train on known tasks and predict a category for every item whose task
    falls to ``Other``: identity, task text, predicted category, confidence."""
    model = train_task_classifier(categorized, num_features)
    unknown = categorized.filter(F.col("category") == OTHER_CATEGORY)
    return predict_categories(model, unknown).select(
        "source_file", "source_row", "id", "task_text", "work_item_text",
        "predicted_category", "confidence")


# -- resolution time model ---------------------------------------------------------------------

_MODEL_KEYS = ("task_text", "plant", "agent", "unit")


def _resolution_features(df: DataFrame) -> DataFrame:
    return (_as_text(df.withColumn("_plant", F.col("plant")).withColumn(
                "plant", F.coalesce(lenient_integer("plant").cast("string"), "plant")), _MODEL_KEYS)
            .withColumn("plant", F.col("_plant")).drop("_plant")
            .withColumn("_qty", F.coalesce(F.col("delivery_quantity"), F.lit(0.0))))


def completed_durations(latest: DataFrame) -> DataFrame:
    """Completed items (latest states) with a start and an end, with their days."""
    done = latest.filter((F.col("object_type") == COMPLETED_STATE)
                         & F.col("start_serial").isNotNull() & F.col("end_serial").isNotNull())
    return done.withColumn("label", days_spent("start_serial", "end_serial").cast("double"))


def train_resolution_model(completed: DataFrame, num_trees: int = 30, seed: int = 7, prior_rows: int = 20):
    """Learn days from task, plant, agent, unit and quantity; returns a function
    that adds ``prediction`` to items.

    Each text field enters a random forest as the mean days of its value, drawn
    towards the overall mean as if by ``prior_rows`` more rows, so a field may
    have any number of values.  Values never seen count as the overall mean.
    """
    rows = _resolution_features(completed)
    mean = completed.agg(F.avg("label")).first()[0] or 0.0
    means = {c: stored(rows.groupBy(f"{c}_s").agg(
        ((F.sum("label") + prior_rows * mean) / (F.count("label") + prior_rows)).alias(f"{c}_m")), f"mean-days-{c}")
        for c in _MODEL_KEYS}

    def encoded(df):
        for c in _MODEL_KEYS:
            df = df.join(means[c], f"{c}_s", "left")
        return df.fillna(mean, [f"{c}_m" for c in _MODEL_KEYS])

    forest = Pipeline(stages=[
        VectorAssembler(inputCols=[*(f"{c}_m" for c in _MODEL_KEYS), "_qty"], outputCol="features"),
        RandomForestRegressor(numTrees=num_trees, maxDepth=6, seed=seed, featureSubsetStrategy="all"),
    ]).fit(encoded(rows))
    return lambda df: forest.transform(encoded(_resolution_features(df)))


def predict_open_resolution(work_items: DataFrame, num_trees: int = 30) -> DataFrame:
    """Predicted whole days to resolve each open item (latest state not
    completed), from a model trained on completed items.  The latest states
    are checkpointed once and shared by training and scoring."""
    shown = ["id", "agent", "task_text", "plant", "unit", "delivery_quantity", "start_serial"]
    latest = checkpointed(latest_per_id(work_items.select(*shown, "end_serial", "object_type", *STATE_ORDER)))
    predict = train_resolution_model(completed_durations(latest), num_trees)
    open_items = latest.filter(F.coalesce(F.col("object_type") != COMPLETED_STATE, F.lit(True)))
    return predict(open_items).select(*shown, F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days"))


# -- agent volume anomalies -------------------------------------------------------------------

def agent_volume_anomalies(classified: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Daily rows per agent with a robust z-score against the agent's usual
    volume on the same weekday (median and median absolute deviation over the
    agent's active span, days without items counting as 0).  The daily counts
    are checkpointed once, so the rows are scanned a single time.

    ``is_anomaly`` flags |z| above ``threshold``.  Only the per-day counts,
    bounded by agents times days, are ranked; raw rows are only counted.
    """
    start = serial_to_timestamp("start_serial")
    daily = checkpointed(
        classified.select("agent", F.to_date(start).alias("day"))
        .filter(F.col("day").isNotNull())
        .groupBy("agent", "day").agg(F.count(F.lit(1)).alias("rows")))
    span = daily.groupBy("agent").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    calendar = span.select("agent", F.explode(F.sequence("d0", "d1")).alias("day"))
    full = (calendar.join(daily, ["agent", "day"], "left")
            .withColumn("rows", F.coalesce("rows", F.lit(0)))
            .withColumn("weekday", F.dayofweek("day")))
    med = full.groupBy("agent", "weekday").agg(F.percentile("rows", 0.5).alias("median"))
    dev = (full.join(med, ["agent", "weekday"])
           .withColumn("_abs", F.abs(F.col("rows") - F.col("median"))))
    mad = dev.groupBy("agent", "weekday").agg(F.percentile("_abs", 0.5).alias("mad"))
    scored = dev.join(mad, ["agent", "weekday"])
    scale = F.greatest(F.col("mad") * F.lit(1.4826), F.lit(1.0))
    z = (F.col("rows") - F.col("median")) / scale
    return scored.select(
        "agent", "day", "weekday", F.col("rows").cast("bigint"), "median", "mad",
        z.alias("z_score"), (F.abs(z) > F.lit(threshold)).alias("is_anomaly"))


# -- issue text clusters ----------------------------------------------------------------------------

def issue_text_clusters(classified: DataFrame, k: int = 12, seed: int = 11,
                        num_features: int = 1 << 12) -> DataFrame:
    """Group distinct normalised issue texts by similar wording.

    Texts are counted first; k-means then runs on the TF-IDF vectors of the
    distinct texts, each weighted by its rows, so repeated texts cost nothing
    extra.  Each cluster is labelled by its most frequent text.
    """
    texts = checkpointed(
        classified.filter(F.col("work_item_text").isNotNull() & (F.col("work_item_text") != ""))
        .groupBy(F.col("work_item_text").alias("issue")).agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("weight", F.col("rows").cast("double")))
    pipeline = Pipeline(stages=[
        Tokenizer(inputCol="issue", outputCol="_words"),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="features"),
        KMeans(k=k, seed=seed, weightCol="weight", predictionCol="cluster", maxIter=10,
               initSteps=1),
    ])
    assigned = pipeline.fit(texts).transform(texts).select("issue", "rows", "cluster")
    by_cluster = assigned.groupBy("cluster").agg(
        F.sum("rows").alias("cluster_rows"),
        F.count(F.lit(1)).alias("cluster_texts"),
        F.min(F.struct((-F.col("rows")).alias("neg"), F.col("issue").alias("t"))).alias("_top"))
    return assigned.join(by_cluster, "cluster").select(
        "issue", F.col("rows").cast("bigint"), F.col("cluster").cast("int"),
        F.col("_top.t").alias("cluster_label"), F.col("cluster_rows").cast("bigint"),
        F.col("cluster_texts").cast("bigint"))


# -- category volume forecast ---------------------------------------------------------------------

def category_volume_forecast(classified: DataFrame, history_months: int = 6,
                             last_month=None) -> DataFrame:
    """Next month's rows per (agent, category) from a least-squares line over
    the last ``history_months`` calendar months up to ``last_month`` (a
    (year, month) pair; by default the latest month whose last day the starts
    have reached, so a month that has just begun does not pass for a weak one).

    Months without rows count as 0.  With x = 0 for the last month and -1,
    -2, ... before it, the sums of x and x*x over the window are known in
    closed form, so each series needs only sum(y) and sum(x*y) over its
    monthly counts: one aggregation, no grid of months.  Forecasts are
    clamped at 0.
    """
    monthly = (with_start_month(classified)
               .withColumn("_idx", F.col("year") * 12 + F.col("month") - 1)
               .groupBy("agent", "category", "_idx").agg(F.count(F.lit(1)).alias("rows"),
                                                     F.max("start_serial").alias("_latest")))
    if last_month is None:
        following = F.date_add(F.to_date(serial_to_timestamp(F.max("_latest"))), 1)
        last = monthly.agg(F.year(following) * 12 + F.month(following) - 2).first()[0] or 0
    else:
        last = last_month[0] * 12 + last_month[1] - 1
    h = history_months
    x = (F.col("_idx") - F.lit(last)).cast("double")
    inside = (F.col("_idx") > F.lit(last - h)) & (F.col("_idx") <= F.lit(last))
    fit = monthly.groupBy("agent", "category").agg(
        F.sum(F.when(inside, F.col("rows"))).alias("sy"),
        F.sum(F.when(inside, x * F.col("rows"))).alias("sxy"),
        F.sum(F.when(F.col("_idx") == F.lit(last), F.col("rows"))).alias("last_rows"))
    n = float(h)
    sx = -h * (h - 1) / 2.0
    sxx = sum(k * k for k in range(h)) * 1.0
    sy = F.coalesce(F.col("sy"), F.lit(0)).cast("double")
    sxy = F.coalesce(F.col("sxy"), F.lit(0.0))
    denom = n * sxx - sx * sx
    slope = (F.lit(n) * sxy - F.lit(sx) * sy) / F.lit(denom) if denom else F.lit(0.0)
    intercept = (sy - slope * F.lit(sx)) / F.lit(n)
    nxt = last + 1
    return fit.select(
        "agent", "category",
        F.lit(nxt // 12).cast("int").alias("year"), F.lit(nxt % 12 + 1).cast("int").alias("month"),
        F.greatest(intercept + slope, F.lit(0.0)).alias("forecast_rows"),
        slope.alias("trend_per_month"),
        F.coalesce(F.col("last_rows"), F.lit(0)).cast("bigint").alias("last_month_rows"))
