"""The example flower classifier: split, train, predict, report, impute and tune.

Labelled flower measurements are split by a fixed rule, a one-vs-rest
logistic model is trained by full-batch gradient descent, and test or
unlabelled rows are scored with Spark expressions.

Training at scale: full-batch gradient descent needs the whole training set
at every step. Rows are first reduced by Spark to their distinct feature
vectors with per-class counts (the gradient is a count-weighted sum over
those vectors, so this loses nothing). Measurements have one decimal within
a physical range, so the number of distinct vectors is bounded by that
domain, not by the number of rows. Each class's descent then runs on its own
executor through ``applyInPandas``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablestage.functions.parsing import canonical_label
from tablestage.jobs.common import FLOWER_PROJECT, params, table
from tablestage.operators import tables as tbl
from tablestage.operators.ranking import row_number_within
from tablestage.operators.shipping import ship_package
from tablestage.operators.steps import run_step
from tablestage.operators.storage import fresh_dir

FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
DEFAULT_CLASSES = ["alba", "rubra", "lutea"]


def flower_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "flower_samples")


def labelled_rows(df: DataFrame) -> DataFrame:
    """Rows with a canonical species and all four measurements."""
    species = canonical_label("species")
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    return df.select("sample_id", species.alias("species"), *FEATURES).where(F.col("species").isNotNull() & complete)


def global_rank(df: DataFrame, order: str, name: str = "rank") -> DataFrame:
    """Number rows 1..N by ``order`` without moving all rows into one task (see ``row_number_within``)."""
    return row_number_within(df, [], [F.col(order).asc()], name)


def split_rows(df: DataFrame, test_every: int = 5) -> DataFrame:
    """Labelled rows tagged 'test' when their rank by sample_id is divisible by ``test_every``, else 'train'."""
    ranked = global_rank(labelled_rows(df), "sample_id")
    return ranked.withColumn("split", F.when(F.col("rank") % test_every == 0, "test").otherwise("train")).drop("rank")


def split_data(samples: DataFrame, test_every: int):
    """Step: four outputs, train features, train labels, test features, test labels."""
    s = split_rows(samples, int(test_every))
    train, test = s.where(F.col("split") == "train"), s.where(F.col("split") == "test")
    return (
        train.select("sample_id", *FEATURES),
        train.select("sample_id", "species"),
        test.select("sample_id", *FEATURES),
        test.select("sample_id", "species"),
    )


SPLIT_OUTPUTS = ["example_train_x", "example_train_y", "example_test_x", "example_test_y"]


def flower_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split step, storing its four outputs, and list every labelled sample with its split."""
    root = fresh_dir(spark, "flower_split")
    tbl.write_table(flower_samples(spark, data_dir), f"{root}/flower_samples")
    p = params(spark, data_dir, FLOWER_PROJECT)
    run_step(spark, root, split_data, ["flower_samples", "params:test_every"], SPLIT_OUTPUTS, p)
    train = tbl.read_table(spark, f"{root}/example_train_y").withColumn("split", F.lit("train"))
    test = tbl.read_table(spark, f"{root}/example_test_y").withColumn("split", F.lit("test"))
    return train.unionByName(test).select("sample_id", "species", "split")


# ---------------------------------------------------------------- training


def _descend(pdf, n_iter: int, lr: float):
    """Full-batch gradient descent of one class's logistic model on count-weighted distinct vectors."""
    import numpy as np
    import pandas as pd

    x = np.column_stack([np.ones(len(pdf))] + [pdf[f].to_numpy(dtype="float64") for f in FEATURES])
    n = pdf["n"].to_numpy(dtype="float64")
    k = pdf["k"].to_numpy(dtype="float64")
    total = n.sum()
    w = np.zeros(x.shape[1])
    xk = x.T @ k
    xn = x * n[:, None]
    for _ in range(n_iter):
        s = 1.0 / (1.0 + np.exp(-(x @ w)))
        w = w - lr * (xn.T @ s - xk) / total
    names = ["bias"] + FEATURES
    return pd.DataFrame({"species": pdf["species"].iloc[0], "feature": names, "weight": w})


def train_weights(train: DataFrame, classes: list[str], n_iter: int, lr: float) -> DataFrame:
    """One-vs-rest logistic weights per (species, feature), trained on ``train`` (features + species)."""
    vectors = train.groupBy(*FEATURES).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("species") == c).alias(f"k_{i}") for i, c in enumerate(classes)]
    )
    per_class = vectors.select(
        *FEATURES, "n",
        F.explode(F.array(*[F.struct(F.lit(c).alias("species"), F.col(f"k_{i}").alias("k")) for i, c in enumerate(classes)])).alias("c"),
    ).select(*FEATURES, "n", "c.species", "c.k")
    ship_package(train.sparkSession)
    return per_class.groupBy("species").applyInPandas(
        lambda pdf: _descend(pdf, n_iter, lr), "species string, feature string, weight double"
    )


def _model_params(p: dict) -> tuple[list[str], int, float]:
    classes = p.get("species_order") or DEFAULT_CLASSES
    return list(classes), int(p.get("example_num_train_iter") or 10000), float(p.get("example_learning_rate") or 0.01)


def train_model(train_x: DataFrame, train_y: DataFrame, parameters: dict) -> DataFrame:
    """Step: the trained weights table from train features, train labels and all parameters."""
    classes, n_iter, lr = _model_params(parameters)
    return train_weights(train_x.join(train_y, "sample_id"), classes, n_iter, lr)


def score_columns(weights: dict[str, list[float]], classes: list[str]) -> Column:
    """The predicted class: the largest logistic score, ties to the earlier class."""
    scores = []
    for c in classes:
        w = weights[c]
        z = F.lit(w[0])
        for wi, f in zip(w[1:], FEATURES):
            z = z + F.lit(wi) * F.col(f)
        scores.append(1.0 / (1.0 + F.exp(-z)))
    out = None
    for i, c in enumerate(classes):
        best = F.lit(True)
        for j, s in enumerate(scores):
            if j < i:
                best = best & (scores[i] > s)
            elif j > i:
                best = best & (scores[i] >= s)
        out = F.when(best, F.lit(c)) if out is None else out.when(best, F.lit(c))
    return out


def weights_dict(weights: DataFrame, classes: list[str]) -> dict[str, list[float]]:
    """The trained weights (classes x five numbers) on the driver, for scoring expressions."""
    rows = weights.collect()
    order = ["bias"] + FEATURES
    d = {c: [0.0] * len(order) for c in classes}
    for r in rows:
        d[r.species][order.index(r.feature)] = r.weight
    return d


def _fit(spark: SparkSession, data_dir: str, lr: float | None = None):
    p = params(spark, data_dir, FLOWER_PROJECT)
    classes, n_iter, base_lr = _model_params(p)
    split = split_rows(flower_samples(spark, data_dir), int(p.get("test_every") or 5))
    train = split.where(F.col("split") == "train")
    weights = train_weights(train, classes, n_iter, base_lr if lr is None else lr)
    return p, classes, split, weights


def flower_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the example classifier on the train split and store its weights as a table."""
    _, _, _, weights = _fit(spark, data_dir)
    path = fresh_dir(spark, "flower_weights")
    tbl.write_table(weights, path)
    return tbl.read_raw(spark, path)


def _test_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    _, classes, split, weights = _fit(spark, data_dir)
    w = weights_dict(weights, classes)
    test = split.where(F.col("split") == "test")
    return split, test.select("sample_id", "species", score_columns(w, classes).alias("predicted"))


def fit_classifier(train: DataFrame, classes: list[str]):
    """A multinomial logistic regression fitted by Spark ML (distributed L-BFGS) on the train rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    label = F.lit(None).cast("double")
    for i, c in reversed(list(enumerate(classes))):
        label = F.when(F.col("species") == c, F.lit(float(i))).otherwise(label)
    data = train.withColumn("label", label).where(F.col("label").isNotNull())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(family="multinomial", maxIter=200, regParam=0.0, featuresCol="features"),
        ]
    )
    return pipeline.fit(data)


def predict_species(model, df: DataFrame, classes: list[str]) -> Column:
    """Scored rows of ``df`` with a ``predicted`` species column."""
    names = F.array(*[F.lit(c) for c in classes])
    out = model.transform(df)
    return out.withColumn("predicted", F.element_at(names, F.col("prediction").cast("int") + 1))


def _ml_split(spark: SparkSession, data_dir: str):
    p = params(spark, data_dir, FLOWER_PROJECT)
    classes = list(p.get("species_order") or DEFAULT_CLASSES)
    split = split_rows(flower_samples(spark, data_dir), int(p.get("test_every") or 5))
    model = fit_classifier(split.where(F.col("split") == "train"), classes)
    return classes, split, model


def flower_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted species for every test row, from a classifier learned on the train rows only."""
    classes, split, model = _ml_split(spark, data_dir)
    test = split.where(F.col("split") == "test")
    return predict_species(model, test, classes).select("sample_id", "predicted")


def accuracy_report(split: DataFrame, pred: DataFrame) -> DataFrame:
    n_train = split.where(F.col("split") == "train").agg(F.count(F.lit(1)).alias("n_train"))
    acc = pred.agg(
        F.count(F.lit(1)).alias("n_test"), F.avg((F.col("predicted") == F.col("species")).cast("double")).alias("accuracy")
    )
    return n_train.join(acc, how="inner").select(
        F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"), F.coalesce("accuracy", F.lit(0.0)).alias("accuracy")
    )


def flower_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the trained example classifier on the test split."""
    split, pred = _test_predictions(spark, data_dir)
    return accuracy_report(split, pred)


def flower_species_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted species for samples without a label but with all four measurements."""
    classes, _, model = _ml_split(spark, data_dir)
    df = flower_samples(spark, data_dir)
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    todo = df.where(canonical_label("species").isNull() & complete).select("sample_id", *FEATURES)
    return predict_species(model, todo, classes).select("sample_id", "predicted")


def classifier_test_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the classifier used for imputation, on the test split."""
    classes, split, model = _ml_split(spark, data_dir)
    pred = predict_species(model, split.where(F.col("split") == "test"), classes)
    return accuracy_report(split, pred)


def _trained_accuracy(split: DataFrame, classes: list[str], n_iter: int, lr: float, path: str) -> tuple[int, int, float]:
    """Train on the whole train split, store the weights at ``path`` and test on the whole test split."""
    tbl.write_table(train_weights(split.where(F.col("split") == "train"), classes, n_iter, lr), path)
    weights = weights_dict(tbl.read_raw(split.sparkSession, path), classes)
    test = split.where(F.col("split") == "test")
    return tuple(accuracy_report(split, test.select("species", score_columns(weights, classes).alias("predicted"))).first())


def flower_tune_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the example classifier with the default learning rate and with the one its tuning step names.

    The step's parameter input is ``my_params:lr``; the parameter is what follows ``params:``. Both trained models are
    stored as tables of weights.
    """
    p = params(spark, data_dir, FLOWER_PROJECT)
    classes, n_iter, _ = _model_params(p)
    steps = table(spark, data_dir, "flow_nodes").where((F.col("project") == FLOWER_PROJECT) & (F.trim("func_name") == "tune"))
    tuned = steps.select(F.explode("inputs").alias("i")).where(F.col("i").contains("params:")).select(F.substring_index("i", "params:", -1))
    split = split_rows(flower_samples(spark, data_dir), int(p.get("test_every") or 5))
    root = fresh_dir(spark, "tuned_weights")
    rows = [
        (key, float(p[key]), *_trained_accuracy(split, classes, n_iter, float(p[key]), f"{root}/{key}"))
        for key in ("example_learning_rate", tuned.first()[0])
    ]
    return spark.createDataFrame(rows, "param_key string, learning_rate double, n_train bigint, n_test bigint, accuracy double")


def by_species_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the flower samples as a sheet set with one sheet per canonical species and read it back."""
    df = flower_samples(spark, data_dir)
    key = F.coalesce(F.lower(F.trim("species")), F.lit("nan"))
    sheets = df.select("sample_id", key.alias("sheet_idx"), *FEATURES, "site")
    path = fresh_dir(spark, "species_sheets")
    tbl.write_table(sheets, path, kind="sheets")
    return tbl.read_raw(spark, path).select("sample_id", "sheet_idx", *FEATURES, "site")


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

FLOWER_SPLIT_SQL = """
WITH l AS (
  SELECT sample_id, lower(trim(species)) AS species FROM flower_samples
  WHERE nullif(lower(trim(species)), '') IS NOT NULL AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
    AND petal_length IS NOT NULL AND petal_width IS NOT NULL
)
SELECT sample_id, species, CASE WHEN row_number() OVER (ORDER BY sample_id) % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM l
"""

SPECIES_SHEETS_SQL = """
SELECT sample_id, COALESCE(lower(trim(species)), 'nan') AS sheet_idx, sepal_length, sepal_width, petal_length,
       petal_width, site FROM flower_samples
"""
