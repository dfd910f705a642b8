"""Logistic regression for the low-cardinality features of the user models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from forumlake.sources.scratch import ScratchSpace

# L2 penalty strength as an equivalent number of examples. It stabilises small fits and is negligible in large ones.
PENALTY_EXAMPLES = 5.0


def fit_probability(
    train_df: DataFrame, features: list[str], label: str, standardise: bool = True
) -> Column:
    """Fit a logistic regression for the boolean column `label` and return the predicted probability as an expression.

    `features` are SQL expressions that must not be null. Identical examples are first aggregated into one weighted
    row, so training iterates over far fewer rows than there are users. If there is only one class, it is the
    prediction; empty input predicts 0.5. With `standardise=False`, rare and common features are penalised equally.
    """
    inputs = expr(
        "array("
        + ", ".join(f"double({feature})" for feature in features)
        + ") AS inputs"
    )
    with ScratchSpace(train_df.sparkSession, "examples") as scratch:
        weighted_df, totals = scratch.save_and_measure(
            train_df.groupBy(inputs, col(label).cast("double").alias("label")).count(),
            all=F.sum("count"),
            positive=expr("sum(if(label = 1, count, 0))"),
        )
        if not totals["all"]:
            return lit(0.5)
        if totals["positive"] in (0, totals["all"]):
            return lit(totals["positive"] / totals["all"])
        regression = LogisticRegression(
            weightCol="count",
            regParam=PENALTY_EXAMPLES / totals["all"],
            family="binomial",
        )
        regression.setStandardization(standardise)
        model = regression.fit(
            weighted_df.withColumn("features", array_to_vector("inputs"))
        )

    terms = (
        f"{float(weight)!r}D * double({name})"
        for weight, name in zip(model.coefficients, features, strict=True)
    )
    return expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))")
