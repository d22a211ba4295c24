"""Train an expense classifier on account titles labelled by account code, to catch keyword misclassifications.

Titles have low cardinality, so the model is trained on distinct titles weighted by line count, and each
distinct title is scored once. The features are word unigrams and bigrams: bigrams distinguish an
expense from, for example, a prepaid expense, which is an asset.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize, new_folder_path
from quarterbook.operators.ledger import EXPENSE_KEYWORDS, is_expense

# In the chart of accounts, expense codes start with this digit.
EXPENSE_CODE_PREFIX = "4"

# Every fifth line of a delivery is held out of training for evaluation.
HOLD_OUT_EVERY = 5

_FEATURE_SLOTS = 1 << 15


def classify_lines(
    filing_lines: DataFrame, keywords: Sequence[str] = EXPENSE_KEYWORDS
) -> DataFrame:
    """Return a ``score`` and a ``predicted`` class for each line that is held out or has no account code.

    ``is_expense`` is the label from the account code, if any, and ``keyword_match`` is the keyword-based prediction.
    """
    is_training = F.col("account_code").isNotNull() & (
        F.col("line_no") % HOLD_OUT_EVERY != 0
    )
    lines = materialize(
        filing_lines.select(
            "delivery_id",
            "line_no",
            F.coalesce("description", F.lit("")).alias("description"),
            F.col("account_code").startswith(EXPENSE_CODE_PREFIX).alias("is_expense"),
            is_training.alias("is_training"),
        ).distinct()
    )
    titles = lines.groupBy("description").agg(
        F.count_if(F.col("is_training") & F.col("is_expense")).alias("expense_lines"),
        F.count_if(F.col("is_training") & ~F.col("is_expense")).alias("other_lines"),
    )
    scores = _with_score(materialize(_with_features(titles))).select(
        "description", is_expense(keywords).alias("keyword_match"), "score"
    )
    scored = lookup_join(lines.where(~F.col("is_training")), scores, "description")
    predicted = (F.col("score") >= 0.5).alias("predicted")
    return scored.select(
        "delivery_id", "line_no", "is_expense", "keyword_match", "score", predicted
    )


def held_out_errors() -> dict[str, Column]:
    """Return aggregate expressions for the held-out line count and the model and keyword error rates."""

    def error_rate(prediction_col):
        return F.avg((F.col(prediction_col) != F.col("is_expense")).cast("int"))

    return {
        "held_out_lines": F.count("is_expense"),
        "model_error": error_rate("predicted"),
        "keyword_error": error_rate("keyword_match"),
    }


def _with_features(titles: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower("description"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    # Boundary markers give the first and last words of a title their own bigram features.
    tokenized = titles.withColumn("words", F.concat(F.lit(["^"]), words, F.lit(["$"])))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hashing_tf = HashingTF(
        numFeatures=_FEATURE_SLOTS, binary=True, inputCol="terms", outputCol="features"
    )
    hashed = hashing_tf.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    )
    return hashed.select(*titles.columns, "features")


def _with_score(titles: DataFrame) -> DataFrame:
    label_weights = F.posexplode(F.array("other_lines", "expense_lines")).alias(
        "label", "weight"
    )
    training = titles.select("features", label_weights).where(F.col("weight") > 0)
    if training.isEmpty():
        return titles.withColumn("score", F.lit(0.0))
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=1e-4,
        standardization=False,
        maxIter=25,
    )
    # A freshly fitted model references its session, which cannot be serialized to tasks. Save and reload to drop it.
    model_path = new_folder_path(titles.sparkSession, "title-model")
    estimator.fit(training).write().session(titles.sparkSession).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(titles)
    return scored.withColumn("score", vector_to_array("probability")[1])
