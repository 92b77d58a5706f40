"""Alert scoring with a tree forest, and input validation for stored features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasflow.functions.forest import Forest
from rasflow.schemas import FEATURES


def score(df: DataFrame, forest: Forest, keep: list[str] | None = None) -> DataFrame:
    """Add ``p_alert`` and ``label`` from the 30 feature columns.

    The leaf sum is computed once in its own projection and then read twice.
    """
    keep = keep if keep is not None else [c for c in df.columns]
    staged = df.select((F.struct(*[F.col(c) for c in keep]) if keep else F.lit(0)).alias("_keep"),
                       forest.leaf_sum().alias("_leaf_sum"))
    n = float(forest.n_trees)
    # No sum (NaN, which Arrow hands over as null) means some tree could not
    # be walked for the row: no score.
    ok = F.col("_leaf_sum").isNotNull() & ~F.isnan(F.col("_leaf_sum"))
    return staged.select(
        *[F.col("_keep")[c].alias(c) for c in keep],
        F.when(ok, F.col("_leaf_sum") / F.lit(n)).alias("p_alert"),
        F.when(ok, F.when(F.col("_leaf_sum") > F.lit(n / 2.0), F.lit("Alert"))
               .otherwise(F.lit("Non-alert"))).alias("label"),
    )


def stored_feature_inputs(df: DataFrame) -> DataFrame:
    """Stored feature records under the model's names (``eventID`` is ``eventId``)."""
    return df.withColumnRenamed("eventID", "eventId")


def null_features(cols: list[str] = FEATURES):
    """Array of the names of null features, in model order."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())


def validate_features(df: DataFrame) -> DataFrame:
    """Add ``valid`` and ``bad_columns`` (null feature names, model order)."""
    staged = df.withColumn("bad_columns", null_features())
    return staged.withColumn("valid", F.size("bad_columns") == 0)


def score_guarded(df: DataFrame, forest: Forest, keep: list[str]) -> DataFrame:
    """Score rows whose 30 inputs are all present; others get null score and label."""
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    scored = score(df.withColumn("_complete", complete), forest, keep + ["_complete"])
    return scored.select(
        *keep,
        F.when(F.col("_complete"), F.col("p_alert")).alias("p_alert"),
        F.when(F.col("_complete"), F.col("label")).alias("label"),
    )
