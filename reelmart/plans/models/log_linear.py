"""Log-linear regression with one multiplicative factor per categorical value."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.sources.scratch import materialize, scratch_scope

# Maximum feature count for the single-pass normal equation solver, whose memory use is quadratic.
# Larger models use the sparse iterative L-BFGS solver, which converges to the same minimum.
ONE_PASS_FACTORS = 1500

_MAX_VOCAB_SIZE = 2**31 - 1

# Regularisation shrinks each factor toward 1 with the weight of about this many average samples.
PRIOR_OBSERVATIONS = 2.0


def _with_tokens(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    token_exprs = ", ".join(
        f"concat_ws('=', '{name}', string({name}))" for name in attributes
    )
    return df.selectExpr("*", f"array({token_exprs}) AS tokens")


@dataclass(frozen=True)
class LogLinearModel:
    """Ridge regression of a log-scale label on categorical attributes and numeric trends.

    Every category seen in training, including null, gets a factor. Unseen ones have no effect.
    """

    attributes: Sequence[str]
    fitted: PipelineModel | None
    lowest: float
    highest: float

    @classmethod
    @scratch_scope()
    def fit(
        cls, df: DataFrame, attributes: Sequence[str], trends: Sequence[str] = ()
    ) -> LogLinearModel:
        """Fit the model to the ``label`` column, using ``weight`` as the sample weight."""
        tokenized = _with_tokens(df, attributes).select(
            "tokens", *trends, "label", "weight"
        )
        training = materialize(tokenized, "training")
        min_label, max_label, total_weight = training.selectExpr(
            "coalesce(min(label), 0)", "coalesce(max(label), 0)", "sum(weight)"
        ).first()
        if min_label == max_label:
            return cls(attributes, None, min_label, max_label)
        stages = [
            CountVectorizer(
                inputCol="tokens", outputCol="values", vocabSize=_MAX_VOCAB_SIZE
            ),
            VectorAssembler(inputCols=["values", *trends], outputCol="features"),
        ]
        encoder = Pipeline(stages=stages).fit(training)
        encoded = encoder.transform(training)
        num_features = encoded.schema["features"].metadata["ml_attr"]["num_attrs"]
        ridge = LinearRegression(
            solver="normal" if num_features <= ONE_PASS_FACTORS else "l-bfgs",
            maxIter=1000,
            weightCol="weight",
            regParam=PRIOR_OBSERVATIONS / total_weight,
            standardization=False,
        )
        return cls(
            attributes,
            PipelineModel([encoder, ridge.fit(encoded)]),
            min_label,
            max_label,
        )

    def with_prediction(self, df: DataFrame) -> DataFrame:
        """Add a log-scale ``prediction`` column, clipped to the range of the training labels."""
        if self.fitted is None:
            return df.withColumn("prediction", F.lit(self.lowest))
        scored = self.fitted.transform(_with_tokens(df, self.attributes))
        clip_expr = f"least(greatest(prediction, {self.lowest}D), {self.highest}D) AS prediction"
        return scored.selectExpr(*df.columns, clip_expr)
