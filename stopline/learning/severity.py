"""Severity imputation, so that records without a severity can still appear on the dashboard.

The model is additive. Starting from the midpoint of the scale, each term fits the mean residual of
the preceding terms, shrunk toward 0 when data is sparse. Effects are stored as DataFrames rather
than in-memory arrays, so they scale to any number of locations. Unseen values have no effect.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    hour,
    least,
    lit,
    rint,
    xxhash64,
)

from stopline.operators.cleaning import MAX_SEVERITY, MIN_SEVERITY, has_valid_severity
from stopline.operators.hints import with_join_hint
from stopline.sources.workspace import materialize

# Ordered from general to specific: violation and vehicle type, hour per violation type, location.
GENERAL_TERMS = (
    ("violation_type",),
    ("violation_type", "vehicle_type"),
    ("violation_type", "hour_of_day"),
)
TERMS = (*GENERAL_TERMS, ("location",))
SEVERITY_MIDPOINT = (MIN_SEVERITY + MAX_SEVERITY) / 2
# Pseudo-count, in records, of the prior that shrinks each effect toward 0.
EFFECT_PRIOR = 10
# Round effects to this many decimals to mask floating-point differences from summation order.
DECIMALS = 6


@dataclass(frozen=True)
class SeverityModel:
    """An additive model with one effects table per fitted term, in the order of TERMS."""

    effects: tuple[DataFrame, ...] = ()

    @classmethod
    def learn(cls, labeled_df: DataFrame) -> "SeverityModel":
        """Fit on records with a severity, in one pass for general terms and one for locations."""
        train_df = labeled_df.withColumns(
            {"hour_of_day": hour("ts"), "records": lit(1)}
        )
        features = sorted({name for term in GENERAL_TERMS for name in term})
        sums = [F.sum(name).alias(name) for name in ("records", "severity")]
        aggregated_df = materialize(train_df.groupBy(*features).agg(*sums))

        residual_sum = F.sum(col("severity") - col("records") * col("estimate"))
        effect = F.round(residual_sum / (F.sum("records") + EFFECT_PRIOR), DECIMALS)
        model = cls()
        for term in TERMS:
            estimated_df = model._estimate(
                aggregated_df if term in GENERAL_TERMS else train_df
            )
            effects = materialize(
                estimated_df.groupBy(_hash_term_key(term)).agg(effect.alias("effect"))
            )
            model = cls((*model.effects, with_join_hint(effects)))
        return model

    def predict(self, records: DataFrame) -> DataFrame:
        """Add `predicted_severity`, rounded and clamped to the valid severity range."""
        estimated_df = self._estimate(records.withColumn("hour_of_day", hour("ts")))
        clamped = least(
            greatest(rint("estimate"), lit(MIN_SEVERITY)), lit(MAX_SEVERITY)
        )
        return estimated_df.select(
            *records.columns, clamped.cast("int").alias("predicted_severity")
        )

    def _estimate(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("estimate", lit(SEVERITY_MIDPOINT))
        for term, effects in zip(TERMS, self.effects):
            df = (
                df.select("*", _hash_term_key(term))
                .join(effects, "term", "left")
                .withColumn("estimate", col("estimate") + coalesce("effect", lit(0.0)))
                .drop("term", "effect")
            )
        return df


def predict_severity(records: DataFrame, train_before: date) -> DataFrame:
    """Train on records with a valid severity received before `train_before`; predict the rest."""
    is_training = coalesce(
        has_valid_severity() & (col("received_at") < train_before), lit(False)
    )
    return SeverityModel.learn(records.filter(is_training)).predict(
        records.filter(~is_training)
    )


def _hash_term_key(term: tuple[str, ...]) -> Column:
    """Hash the term's columns into a fixed-width, null-safe join key."""
    return xxhash64(*term).alias("term")
