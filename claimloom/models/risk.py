"""Binary classifier over numeric features and high-cardinality categorical features.

Providers and codes have too many distinct values for one coefficient each, so they are target encoded. A value's
effect is the mean residual of its labels against the stratum base rate, shrunk towards zero for rare values. Effects
are stored in a table that is joined, never collected, and feed a logistic regression along with the numeric features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from claimloom.functions.columns import translate_code
from claimloom.models.store import ModelFolder
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import checkpoint
from claimloom.sources.tables import LONG, TEXT, Table

# Row counts and residual sums per category value: one out-of-fold entry per fold, then the total over all folds.
EFFECTS = Table(
    "effects",
    dict(
        category=TEXT, value=TEXT, rows=ArrayType(LONG), excess=ArrayType(DoubleType())
    ),
)
_FOLDS = 5

# Smoothing: each effect is computed as if its provider or code had this many extra rows with zero residual.
_SHRINKAGE = 20
# Round fitted parameters, because their last digits depend on task completion order.
_DECIMALS = 4
# Number of score bins used to compute AUC.
_SCORE_STEPS = 10_000


@dataclass(frozen=True)
class RiskModel:
    """Binary classifier configured by input column names. The target is ``label``: 1, 0, or null if not yet known."""

    # The columns that identify an example.
    key: Sequence[str]
    # Non-null, low-cardinality string column. Its positive rates are the model's baseline.
    stratum: str
    # String columns of any cardinality.
    categories: Sequence[str]
    # Numeric or boolean columns; nulls are treated as 0.
    measurements: Sequence[str]
    # String columns of ``details``, a table with any number of rows per key.
    detail_categories: Sequence[str] = ()

    def train(
        self, examples: DataFrame, folder: ModelFolder, details: DataFrame | None = None
    ) -> None:
        """Fit on labelled examples and save the model. Materialize ``examples`` first, as it is read several times."""
        strata = (
            examples.groupBy(self.stratum).agg(F.count("*"), F.sum("label")).collect()
        )
        num_rows, num_positives = (
            sum(stratum[index] for stratum in strata) for index in (1, 2)
        )
        base_rate = (num_positives + 0.5) / (num_rows + 1)
        rates = {
            "overall": base_rate,
            "strata": {
                name: positives / count for name, count, positives in sorted(strata)
            },
        }

        labelled = examples.withColumn(
            "excess", (col("label") - self._stratum_rate(rates)).cast("decimal(8,6)")
        )
        residuals = _explode_categories(labelled, self.categories, *self.key, "excess")
        if self.detail_categories:
            residuals = residuals.unionByName(
                self._detail_values(labelled, details, "excess")
            )
        out_of_fold = [
            when(self._fold != fold, col("excess")) for fold in range(_FOLDS + 1)
        ]
        effects = residuals.groupBy("category", "value").agg(
            array(*map(F.count, out_of_fold)).alias("rows"),
            array(*map(F.sum, out_of_fold)).cast("array<double>").alias("excess"),
        )
        folder.save_table(EFFECTS, effects)

        intercept, weights = math.log(base_rate / (1 - base_rate)), {}
        if 0 < num_positives < num_rows:
            features_df = checkpoint(
                self._with_features(examples, details, rates, folder, training=True)
            )
            vectors = features_df.select(
                "label", array_to_vector(array(*self._features)).alias("features")
            )
            model = LogisticRegression(regParam=2 / num_rows, maxIter=50).fit(vectors)
            intercept, weights = model.intercept, dict(
                zip(self._features, model.coefficients.toArray().tolist())
            )
        weights = {name: round(weight, _DECIMALS) for name, weight in weights.items()}
        folder.save(
            "model",
            {
                "rates": rates,
                "intercept": round(intercept, _DECIMALS),
                "weights": weights,
            },
        )

    def score(
        self, examples: DataFrame, folder: ModelFolder, details: DataFrame | None = None
    ) -> DataFrame:
        """Add the ``probability`` predicted by the saved model. ``label`` is not used."""
        model = folder.load("model")
        log_odds = sum(
            (col(name) * weight for name, weight in model["weights"].items()),
            lit(model["intercept"]),
        )
        features_df = self._with_features(
            examples, details, model["rates"], folder, training=False
        )
        return features_df.withColumn("probability", 1 / (1 + exp(-log_odds)))

    @property
    def _fold(self) -> Column:
        return pmod(F.hash(*self.key), lit(_FOLDS))

    @property
    def _features(self) -> list[str]:
        effect_cols = (f"{name}_effect" for name in self.categories)
        return ["stratum_rate", *self.measurements, *effect_cols, *self._detail_effects]

    @property
    def _detail_effects(self) -> dict[str, Column]:
        """Max and mean effect over an example's detail rows. Decimals make the sum independent of row order."""
        effect = col("effect").cast("decimal(8,6)")
        return {
            f"{name}_{agg_fn.__name__}": agg_fn(
                when(col("category") == name, effect)
            ).cast("double")
            for name in self.detail_categories
            for agg_fn in (F.max, avg)
        }

    def _detail_values(
        self, examples: DataFrame, details: DataFrame, *columns: str
    ) -> DataFrame:
        """Return the distinct detail category values per example, joined to the example's ``columns``."""
        values = _explode_categories(
            details, self.detail_categories, *self.key
        ).distinct()
        return lookup_join(
            values, examples.select(*self.key, *columns), self.key, "inner"
        )

    def _stratum_rate(self, rates: dict) -> Column:
        base_rate = lit(rates["overall"])
        return (
            coalesce(translate_code(self.stratum, rates["strata"]), base_rate)
            if rates["strata"]
            else base_rate
        )

    def _with_features(
        self,
        examples: DataFrame,
        details: DataFrame | None,
        rates: dict,
        folder: ModelFolder,
        training: bool,
    ) -> DataFrame:
        numeric_features = {
            name: coalesce(col(name).cast("double"), lit(0.0))
            for name in self.measurements
        }
        df = examples.withColumns(
            {**numeric_features, "stratum_rate": self._stratum_rate(rates)}
        )
        # Use out-of-fold effects in training to avoid target leakage, since a row's own label is unavailable at
        # scoring time. Leave-one-out encoding would still leak the label, so the whole fold is excluded.
        fold = self._fold if training else _FOLDS
        effect = coalesce(
            F.round(col("excess")[fold] / (col("rows")[fold] + _SHRINKAGE), 6), lit(0.0)
        )
        effects = folder.load_table(EFFECTS)
        for name in self.categories:
            lookup_df = effects.filter(col("category") == name).select(
                col("value").alias(name), "rows", "excess"
            )
            df = (
                lookup_join(df, lookup_df, name)
                .withColumn(f"{name}_effect", effect)
                .drop("rows", "excess")
            )
        if not self.detail_categories:
            return df
        detail_features = (
            lookup_join(
                self._detail_values(examples, details), effects, ["category", "value"]
            )
            .withColumn("effect", effect)
            .groupBy(*self.key)
            .agg(
                *(
                    agg_expr.alias(name)
                    for name, agg_expr in self._detail_effects.items()
                )
            )
        )
        return df.join(detail_features, list(self.key), "left").fillna(
            0.0, list(self._detail_effects)
        )


def _explode_categories(
    df: DataFrame, categories: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    category_map = create_map(
        *(expr for name in categories for expr in (lit(name), col(name)))
    )
    return df.select(
        explode(category_map).alias("category", "value"), *passthrough_cols
    ).dropna(subset="value")


def evaluate_auc(scored: DataFrame) -> dict:
    """Compute ROC AUC over the labelled rows, for both the model and the stratum-rate baseline."""
    score_bin = F.round(col("probability") * _SCORE_STEPS).alias("step")
    bin_counts = (
        scored.dropna(subset="label")
        .groupBy(score_bin, "stratum_rate", "label")
        .count()
        .collect()
    )
    return {
        "labelled_rows": sum(row["count"] for row in bin_counts),
        "auc": _area_under_curve(bin_counts, "step"),
        "baseline_auc": _area_under_curve(bin_counts, "stratum_rate"),
    }


def _area_under_curve(bin_counts: list, score_col: str) -> float | None:
    """Compute AUC from a score histogram, as the probability that a positive outranks a negative. Ties count half."""
    histogram: dict[float, list[int]] = {}
    for row in bin_counts:
        histogram.setdefault(row[score_col], [0, 0])[row["label"]] += row["count"]
    concordant_pairs = negatives_below = total_positives = 0
    for _, (negatives, positives) in sorted(histogram.items()):
        concordant_pairs += positives * (negatives_below + negatives / 2)
        negatives_below += negatives
        total_positives += positives
    return (
        concordant_pairs / (total_positives * negatives_below)
        if total_positives and negatives_below
        else None
    )
