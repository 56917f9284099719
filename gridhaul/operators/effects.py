"""Regression on categorical features, trained with aggregations and scored with joins.

The prediction is the global mean plus one effect per *level*, a set of feature columns. Each level
is fitted to the mean residual of the preceding levels, shrunk towards zero for categories with few
rows. A category unseen in training has no effect, so its prediction falls back on coarser levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, zeroifnull

from gridhaul.operators.groups import lookup, union_all
from gridhaul.workspace import stage

# Shrinkage strength: each effect is estimated as if this many extra rows had a zero residual.
PRIOR_ROWS = 3

Levels = Sequence[Sequence[str]]


@dataclass(frozen=True)
class EffectsModel:
    """Additive effects model. Without training data, `mean` is None and all predictions are null."""

    levels: Levels
    mean: float | None
    effects: Sequence[DataFrame]

    @classmethod
    def fit(cls, df: DataFrame, target_col: str, levels: Levels) -> "EffectsModel":
        """Fit the model on counts and sums per feature combination, aggregated in a single pass."""
        features = dict.fromkeys(name for level in levels for name in level)
        aggregations = [
            count(target_col).alias("_rows"),
            F.sum(target_col).alias("_total"),
        ]
        aggregated = stage(df.groupBy(*features).agg(*aggregations))
        mean = aggregated.select(try_divide(F.sum("_total"), F.sum("_rows"))).first()[0]
        effect = expr(
            f"sum(_total - _rows * prediction) / (sum(_rows) + {PRIOR_ROWS}) AS effect"
        )
        effects: list[DataFrame] = []
        for level in levels:
            partial_model = cls(levels[: len(effects)], mean, effects)
            effects.append(
                stage(partial_model.predict(aggregated).groupBy(*level).agg(effect))
            )
        return cls(levels, mean, effects)

    @classmethod
    def from_table(cls, table: DataFrame, levels: Levels) -> "EffectsModel":
        """Restore a model that was saved with `to_table`."""
        mean = table.where("level = 0").first().effect
        effects = [
            table.where(col("level") == level_number).select(*level, "effect")
            for level_number, level in enumerate(levels, start=1)
        ]
        return cls(levels, mean, effects)

    def to_table(self) -> DataFrame:
        """Return all parameters as one table: the mean at ``level`` 0 and the effects from 1 on."""
        single_row = self.effects[0].sparkSession.range(1, numPartitions=1)
        param_dfs = [
            single_row.select(lit(self.mean).cast("double").alias("effect")),
            *self.effects,
        ]
        return union_all(
            df.withColumn("level", lit(i)) for i, df in enumerate(param_dfs)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        df = df.withColumn("prediction", lit(self.mean).cast("double"))
        adjusted = col("prediction") + zeroifnull("effect")
        for level, effects in zip(self.levels, self.effects, strict=True):
            df = (
                lookup(df, effects, level)
                .withColumn("prediction", adjusted)
                .drop("effect")
            )
        return df
