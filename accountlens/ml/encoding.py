"""Min-max scale and one-hot encode feature columns into a feature vector."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel for nulls in the vector. It is outside the [0, 1] range, so a tree can split on it.
MISSING_VALUE = -1.0

# Categories are collected to the driver and each becomes a feature. This limit guards against
# high-cardinality columns such as IDs.
MAX_CATEGORIES = 100_000


class FeatureEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Min-max scales numeric columns and one-hot encodes categorical ones into ``features``.

    Unlike Spark's ``MinMaxScaler``, it clips values to the fitted range, maps a constant column to
    0 and accepts nulls. The first category of each column is dropped, and unseen ones are ignored.
    """

    def __init__(self):
        super().__init__()
        self.ranges = Param(
            self, "ranges", "each numeric column with its least and greatest value"
        )
        self.indicators = Param(
            self, "indicators", "each 0/1 feature with its column and value"
        )

    @classmethod
    def fitted_on(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Mapping[str, str]
    ) -> "FeatureEncoder":
        """Fit an encoder on the numeric ranges and categories in ``df``.

        ``categorical`` maps each categorical column to its feature name prefix. Raises
        ``ValueError`` if those columns have more than ``MAX_CATEGORIES`` categories in total.
        """
        bounds = df.selectExpr(
            *(
                f"array(double(min(`{name}`)), double(max(`{name}`)))"
                for name in numeric
            )
        ).first()
        unpivoted = df.unpivot([], list(categorical), "name", "value")
        categories = unpivoted.dropna().distinct().take(MAX_CATEGORIES + 1)
        if len(categories) > MAX_CATEGORIES:
            raise ValueError(
                f"{list(categorical)} have over {MAX_CATEGORIES} categories to encode"
            )
        indicators = [
            [f"{prefix}_{value}", name, value]
            for name, prefix in categorical.items()
            for value in sorted(row.value for row in categories if row.name == name)[1:]
        ]
        encoder = cls()
        encoder.set(
            encoder.ranges, [[name, *min_max] for name, min_max in zip(numeric, bounds)]
        )
        encoder.set(encoder.indicators, indicators)
        return encoder

    def feature_names(self) -> list[str]:
        """Return the encoded feature names, in vector order."""
        features = self.getOrDefault(self.ranges) + self.getOrDefault(self.indicators)
        return [name for name, _, _ in features]

    def feature_values(self) -> list[Column]:
        """Return the encoded feature columns, in vector order. Numeric nulls are preserved."""
        scaled = [
            _scale(*column_range) for column_range in self.getOrDefault(self.ranges)
        ]
        return scaled + [
            F.col(column).eqNullSafe(value).cast("double")
            for _, column, value in self.getOrDefault(self.indicators)
        ]

    def source_columns(self) -> list[str]:
        """Return the source column of each encoded feature, in vector order."""
        numeric = [name for name, _, _ in self.getOrDefault(self.ranges)]
        return numeric + [column for _, column, _ in self.getOrDefault(self.indicators)]

    def model_inputs(self) -> list[Column]:
        """Return the vector elements, with nulls replaced by ``MISSING_VALUE``."""
        return [
            F.coalesce(value, F.lit(MISSING_VALUE)) for value in self.feature_values()
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = self.model_inputs()
        vector = array_to_vector(F.array(*values))
        metadata = {"ml_attr": {"num_attrs": len(values)}}
        return dataset.select("*", vector.alias("features", metadata=metadata))


def _scale(name: str, low: float | None, high: float | None) -> Column:
    value = F.col(name).cast("double")
    if low == high:
        return F.when(value.isNotNull(), 0.0)
    scaled = (value - low) / (high - low)
    return F.when(value <= low, 0.0).when(value >= high, 1.0).otherwise(scaled)
