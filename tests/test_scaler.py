"""The min-max scaling agrees with MLlib's MinMaxScaler, which fits and
rescales one-element vectors to [0, w] for property value and [-w, 0],
taken as absolute values, for the lower-is-better indicators."""

from __future__ import annotations

from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from civicrank.operators.score import add_points, default_indicators
from civicrank.plans import areas


def test_points_match_minmax_scaler(spark, sf01):
    indicators = areas.area_indicators(spark, sf01)
    ours = add_points(indicators).select("zip", "borough", *[i.points_column for i in default_indicators()])
    theirs = indicators
    for ind in default_indicators():
        vec, scaled = f"{ind.column}_vec", f"{ind.column}_scaled"
        theirs = VectorAssembler(inputCols=[ind.column], outputCol=vec).transform(
            theirs.withColumn(ind.column, F.col(ind.column).cast("double"))
        )
        lo, hi = (0.0, ind.weight) if ind.higher_is_better else (-ind.weight, 0.0)
        model = MinMaxScaler(inputCol=vec, outputCol=scaled, min=lo, max=hi).fit(theirs)
        theirs = model.transform(theirs).withColumn(
            f"ml_{ind.points_column}", F.abs(vector_to_array(F.col(scaled))[0])
        )
    joined = ours.join(theirs, ["zip", "borough"]).collect()
    assert len(joined) == indicators.count() > 1
    for row in joined:
        for ind in default_indicators():
            assert abs(row[ind.points_column] - row[f"ml_{ind.points_column}"]) < 1e-9
