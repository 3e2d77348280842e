"""Online linear regression over a stream of records, without rereading earlier batches."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon.aviation import RECORDS_SCHEMA, REGRESSION_CAPS, REGRESSION_FEATURES
from skyreckon.operators import regression
from skyreckon.operators.filters import filter_caps
from skyreckon.operators.regression import LinearModel
from skyreckon.plans.injury_model import TARGET
from skyreckon.runtime import cached, create_local_dataframe
from skyreckon.sources.stored import StoredTable
from skyreckon.streaming.job import StreamJob

_BATCH_METRICS_SCHEMA = (
    "batch_no bigint, n bigint, bias double, rmse double, mae double, r2 double"
)


class InjuryRegression(StreamJob):
    """Updates an OLS model each batch to match a full fit on all records so far within ``caps``.

    The state is the model's means and scatter matrix, so its size is independent of the row count.
    Each batch is evaluated before it is used for training, so ``errors`` tracks out-of-sample
    performance and reveals drift.
    """

    reads = RECORDS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        caps: Mapping[str, float] = REGRESSION_CAPS,
    ):
        self.table = StoredTable(spark, f"{output_dir}/model", "model string")
        self.errors = StoredTable(spark, f"{output_dir}/errors", _BATCH_METRICS_SCHEMA)
        self.caps = caps

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_caps(stream_df, self.caps).select(*REGRESSION_FEATURES, TARGET)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_model = self.model(before=batch_id)
        with cached(batch_df) as records_df:
            if previous_model.fit:
                eval_df = records_df.withColumn(
                    "batch_no", F.lit(batch_id).cast("bigint")
                )
                self.errors.add(
                    regression.ols_evaluate(eval_df, previous_model, ["batch_no"]),
                    batch_id,
                )
            model_json = json.dumps(
                regression.ols_update(records_df, previous_model).to_dict()
            )
        state_df = create_local_dataframe(
            self.table.spark, [(model_json,)], self.table.schema
        )
        self.table.replace(state_df.coalesce(1), batch_id)

    def model(self, before: int | None = None) -> LinearModel:
        """Return the latest model, or the last one saved before the given batch ID."""
        if model_row := self.table.read(before).first():
            return LinearModel.from_dict(json.loads(model_row.model))
        return LinearModel(tuple(REGRESSION_FEATURES), TARGET, None)

    def result(self) -> DataFrame:
        """Return the current coefficients and goodness-of-fit metrics."""
        return regression.ols_coefficients(self.table.spark, self.model())
