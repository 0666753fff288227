"""Cut lineage between the steps of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from voltaic.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and reread from the shared checkpoint folder.

    Later steps neither repeat the work nor depend on an executor that may be
    lost. Parquet takes about half the space of a checkpoint of rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
