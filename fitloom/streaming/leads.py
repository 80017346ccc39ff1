"""New campaign leads scored as they arrive with a deposit model fitted beforehand."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from fitloom.functions.checks import all_present
from fitloom.plans.deposit import deposit_spec, score_leads
from fitloom.sources.tables import BANK_LEADS_SCHEMA
from fitloom.streaming import run_until_caught_up


def score_arriving_leads(
    spark: SparkSession,
    model: PipelineModel,
    landing_dir: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Score each distinct lead row once (exact repeats skipped); rows with a
    missing numeric input are not scored. Appends id, probability, prediction."""
    reader = spark.readStream.schema(BANK_LEADS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    leads = reader.parquet(landing_dir).dropDuplicates().where(all_present(deposit_spec().numeric))
    writer = score_leads(model, leads).writeStream.format("parquet").outputMode("append")
    run_until_caught_up(writer.option("checkpointLocation", checkpoint), target)
