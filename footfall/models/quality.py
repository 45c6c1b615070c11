"""Write and read a model's holdout evaluation metrics."""

import json
import logging

from pyspark.sql import SparkSession

from footfall import fs

log = logging.getLogger(__name__)


def report_metrics(spark: SparkSession, output_dir: str, metrics: dict) -> None:
    """Log ``metrics`` and write them to ``quality.json`` in the model's output directory."""
    log.info("Quality of the model in %s: %s", output_dir, metrics)
    fs.write_text(
        spark, f"{output_dir}/quality.json", json.dumps(metrics, indent=2) + "\n"
    )


def read_metrics(spark: SparkSession, output_dir: str) -> dict:
    return json.loads(fs.read_text(spark, f"{output_dir}/quality.json"))
