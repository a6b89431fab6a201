"""Versioned model storage, with one `<target>/models/<name>/<version>/` folder per training run."""

from pyspark.sql import SparkSession

from starmart.storage import files

# Written last as a commit marker, so a folder without this file is from an incomplete training run.
MODEL_FILE = "model.json"


def new_model_folder(spark: SparkSession, target_dir: str, name: str) -> str:
    """Return the folder path for the next version of a model."""
    return f"{target_dir}/models/{name}/{max(_list_model_versions(spark, target_dir, name), default=0) + 1}"


def latest_model_folder(spark: SparkSession, target_dir: str, name: str) -> str:
    """Return the folder path of the latest complete version of a model."""
    for version in sorted(_list_model_versions(spark, target_dir, name), reverse=True):
        model_dir = f"{target_dir}/models/{name}/{version}"
        if files.exists(spark, f"{model_dir}/{MODEL_FILE}"):
            return model_dir
    raise FileNotFoundError(f"no {name} model has been fitted in {target_dir}")


def _list_model_versions(spark: SparkSession, target_dir: str, name: str) -> list[int]:
    return [
        int(version)
        for version in files.list_names(spark, f"{target_dir}/models/{name}")
    ]
