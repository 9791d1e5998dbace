"""Save and load a small model's arrays on any filesystem that Spark can access."""

import io

import numpy as np
from pyspark.sql import SparkSession

from tuneloom.runtime import files
from tuneloom.sources.versions import VersionedOutput

_FILE_NAME = "model.npz"


def save_arrays(spark: SparkSession, path: str, **arrays: np.typing.ArrayLike) -> str:
    """Publish the arrays at `path`, replacing any previous version, and return the published path."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    output = VersionedOutput(spark, path)
    return output.publish(
        lambda folder: files.create_file(
            spark, f"{folder}/{_FILE_NAME}", buffer.getvalue()
        )
    )


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(files.read_bytes(spark, f"{path}/{_FILE_NAME}"))))
