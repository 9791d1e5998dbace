"""Fail-fast validation of job arguments."""

from pyspark.sql import DataFrame


def require_paths(**paths: str | None) -> None:
    """Raise ``ValueError`` if any path is missing, blank or duplicated."""
    missing = [name for name, path in paths.items() if not path or not path.strip()]
    if missing:
        raise ValueError(f"missing or empty path: {', '.join(missing)}")
    if len({path.rstrip("/") for path in paths.values()}) < len(paths):
        raise ValueError(f"these paths must all differ: {', '.join(paths)}")


def require_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing the missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"missing column: {', '.join(missing)} (found {', '.join(df.columns)})"
        )
    return df


def require_positive(**settings: float) -> None:
    """Raise ``ValueError`` if any setting is not strictly positive."""
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")
