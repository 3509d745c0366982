"""Persist fitted models between runs."""

from collections.abc import Callable

from pyspark.ml import PipelineModel

from tallyworks.sources.storage import Location


def load_or_fit(
    folder: Location, fit: Callable[[], PipelineModel | None], retrain: bool
) -> PipelineModel | None:
    """Load the model from ``folder``, fitting and saving it first if it is missing or ``retrain`` is set.

    Returns None if ``fit`` does, which means there is no training data. A newly fitted model is also reloaded,
    so every run scores with the same persisted model, without its training summary.
    """
    marker = folder / "_SAVED"
    if retrain or not marker.exists():
        model = fit()
        if model is None:
            return None
        model.write().overwrite().save(folder.path)
        marker.write_text()
    return PipelineModel.load(folder.path)
