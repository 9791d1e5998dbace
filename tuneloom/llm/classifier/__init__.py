"""Document quality classification with a naive Bayes SVM (NBSVM; Wang and Manning, 2012)."""

from tuneloom.llm.classifier.features import NGrams
from tuneloom.llm.classifier.model import (
    THRESHOLD,
    Classifier,
    drop_low_scores,
    score_documents,
)
from tuneloom.llm.classifier.training import (
    Training,
    is_held_out,
    train_classifier,
    with_labels,
)

__all__ = [
    "THRESHOLD",
    "Classifier",
    "NGrams",
    "Training",
    "drop_low_scores",
    "is_held_out",
    "score_documents",
    "train_classifier",
    "with_labels",
]
