"""A toy model with a 12-token vocabulary, small enough to verify by hand, and synthetic test requests."""

import numpy as np
from pyspark.sql import SparkSession

from tests.helpers import frame
from tests.odd_rows import NOON
from tuneloom.functions.chat import ChatTemplate
from tuneloom.models.function_model import ForwardFn
from tuneloom.models.table_model import TableModel
from tuneloom.models.tokenizers import VocabularyTokenizer
from tuneloom.operators.generation import SamplingSettings
from tuneloom.sources.tables import SCHEMAS

PIECES = ["_", "?", ";", "assistant", *"abcdefg", ":"]
TOKENS = list(range(len(PIECES)))
STOP, COLON = PIECES.index(";"), PIECES.index(":")
# Covers ties, an explicit zero, negative logits, empty and dense contexts, and an out-of-vocabulary next token.
LOGITS = {
    **{
        (COLON, token): logit
        for token, logit in [(4, 1.0), (9, 1.0), (6, 0.0), (0, -2.0), (99, 5.0)]
    },
    **{(4, token): -1.0 - token / 7 for token in TOKENS},
    (9, STOP): 2.5,
    (5, 5): 30.0,
}
TOKENIZER = VocabularyTokenizer(dict(zip(PIECES, TOKENS)), special_ids=[0, 1, STOP])
TEMPLATE = ChatTemplate(begin="", header_open="", header_close=":", end_of_turn=";")
SAMPLING = SamplingSettings(max_new_tokens=20, template=TEMPLATE)
VOCABULARY = [(token, piece, token <= STOP) for token, piece in enumerate(PIECES)]


def table_model(
    spark: SparkSession, logits: dict[tuple[int, int], float] = LOGITS
) -> TableModel:
    weights = [("toy", *pair, logit) for pair, logit in logits.items()]
    return TableModel(
        frame(spark, weights, SCHEMAS["model_weights"]),
        frame(spark, VOCABULARY, SCHEMAS["token_vocab"]),
    )


def make_dense_forward() -> ForwardFn:
    dense_logits = np.array(
        [
            [LOGITS.get((prev_token, token), 0.0) for token in TOKENS]
            for prev_token in TOKENS
        ]
    )
    return lambda ids, mask, output_positions: dense_logits[ids[output_positions]]


def request(
    request_id: int, user_input: str | None = "abc", limit: int | None = None
) -> tuple:
    return request_id, NOON, None, user_input, limit
