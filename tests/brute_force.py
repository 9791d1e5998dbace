"""Brute-force reference implementations of the library's batch algorithms."""

import math
import re
from collections.abc import Mapping, Sequence

Logits = Mapping[tuple[int, int], float]


def tokenize(text: str, vocabulary: Mapping[str, int]) -> list[tuple[int, int]]:
    """Return the id and start offset of each token, using greedy longest-match tokenization."""
    tokens, offset = [], 0
    while offset < len(text):
        piece = max(
            (piece for piece in vocabulary if text.startswith(piece, offset)),
            key=len,
            default=text[offset],
        )
        tokens.append((vocabulary.get(piece, 1), offset))
        offset += len(piece)
    return tokens


def pack(lengths: Sequence[int], capacity: int) -> list[int]:
    """Return the pack id for each length, using best-fit bin packing in input order."""
    pack_sizes, pack_ids = [], []
    for length in lengths:
        candidates = [
            pack_id
            for pack_id, size in enumerate(pack_sizes)
            if size + length <= capacity
        ]
        pack_ids.append(
            max(candidates, key=pack_sizes.__getitem__, default=len(pack_sizes))
        )
        pack_sizes += [0] * (pack_ids[-1] == len(pack_sizes))
        pack_sizes[pack_ids[-1]] += length
    return pack_ids


def losses(
    token_ids: Sequence[int], logits: Logits, vocabulary: Sequence[int]
) -> list[float]:
    """Return the negative log-probability of each token given the previous token."""
    return [
        math.log(sum(math.exp(logits.get((prev, other), 0)) for other in vocabulary))
        - logits.get((prev, token), 0)
        for prev, token in zip(token_ids, token_ids[1:])
    ]


def choices(
    prev_token: int,
    logits: Logits,
    vocabulary: Sequence[int],
    temperature: float,
    top_p: float,
) -> dict[int, float]:
    """Return the top-p (nucleus) sampling distribution for the token after `prev_token`."""
    weights = {
        token: math.exp(logits.get((prev_token, token), 0) / temperature)
        for token in vocabulary
    }
    nucleus, cumulative_weight, threshold = (
        {},
        0.0,
        (top_p - 1e-9) * sum(weights.values()),
    )
    for token in sorted(weights, key=lambda token: (-weights[token], token)):
        if cumulative_weight >= threshold:
            break
        nucleus[token] = weights[token]
        cumulative_weight += weights[token]
    return {token: weight / cumulative_weight for token, weight in nucleus.items()}


def csv_records(content: str) -> list[tuple]:
    """`line_no, status, question, answer` of a file's records, by reading it from start to end."""
    field = r'"(?:[^"]|"")*+"|[^,"\r\n]*+'
    record_re = re.compile(rf"((?:{field})(?:,(?:{field}))*)\r?\n")
    pair_re = re.compile(f"({field}),({field})")
    content = content.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    offset = 0
    line_no = 1
    records = []
    while offset < len(content):
        match = record_re.match(content, offset)
        end, fields = (
            (match.end(), pair_re.fullmatch(match[1]))
            if match
            else (content.index("\n", offset) + 1, None)
        )
        if (
            fields
            and match[1].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
            != "question,answer"
        ):
            texts = [
                text[1:-1].replace('""', '"') if text.startswith('"') else text
                for text in fields.groups()
            ]
            records.append((line_no, "ok", *[text or None for text in texts]))
        elif not fields and (not match or match[1]):
            records.append((line_no, "bad", None, None))
        offset, line_no = end, line_no + content.count("\n", offset, end)
    return records
