"""Generate synthetic labelled training strings for an unlabelled corpus."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, split, xxhash64

from tuneloom.functions.columns import column
from tuneloom.llm.secrets.code_words import CODE_WORDS
from tuneloom.validation import require_positive

# Alphabets used by keys and tokens: hexadecimal, base32, base36, base62, and standard and URL-safe base64.
_KEY_ALPHABETS = [
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
]
# Acronyms that stay uppercase in camel-case identifiers.
_ACRONYMS = (
    "API CPU CSS CSV DB DNS HTML HTTP ID IO JSON PDF SQL SSL TCP UI URL UTF XML".split()
)


def labelled_samples(
    docs: DataFrame,
    n_samples: int = 20_000,
    max_docs: int = 2_000,
    max_words: int = 20_000,
    seed: int = 0,
    text_column: str = "text",
) -> DataFrame:
    """Generate `n_samples` random strings and `n_samples` ordinary identifiers as (`text`, `is_random`) rows.

    Identifiers are built from programming vocabulary and up to `max_words` words sampled from about `max_docs`
    documents, so that long words in the corpus's languages are not misclassified as keys.
    """
    require_positive(n_samples=n_samples, max_docs=max_docs, max_words=max_words)
    rng = random.Random(seed)
    text = column(text_column)
    sampled_docs = docs.filter(
        pmod(xxhash64(lit(seed), text), max(docs.count(), 1)) < max_docs
    )
    words = sampled_docs.select(explode(split(text, "[^A-Za-z0-9+/]+")).alias("word"))
    words = words.filter(col("word").rlike("^[A-Z]?[a-z]{2,40}$")).distinct()
    corpus_words = (
        words.orderBy(xxhash64("word"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .to_pylist()
    )

    vocabularies = [corpus_words or CODE_WORDS, CODE_WORDS]
    identifiers = [
        _generate_identifier(rng, rng.choice(vocabularies)) for _ in range(n_samples)
    ]
    keys = [
        "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 48)))
        for _ in range(n_samples)
    ]
    table = pa.table(
        {
            "text": identifiers + keys,
            "is_random": [False] * n_samples + [True] * n_samples,
        }
    )
    return docs.sparkSession.createDataFrame(table)


def _generate_identifier(rng: random.Random, vocabulary: list[str]) -> str:
    """Generate a placeholder key or an identifier in a common case style, sometimes with a version or year."""
    if rng.random() < 0.05:
        filler = rng.choice("xX0" * 10 + string.ascii_letters + string.digits)
        return rng.choice(["", "-"]).join([filler * rng.randint(4, 8)] * 4)
    casing = rng.choice(
        [str.lower, str.lower, str.capitalize, str.capitalize, str.upper]
    )
    parts = [casing(word) for word in rng.choices(vocabulary, k=rng.randint(2, 5))]
    if casing is str.capitalize and rng.random() < 0.5:
        parts[0] = parts[0].lower()
    if casing is str.capitalize and rng.random() < 0.15:
        parts.insert(rng.randint(0, len(parts)), rng.choice(_ACRONYMS))
    if rng.random() < 0.2:
        number = rng.choice(
            [
                f"v{rng.randint(1, 9)}",
                str(rng.randint(0, 256)),
                str(rng.randint(1990, 2030)),
            ]
        )
        parts.insert(rng.randint(1, len(parts)), number)
    return rng.choice(["", "", "_", "_", "-", "/"]).join(parts)
