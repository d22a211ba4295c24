"""Generate training examples by inserting synthetic PII and hard negatives among words from an unlabelled corpus."""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.pii_spans import (
    CUES,
    KINDS,
    NON_PII_CUES,
    iban_remainder,
    luhn_remainder,
)

# Placeholders: # is any digit, N a digit from 2 to 9, X a hexadecimal digit, L an uppercase letter and W a word.
_FORMATS = {
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "N## N## ####",
        "+1 (N##) N##-####",
        "+1-N##-N##-####",
        "+N# ## #### ####",
        "+N# # ## ## ## ##",
        "+N##########",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N##/#######",
    ),
    "email": (
        "W [at] W [dot] com",
        "W.W(at)W(dot)org",
        "W at W dot net",
        "W## @ W.com",
        "W[at]W.de",
        "W.## at W.W.com",
        "W.##@W#.W.com",
        "W (at) W.fr",
    ),
    "ip": (
        "2XXX:XXX:XXXX:XX:XXXX:XXXX:XXX:XXXX",
        "2XXX:XXX::XXXX:XX",
        "fe80::XXXX:XXXX:XXXX",
        "1##.N#.1##.N#",
    ),
    "card": (
        "4###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
        "37#############",
        "4############",
    ),
    "ssn": ("1##-N#-N###", "4##-N#-N###", "5## N# N###"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00 LLLL #### #### #### ##",
        "FR00#######################",
        "NL00LLLL##########",
    ),
}
_HARD_NEGATIVE_FORMATS = (
    # Dates, times and versions.
    "20##-0N-1#",
    "1#.0N.19##",
    "1#/0N/20##",
    "20##-0N-1# 1#:3#:4#",
    "1#:3#:4#",
    "19##-20##",
    "N.##.####",
    "N.#.#.#.###",
    "1#.#.N####.N###",
    # ISBNs, amounts, measurements, serial numbers and tables.
    "978-#-###-#####-#",
    "978##########",
    "N ### ###",
    "N#.###.###",
    "N ### ### ###",
    "N.#######",
    "N#.###### N#.######",
    "N######",
    "N########",
    "1#########",
    "1############",
    "N###############",
    "N####-####",
    "## ## ## ## ## ## ##",
    "### ### ### ### ###",
    "# # # # # # # #",
    "#### #### ####",
    "LL-####-#####",
    "LL##LLLL#########",
    # Hashes, identifiers, and prose or code that resembles an address.
    "XXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXX",
    '"#######XXXXXXXXXXXXX########"',
    "W=#########XXXXXXXXX",
    "W=XXXXXXa#########",
    "XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX",
    "W at W.W",
    "W at N.##",
    "W@N.#.#",
    "XX:XX:XX",
    "abc::def",
)
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "N": "23456789",
    "X": "0123456789abcdef",
    "L": string.ascii_uppercase,
}

_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6000, num_context_docs: int = 200
) -> DataFrame:
    """Generate about ``count`` short texts, labelled with the ``spans`` of their synthetic PII.

    Context words are sampled from the ``num_context_docs`` documents with the lowest text hashes, so the
    examples do not depend on the order or partitioning of the corpus.
    """
    hashed = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "seed", F.xxhash64("text")
    )
    seeds = [
        seed
        for (seed,) in hashed.select("seed")
        .orderBy("seed")
        .limit(num_context_docs)
        .distinct()
        .collect()
    ]
    examples_per_doc = -(-count // max(len(seeds), 1))

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, text in zip(
                batch["seed"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
            ):
                # Exclude words with digits or an at sign: they may be real PII, which would go unlabelled.
                words = [
                    word
                    for word in text.decode(errors="replace").split()
                    if word.strip(".,").isalpha()
                ]
                rng = random.Random(seed)
                texts, spans = zip(
                    *(
                        _generate_example(rng, words or ["and"])
                        for _ in range(examples_per_doc)
                    )
                )
                yield pa.record_batch(
                    {"text": texts, "spans": pa.array(spans, _SPAN_TYPE)}
                )

    context_docs = hashed.where(F.col("seed").isin(seeds)).distinct()
    return context_docs.mapInArrow(
        generate_examples,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def _generate_example(
    rng: random.Random, words: list[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    """Generate a text with one or two adjacent values between context words, each optionally preceded by a cue word."""
    text = "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(6)))
    spans = []
    for _ in range(rng.choice((1, 1, 1, 2))):
        kind = rng.choice(KINDS) if rng.random() < 0.5 else None
        if rng.random() < 0.4:
            text += rng.choice(CUES.get(kind, NON_PII_CUES)) + rng.choice(
                (" ", ": ", " no. ")
            )
        value = _generate_value(rng, kind)
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
    return text + " ".join(rng.choices(words, k=rng.randrange(3))), spans


def _generate_value(rng: random.Random, kind: str | None) -> str:
    def fill_placeholder(char: str) -> str:
        if char == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(3, 9)))
        return rng.choice(_PLACEHOLDER_CHARS.get(char, char))

    template = rng.choice(_FORMATS.get(kind, _HARD_NEGATIVE_FORMATS))
    if kind == "iban":
        value = template[:4] + "".join(map(fill_placeholder, template[4:]))
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    value = "".join(map(fill_placeholder, template))
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder("".join(filter(str.isdigit, value[:-1])) + "0") % 10
        )
    return value
