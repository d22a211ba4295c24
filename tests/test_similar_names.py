"""Fuzzy name matching returns exactly the same pairs as a brute-force pairwise comparison."""

import random

import pytest

from quarterbook.operators.names import generate_blocking_keys, find_similar_names
from quarterbook.plans.registry import similar_company_names
from tests import brute_force
from tests.helpers import assert_same_rows, read_table_rows


def add_typos(name: str, alphabet: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 3)):
        position = rng.randint(0, len(name))
        name = (
            name[:position]
            + rng.choice(["", *alphabet])
            + name[position + rng.randint(0, 1) :]
        )
    return name


def test_similar_company_names(spark, data_dir):
    names = [
        (row["legal_name"], row["state_code"])
        for row in read_table_rows(data_dir, "registry")
    ]
    assert_same_rows(
        similar_company_names(spark, data_dir), brute_force.similar_names(names)
    )


@pytest.mark.parametrize(
    "alphabet, longest, form",
    [
        ("ab", 14, "{}"),
        ("abcdeé\N{HOSPITAL} ", 30, "{}"),
        ("abcdefghijklmnopqrstuvwxyz", 2, "{}"),
        ("abc", 4, "{} assistência médica ltda"),
        ("abc", 5, "cooperativa de trabalho de {} ltda"),
    ],
    ids=[
        "few letters",
        "many letters",
        "short names",
        "common ending",
        "common opening",
    ],
)
def test_finds_all_similar_pairs_regardless_of_name_overlap(
    spark, alphabet, longest, form
):
    # Synthetic names and deliberately misspelled variants.
    rng = random.Random(longest)
    originals = [
        form.format("".join(rng.choices(alphabet, k=rng.randint(1, longest))))
        for _ in range(50)
    ]
    variants = [add_typos(name, alphabet, rng) for name in originals for _ in range(4)]
    names = [
        (name, rng.choice(["SP", "SP", "SP", "RJ"])) for name in originals + variants
    ]

    expected = brute_force.similar_names(names)
    assert len(expected) > 100
    assert_same_rows(
        find_similar_names(
            spark.createDataFrame(names, "legal_name string, state_code string")
        ),
        expected,
    )


def test_long_common_prefix_adds_no_blocking_keys(spark):
    # Synthetic 250-character names that differ only in the last ten characters.
    rng = random.Random(0)
    names = [
        "cooperativa " * 20 + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10))
        for _ in range(1000)
    ]
    names.append(names[0][:100] + names[0][101:-1])
    rows = [(name_id, name, "SP") for name_id, name in enumerate(names)]
    registry_df = spark.createDataFrame(
        rows, "id bigint, name string, state_code string"
    )
    assert generate_blocking_keys(registry_df).count() < 50 * len(names)
    pairs_df = find_similar_names(registry_df.withColumnRenamed("name", "legal_name"))
    assert_same_rows(pairs_df, [("SP", *sorted([names[0], names[-1]]), 2)])
