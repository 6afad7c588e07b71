"""Test fuzzy name matching against a brute-force comparison of all pairs. The misspellings are synthetic."""

import random
from itertools import count, permutations, product

import pytest

from tests.builders import make_dataframe
from tillbook.operators.name_matching import find_closest_names

LETTERS = "ab é青\U0001f6d2"


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def add_typos(rng: random.Random, name: str) -> str:
    for _ in range(rng.randint(1, 3)):
        position = rng.randint(0, len(name))
        name = (
            name[:position]
            + rng.choice(("", rng.choice(LETTERS)))
            + name[position + rng.randrange(2) :]
        )
    return name


def get_name_matches(spark, query_names, known_names) -> dict:
    names = [(name, name in known_names) for name in {*query_names, *known_names}]
    matches = find_closest_names(
        make_dataframe(spark, names, "name string, listed boolean")
    ).collect()
    assert {row.name for row in matches} == set(query_names)
    return {
        row.name: (row.distance, row.match) for row in matches if row.match is not None
    }


@pytest.mark.parametrize(
    ("pattern", "longest"), [("{}", 16), ("Garden Chair Model {}", 5), ("aab{}baa", 7)]
)
def test_closest_name_matches_brute_force(spark, pattern, longest):
    rng = random.Random(longest)
    known_names = {
        pattern.format("".join(rng.choices(LETTERS, k=rng.randrange(longest))))
        for _ in range(120)
    }
    query_names = {
        add_typos(rng, name) for name in sorted(known_names) for _ in range(3)
    } - known_names
    closest = {
        name: min(
            (edit_distance(name, candidate), candidate) for candidate in known_names
        )
        for name in query_names
    }
    assert get_name_matches(spark, query_names, known_names) == {
        name: match for name, match in closest.items() if match[0] <= 2
    }


def test_all_short_word_pairs_match_correctly_in_isolation(spark):
    words = [
        "".join(letters) for size in range(6) for letters in product("ab", repeat=size)
    ]
    tags = (chr(0x4E00 + i) * 3 for i in count())
    pairs = [
        (f"{tag}{left}{tag}", f"{tag}{right}{tag}")
        for (left, right), tag in zip(permutations(words, 2), tags)
    ]
    expected = {
        left: (distance, right)
        for left, right in pairs
        if (distance := edit_distance(left, right)) <= 2
    }
    assert get_name_matches(spark, *map(set, zip(*pairs))) == expected


def test_long_names_are_compared_without_truncation(spark):
    name = "".join(random.Random(1).choices(LETTERS, k=2500))
    close_name = f"x{name[:-1]}y"
    distant_name = f"{name[:-3]}xyz"
    assert get_name_matches(spark, [close_name, distant_name], [name]) == {
        close_name: (2, name)
    }


def test_matching_scales_to_names_with_long_common_prefix(spark):
    known_names = {
        f"{'Solid oak, oiled by hand. ' * 8}No. {7 * i:06}" for i in range(5000)
    }
    assert get_name_matches(
        spark, {f"{name}!" for name in known_names}, known_names
    ) == {f"{name}!": (1, name) for name in known_names}
