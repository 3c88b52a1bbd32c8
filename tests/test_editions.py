"""Edition grouping and title similarity, checked against brute-force implementations."""

import random
import string

import pytest

from shelfstat import schemas
from shelfstat.operators import similar_titles
from shelfstat.operators.editions import group_book_editions
from shelfstat.operators.similar_titles import closest_similar_title
from shelfstat.queries import audits
from shelfstat.scaling.joins import salted_join
from tests import brute_force
from tests.compare import assert_same_rows
from tests.odd_data import read_rows


def expected_edition_groups(records):
    edges = []
    for record in records:
        url, title, author = (
            (record.get(f) or "").strip() for f in ("url", "title", "author")
        )
        edges += [(record["seq"], url)] if url else []
        edges += (
            [(record["seq"], (title, author))]
            if title and author not in ("", "未知")
            else []
        )
    components = brute_force.find_components(
        [record["seq"] for record in records], edges
    )
    groups = [
        sorted(node for node in component if isinstance(node, int))
        for component in components
    ]
    return [(seq, group[0], len(group)) for group in groups for seq in group]


def expected_closest_titles(titles, threshold):
    bigrams_by_title = {}
    for title in set(titles):
        normalized = "".join(
            char for char in title.lower() if char.isalpha() or char.isdecimal()
        )
        if len(normalized) > 1:
            bigrams_by_title[title] = {
                normalized[i : i + 2] for i in range(len(normalized) - 1)
            }
    for title, bigrams in bigrams_by_title.items():
        neg_jaccard, closest = min(
            (-len(bigrams & other_bigrams) / len(bigrams | other_bigrams), other_title)
            for other_title, other_bigrams in bigrams_by_title.items()
            if other_title != title
        )
        if -neg_jaccard >= threshold:
            yield "甲", title, closest, -neg_jaccard


def test_edition_groups(spark, data_dir):
    expected = expected_edition_groups(read_rows(data_dir, "raw_books"))
    assert_same_rows(audits.group_book_editions(spark, data_dir), expected)


def test_edition_groups_with_long_chain_and_hot_url(spark, odd_dir, as_if_large):
    shuffled_seqs = random.Random(1).sample(range(300), 300)
    chain = [
        {
            "seq": seq,
            "url": f"u{step // 2}",
            "title": f"t{(step + 1) // 2}",
            "author": "丁",
        }
        for step, seq in enumerate(shuffled_seqs)
    ]
    records = chain + read_rows(odd_dir, "raw_books")
    groups = group_book_editions(spark.createDataFrame(records, schemas.RAW_BOOKS))
    assert_same_rows(groups, expected_edition_groups(records))


@pytest.mark.parametrize(
    ("threshold", "bucket_size"), [(0.5, 3), (0.3, 20), (0.7, 1000)]
)
def test_closest_titles_of_a_prolific_author(spark, threshold, bucket_size):
    rng = random.Random(bucket_size)
    short_titles = [
        "".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(400)
    ]
    series = [f"The Long River, volume {number}" for number in range(150)]
    text = "".join(rng.choices("山河星海夜雨长街𠀀Aa1", k=400))
    excerpts = [text[rng.randrange(60) :][: rng.randint(10, 120)] for _ in range(120)]
    titles = short_titles + series + excerpts + ["A-B", "a b", "ab!", "?", ""]
    books = spark.createDataFrame(
        [("甲", title) for title in titles], "author string, title string"
    )
    actual = closest_similar_title(books, threshold, bucket_size)
    assert_same_rows(actual, expected_closest_titles(titles, threshold))


def test_prunes_candidate_pairs_of_long_titles_without_missing_matches(
    spark, monkeypatch
):
    rng, pair_counts = random.Random(1), []

    def random_words(count):
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(count)
        )

    def salted_join_spy(*args):
        pairs = salted_join(*args)
        pair_counts.append(pairs.count())
        return pairs

    titles = [random_words(9) for _ in range(1000)] + [
        random_words(rng.randint(4, 30)) for _ in range(30)
    ]
    titles += [
        title[rng.randrange(30) :] + random_words(rng.randrange(9))
        for title in titles[-130:]
    ]
    books = spark.createDataFrame(
        [("甲", title) for title in titles], "author string, title string"
    )
    monkeypatch.setattr(similar_titles, "salted_join", salted_join_spy)
    assert_same_rows(
        closest_similar_title(books, bucket_size=4),
        expected_closest_titles(titles, 0.5),
    )
    assert sum(pair_counts) < 0.4 * len(titles) ** 2
