"""Error bounds of sketches and models, checked against exact computations in pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfstat import schemas
from shelfstat.models import category, effects, rating, segments
from shelfstat.operators import sketches
from shelfstat.queries import estimates
from shelfstat.sources.tables import load_table
from tests.compare import assert_same_rows, rows


def read_frame(data_dir, name):
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    author = pdf.author.str.strip()
    pdf["known_author"] = author.where(~author.isin(["", "未知"]))
    if "url" in pdf:
        pdf["book_key"] = [
            url or title or "" for url, title in pdf[["url", "title"]].values
        ]
    return pdf


def assert_effects_converged(actual, books):
    factor_levels = {
        "tag": books.tag.str.strip(),
        "publisher": books.publisher.str.strip(),
        "author": books.known_author,
    }
    fitted = {
        factor: actual[actual.factor == factor].set_index("member")
        for factor in factor_levels
    }
    book_effects = {
        f: level.map(fitted[f].effect).astype(float).fillna(0)
        for f, level in factor_levels.items()
    }
    residual = books.rating - books.rating.mean() - sum(book_effects.values())
    for factor, level in factor_levels.items():
        groups = (residual + book_effects[factor]).groupby(level.where(level != ""))
        assert fitted[factor].book_count.to_dict() == groups.size().to_dict()
        assert (
            (groups.sum() / (groups.size() + 10) - fitted[factor].effect).abs() < 0.0005
        ).all()


def standardize_features(books):
    log_price = np.log1p(books.price.where(books.price >= 0))
    features = pd.concat(
        [books.rating, np.log(books.rating_people), books.pub_year, log_price], axis=1
    )
    return (
        ((features - features.mean()) / features.std()).fillna(0).set_index(books.seq)
    )


def assert_quartiles_within_one_percent_in_rank(actual, books):
    assert (
        len({row[:3] for row in actual}) == len(actual) == 4 * (len(set(books.tag)) + 1)
    )
    for is_overall, tag, column, count, *quartiles in actual:
        values = (books if is_overall else books[books.tag.isin([tag])])[
            column
        ].dropna()
        assert count == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert estimate in set(values) if count else estimate is None
            assert (
                not count or (values < estimate).sum() <= (quantile + 0.01) * count + 1
            )
            assert (
                not count or (values <= estimate).sum() >= (quantile - 0.01) * count - 1
            )


def test_quartiles(spark, data_dir):
    actual = rows(estimates.approx_profile_quartiles(spark, data_dir))
    assert_quartiles_within_one_percent_in_rank(actual, read_frame(data_dir, "books"))


def test_quartiles_when_values_and_tags_exceed_memory_buffers(spark):
    value_exprs = [f"hash(id, '{name}') AS {name}" for name in schemas.NUMERIC_COLUMNS]
    books = spark.range(100_000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 200)) AS tag", *value_exprs
    )
    actual = rows(sketches.approx_profile_quartiles(books))
    assert_quartiles_within_one_percent_in_rank(actual, books.toPandas())


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    records = pd.concat(
        [read_frame(data_dir, name) for name in ("raw_books", "recrawl_books")]
    )
    actual = rows(estimates.approx_distinct_by_category(spark, data_dir))
    assert sorted(map(repr, (row[0] for row in actual))) == sorted(
        map(repr, {None, *records.tag})
    )
    for tag, count, distinct_books, distinct_authors in actual:
        group = records if tag is None else records[records.tag == tag]
        assert count == len(group)
        assert distinct_books == pytest.approx(
            group.book_key.nunique(), rel=0.05, abs=2
        )
        assert distinct_authors == pytest.approx(
            group.known_author.nunique(), rel=0.05, abs=2
        )


def assert_frequent_authors(actual, counts):
    total = counts.sum()
    assert set(counts[counts >= 0.002 * total].index) <= {
        author for author, _, _ in actual
    }
    for author, estimate, reported_total in actual:
        assert counts[author] >= 0.001 * total
        assert abs(estimate - counts[author]) <= 0.001 * total
        assert reported_total == total


def test_frequent_authors(spark, data_dir):
    counts = read_frame(data_dir, "books").known_author.value_counts()
    assert_frequent_authors(
        rows(estimates.approx_frequent_authors(spark, data_dir)), counts
    )


def test_frequent_authors_when_cardinality_exceeds_sketch_capacity(spark):
    author_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 = 0 THEN floor(sqrt(id % 9973)) ELSE id END"
    books = spark.range(0, 300_000, numPartitions=12).selectExpr(
        f"string({author_expr}) AS author"
    )
    actual = rows(sketches.approx_frequent_authors(books))
    assert len(actual) > 10
    assert_frequent_authors(actual, books.toPandas().author.value_counts())


def test_unseen_records_returns_only_new_books_with_high_recall(spark, data_dir):
    recrawl = read_frame(data_dir, "recrawl_books")
    new_records = recrawl[
        ~recrawl.book_key.isin(read_frame(data_dir, "raw_books").book_key)
    ]
    expected = set(
        new_records.groupby("book_key")
        .seq.agg(["min", "nunique"])
        .itertuples(name=None)
    )
    actual = rows(estimates.approx_unseen_records(spark, data_dir))
    assert set(actual) <= expected
    assert 0 <= len(expected) - len(actual) <= max(3, 0.01 * len(expected))


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    def make_records(start, end):
        return spark.range(start, end).selectExpr(
            "id AS seq", "string(id) AS url", "'' AS title"
        )

    bloom_filter = sketches.key_filter(make_records(0, 100_000))
    assert bloom_filter.count() * 64 <= 3 * 100_000 + 64
    new_books = sketches.filter_new_books(make_records(50_000, 200_000), bloom_filter)
    min_seq, count = new_books.agg(F.min("first_seq"), F.count("*")).first()
    assert min_seq >= 100_000
    assert count >= 99_950


def test_effects_converge(spark, data_dir):
    actual = estimates.adjusted_rating_effects(spark, data_dir).toPandas()
    assert_effects_converged(actual, read_frame(data_dir, "books"))


def test_effects_converge_with_large_table_plan(spark, sample_dir, as_if_large):
    actual = effects.adjusted_rating_effects(
        load_table(spark, sample_dir, "books")
    ).toPandas()
    assert_effects_converged(actual, read_frame(sample_dir, "books"))


def test_rating_model(spark, data_dir):
    books = read_frame(data_dir, "books")
    predictions = estimates.predict_rating(spark, data_dir).toPandas()
    assert sorted(predictions.seq) == sorted(books.seq)
    assert (predictions.held_out == (predictions.seq % 5 == 0)).all()
    assert predictions.predicted_rating.between(0, 10).all()
    if len(books) >= 5000:
        held_out = predictions[predictions.held_out]
        train_mean = predictions[~predictions.held_out].rating.mean()
        error = np.linalg.norm(held_out.rating - held_out.predicted_rating)
        assert error <= 0.8 * np.linalg.norm(held_out.rating - train_mean)


def test_held_out_ratings_do_not_leak_into_training(spark, odd_dir):
    books = load_table(spark, odd_dir, "books")
    altered = books.withColumn("rating", expr("if(seq % 5 = 0, 1D, rating)"))
    original_predictions, altered_predictions = (
        rating.predict_ratings(books, rating.fit_rating_model(df))
        for df in (books, altered)
    )
    assert_same_rows(original_predictions, rows(altered_predictions))


def test_category_model(spark, data_dir):
    books = read_frame(data_dir, "books")
    predictions = estimates.predict_category(spark, data_dir).toPandas()
    assert sorted(predictions.seq) == sorted(books.seq)
    assert ((predictions.subset == "untagged") == predictions.tag.isna()).all()
    assert (
        (predictions.subset == "held_out")
        == (predictions.tag.notna() & (predictions.seq % 5 == 0))
    ).all()
    assert set(predictions.predicted_tag) <= set(
        predictions[predictions.subset == "train"].tag
    )
    by_features = predictions.merge(books, on="seq").groupby(
        ["title", "author", "publisher"], dropna=False
    )
    assert (by_features.predicted_tag.nunique() == 1).all()
    if len(books) >= 5000:
        held_out = predictions[predictions.subset == "held_out"]
        assert (held_out.tag == held_out.predicted_tag).mean() >= 0.65


def test_held_out_tags_do_not_leak_into_training(spark, odd_dir):
    books = load_table(spark, odd_dir, "books")
    altered = books.withColumn("tag", expr("if(seq % 5 = 0, 'leaked', tag)"))
    original_predictions, altered_predictions = (
        category.predict_categories(books, category.fit_category_model(df))
        for df in (books, altered)
    )
    assert_same_rows(original_predictions, rows(altered_predictions))


def test_segments(spark, data_dir):
    points = standardize_features(read_frame(data_dir, "books"))
    actual = estimates.segment_books(spark, data_dir).toPandas().set_index("seq")
    assert sorted(actual.index) == sorted(points.index)
    if points.empty:
        return
    actual = actual.loc[points.index]
    assert set(actual.segment) == set(range(8))
    centroids = points.groupby(actual.segment).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[range(len(actual)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    assert (actual.distance**2).sum() <= 0.5 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize("distinct_points", [1, 3, 8])
def test_every_distinct_point_gets_a_segment_despite_many_duplicates(
    spark, distinct_points
):
    ratings = [0.0] * 2000 + [
        10 ** -float(power) for power in range(distinct_points - 1)
    ]
    books = spark.createDataFrame(
        [
            {"seq": seq, "rating": value, "rating_people": 10}
            for seq, value in enumerate(ratings)
        ],
        schemas.BOOKS,
    )
    result = segments.segment_books(books)
    assert sorted(row.segment for row in result.segments.collect()) == list(
        range(distinct_points)
    )
    assert result.members.agg(F.max("distance")).first()[0] < 1e-9


def test_fewer_books_than_segments(spark, odd_dir):
    actual = segments.segment_books(
        load_table(spark, odd_dir, "books").limit(3)
    ).members
    assert_same_rows(actual.drop("seq"), [(0, 0.0), (1, 0.0), (2, 0.0)])


def test_no_category_is_predicted_without_tagged_books(spark, odd_dir):
    books = load_table(spark, odd_dir, "books").where("tag IS NULL")
    predictions = category.predict_categories(books, category.fit_category_model(books))
    assert_same_rows(
        predictions.drop("seq"), [("untagged", None, None)] * books.count()
    )
