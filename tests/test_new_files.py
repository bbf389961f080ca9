"""A session sees files that arrive after its first query, and parsers take no stray line ends."""

import shutil

import pytest

from biaslens.operators import effects as fx
from biaslens.plans import explore, models
from biaslens.plans.job import RatingsJob
from biaslens.sources.lines import parse_rating_lines


def test_four_effects_are_fitted(spark, sf_small):
    job = RatingsJob.for_folder(spark, sf_small)
    model = job.model("genre", [fx.MOVIE, fx.USER, fx.AGE, fx.GENRE_UNUSED], [3.5], [4.0])
    assert [t.effect.name for t in model.tables] == [e.name for e in (fx.MOVIE, fx.USER, fx.AGE, fx.GENRE_UNUSED)]


@pytest.mark.parametrize("field", range(3))
@pytest.mark.parametrize("end", ["\r", "\n"])
def test_line_ends_within_a_line_make_it_invalid(spark, field, end):
    # Lines made up for the test, with a stray line end after a number.
    parts = ["5", "7", "3.5", "1000000000"]
    parts[field] += end
    lines = spark.createDataFrame([(1, "::".join(parts)), (2, "5::7::3.5::1000000000")], "line_id long, line string")
    assert {r.line_id: r.valid for r in parse_rating_lines(lines).collect()} == {1: False, 2: True}


def test_title_patterns_match_titles(spark, sf_small):
    assert explore.title_match_ranking(spark, sf_small).where("n > 0").count() >= 3
    assert explore.title_regex_matches(spark, sf_small).count() > 0


def test_an_empty_ratings_table_has_a_null_score(spark, sf_small, tmp_path):
    shutil.copy(f"{sf_small}/movie_catalog.parquet", str(tmp_path))
    spark.read.parquet(f"{sf_small}/movie_ratings.parquet").limit(0).write.parquet(f"{tmp_path}/movie_ratings.parquet")
    assert models.model_mean(spark, str(tmp_path)).first()["rmse"] is None
