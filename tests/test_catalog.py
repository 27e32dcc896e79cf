"""Catalog analyses against their SQL restatements."""

from __future__ import annotations

import pytest

from ledgerloom.plans import catalog as c
from tests.sqlcheck import assert_same, duck

CASES = [
    (c.catalog_trend_job, c.CATALOG_TREND_SQL),
    (c.count_by_type_job, c.COUNT_BY_TYPE_SQL),
    (c.most_common_rating_job, c.MOST_COMMON_RATING_SQL),
    (c.released_in_year_job, c.RELEASED_IN_YEAR_SQL),
    (c.top_countries_job, c.TOP_COUNTRIES_SQL),
    (c.longest_movie_job, c.LONGEST_MOVIE_SQL),
    (c.longest_movie_numeric_job, c.LONGEST_MOVIE_NUMERIC_SQL),
    (c.recently_added_job, c.RECENTLY_ADDED_SQL),
    (c.titles_by_director_job, c.TITLES_BY_DIRECTOR_SQL),
    (c.long_running_shows_job, c.LONG_RUNNING_SHOWS_SQL),
    (c.genre_counts_job, c.GENRE_COUNTS_SQL),
    (c.country_yearly_share_job, c.COUNTRY_YEARLY_SHARE_SQL),
    (c.country_yearly_share_member_job, c.COUNTRY_YEARLY_SHARE_MEMBER_SQL),
    (c.documentary_movies_job, c.DOCUMENTARY_MOVIES_SQL),
    (c.missing_director_job, c.MISSING_DIRECTOR_SQL),
    (c.actor_recent_titles_job, c.ACTOR_RECENT_TITLES_SQL),
    (c.top_actors_in_country_job, c.TOP_ACTORS_IN_COUNTRY_SQL),
    (c.actor_recent_movie_count_job, c.ACTOR_RECENT_MOVIE_COUNT_SQL),
    (c.top_movie_actors_in_country_job, c.TOP_MOVIE_ACTORS_IN_COUNTRY_SQL),
    (c.keyword_labels_job, c.KEYWORD_LABELS_SQL),
    (c.keyword_labels_whole_word_job, c.KEYWORD_LABELS_WHOLE_WORD_SQL),
    (c.catalog_title_profile_job, c.CATALOG_TITLE_PROFILE_SQL),
    (c.load_titles_job, c.LOAD_TITLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
