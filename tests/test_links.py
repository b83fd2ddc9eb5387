"""Tests for link spread across communities. All URLs and posts are synthetic."""

from hustings.plans import links
from tests.support import assert_same_rows, at, make_post, write_tables

STORY = "https://news.example/story"
OTHER = "see http://other.example"
LONE = "https://lone.example"


def test_link_spread_handles_nulls_duplicates_and_updated_urls(
    spark, tmp_path, either_scale
):
    posts = [
        *[make_post(2, "copied", url=STORY, community="harbour", score=5)] * 2,
        make_post(1, "first on a tie", url=STORY, community=None, score=None),
        make_post(
            3,
            "same community",
            url=STORY,
            community="harbour",
            created_at=at(seconds=90.7),
        ),
        make_post(4, "unnamed community", url=STORY, community="", score=-2),
        make_post(5, "link removed", url=STORY),
        make_post(5, "link removed", url=None, received_at=at(hours=1)),
        *[
            make_post(post_id, None, url=OTHER, community=None, score=None)
            for post_id in (6, 7)
        ],
        *[
            make_post(8, "delivered twice", url=LONE, received_at=at(hours=hour))
            for hour in (0, 1)
        ],
        *[
            make_post(post_id, "no web address", url=url)
            for post_id, url in enumerate([None, "", "HTTP://A.example"] * 2, 9)
        ],
    ]
    spread_df = links.link_spread(spark, write_tables(tmp_path, submissions=posts))
    assert_same_rows(
        spread_df,
        [(STORY, 4, 2, 1, None, at(), 90, 4), (OTHER, 2, 0, 6, None, at(), 0, 0)],
    )
    assert dict(spread_df.dtypes)["communities"] == "bigint"
