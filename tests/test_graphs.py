"""Compare the iterative graph jobs with brute-force reference implementations."""

import random
import re
import statistics
from collections import Counter, defaultdict

import pytest

from hustings.plans import links, summaries
from hustings.plans.common_sql import DOMAIN, LATEST_POSTS, RELEVANT_POSTS
from hustings.scale.graphs import connected_components, find_roots
from hustings.scale.joins import HOT_KEY_ROWS_SETTING
from hustings.session import configured
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, records


@pytest.fixture
def graph_dir(spark, any_dir, awkward_dir):
    """Yield the sample data with default settings, or the edge-case data with high-degree nodes treated as hot keys."""
    with configured(spark, CLUSTER_LIKE_CONF if any_dir == awkward_dir else {}):
        yield any_dir


def reference_components(edges):
    component_by_node = {}
    for edge in edges:
        merged = set(edge).union(*[component_by_node.get(node, ()) for node in edge])
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_connected_components_handles_long_chains_and_hubs(spark, either_scale):
    ids = random.Random(3).sample(range(-500, 500), 700)
    chain = list(zip(ids[:399], ids[1:400]))
    hub = [(ids[400], leaf) for leaf in ids[401:650]]
    edges = (
        chain + hub + list(zip(ids[650::2], ids[651::2])) + hub[:9] + [(ids[0], ids[0])]
    )
    result_df = connected_components(
        spark.createDataFrame(edges, "node bigint, neighbour bigint")
    )
    assert_same_rows(
        result_df,
        [
            (node, min(component))
            for node, component in reference_components(edges).items()
        ],
    )


def test_find_roots_handles_valid_chains_missing_parents_and_cycles(spark):
    rooted = [(0, None)] + [(node, node - 1) for node in range(1, 70)]
    orphaned = [(node, node - 1) for node in range(101, 135)]
    cyclic = [(200, 204)] + [(node, node - 1) for node in range(201, 240)]
    expected = (
        [(node, "resolved", 0, node) for node, _ in rooted[1:]]
        + [(node, "missing", None, None) for node, _ in orphaned]
        + [(node, "cycle", None, None) for node, _ in cyclic]
    )
    nodes_df = spark.createDataFrame(
        rooted + orphaned + cyclic, "node bigint, parent bigint"
    )
    assert_same_rows(find_roots(nodes_df), expected)


def test_story_threads_match_reference(spark, graph_dir):
    posts = {post["post_id"]: post for post in records(graph_dir, LATEST_POSTS)}
    match_keys = ("url", "title")
    edges = [
        (post_id, (key, post[key]))
        for post_id, post in posts.items()
        for key in match_keys
        if post[key]
    ]
    edges += [
        (post_id, post["parent_id"])
        for post_id, post in posts.items()
        if post["parent_id"] in posts
    ]
    expected = []
    for post_ids in {
        frozenset(node for node in component if node in posts)
        for component in reference_components(edges).values()
    }:
        story_posts = [posts[post_id] for post_id in post_ids]
        timestamps = [post["created_at"] for post in story_posts]
        totals = [
            sum(post[metric] or 0 for post in story_posts)
            for metric in ("score", "num_comments")
        ]
        community_count = len({post["community"] for post in story_posts})
        expected.append(
            (
                min(post_ids),
                len(story_posts),
                community_count,
                min(timestamps),
                max(timestamps),
                *totals,
            )
        )
    assert_same_rows(
        links.story_threads(spark, graph_dir), [row for row in expected if row[1] > 1]
    )


def test_domain_authority_matches_reference(spark, graph_dir):
    edges_sql = f"(SELECT DISTINCT community, {DOMAIN} AS domain FROM {RELEVANT_POSTS} WHERE domain IS NOT NULL)"
    edges = records(graph_dir, edges_sql)
    scores = {"community": {edge["community"]: 1.0 for edge in edges}}
    for source, target in [("community", "domain"), ("domain", "community")] * 20:
        raw_scores = Counter()
        for edge in edges:
            raw_scores[edge[target]] += scores[source][edge[source]]
        scores[target] = {
            name: score / raw_scores.total() for name, score in raw_scores.items()
        }
    degrees = Counter(node for edge in edges for node in edge.items())
    expected = [
        (node_type, name, degree, scores[node_type][name])
        for (node_type, name), degree in degrees.items()
    ]
    assert_same_rows(links.domain_authority(spark, graph_dir), expected)


def test_central_headlines_match_reference(spark, graph_dir):
    titles_by_day = defaultdict(dict)
    for post in records(graph_dir, RELEVANT_POSTS):
        if words := {
            word.lower() for word in re.findall(r"[^\W_]{4,}", post["title"] or "")
        }:
            titles_by_day[post["created_at"].date()][post["title"]] = words
    expected = []
    for day, titles in titles_by_day.items():
        doc_freq = Counter(word for words in titles.values() for word in words)
        scores = dict.fromkeys(titles, 1 / len(titles))
        for _ in range(10):
            contributions = Counter()
            for title, words in titles.items():
                contributions.update(
                    {
                        word: scores[title] / len(words) / doc_freq[word]
                        for word in words
                    }
                )
            scores = {
                title: 0.15 / len(titles) + 0.85 * sum(map(contributions.get, words))
                for title, words in titles.items()
            }
        expected += [(day, title, score) for title, score in scores.items()]
    assert_same_rows(summaries.central_headlines(spark, graph_dir), expected)
    median_rows_per_day = statistics.median_low(
        sum(map(len, titles.values())) for titles in titles_by_day.values()
    )
    with configured(spark, {HOT_KEY_ROWS_SETTING: str(median_rows_per_day)}):
        assert_same_rows(summaries.central_headlines(spark, graph_dir), expected)
