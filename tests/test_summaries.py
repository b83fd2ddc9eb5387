"""Interval summaries, prompt pieces and the chat client. Prompts, answers and keys are made up for the tests."""

import io
import json
import random
import re
import urllib.error
import urllib.request
import uuid
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from hustings.functions.times import DAY
from hustings.job import Settings
from hustings.operators.model_summaries import PermanentFailure, Summariser
from hustings.operators.pieces import renumber_chunks, split_into_chunks
from hustings.operators.summaries import rank_sentences
from hustings.plans import summaries, summaries_sql
from hustings.scale.joins import HOT_KEY_ROWS_SETTING
from hustings.session import configured
from hustings.sources import answer_store
from hustings.sources.chat import ChatModel
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    make_post,
    sql,
    collect_sorted_tuples,
    write_tables,
)

PROMPT_PREFIX = "Be brief. Paragraphs to summarise\n"
STATIC_TABLES = {
    name: awkward.TABLES[name] for name in ("tracked_keywords", "prompt_templates")
}


def make_recording_summariser(folder: Path, answer) -> Summariser:
    """A summariser that leaves one file per call, since it runs in other processes."""
    folder.mkdir(exist_ok=True)

    def record_and_answer(prompt):
        (folder / uuid.uuid4().hex).write_text(prompt)
        return answer(prompt)

    return Summariser(record_and_answer, attempts=2, first_pause=0, calls_at_once=2)


def calls(folder: Path) -> list[str]:
    return sorted(file.read_text() for file in folder.iterdir())


def test_an_offline_summary_is_up_to_three_of_the_intervals_own_sentences(
    spark, any_dir, caplog
):
    stored = summaries.summarize_intervals(spark, any_dir).toArrow()
    assert_same_rows(
        stored.drop_columns("summary"),
        sql(any_dir, summaries_sql.NUMBERED_INTERVAL_TEXTS),
    )
    for record in stored.to_pylist():
        chosen = record["summary"].split("\n")
        sentences = {
            piece.strip(" ")
            for piece in re.split(r"[\r\n]|(?<=[.!?]) ", record["text"])
        } - {""}
        assert 1 <= len(set(chosen)) == len(chosen) <= 3 and set(chosen) <= sentences
    assert "is rejected" in caplog.text


def best_sentences(text):
    def words(piece):
        return [word.lower() for word in re.findall(r"[^\W_]{4,}", piece)]

    weights = Counter(words(text))
    sentences = {piece.strip(" ") for piece in re.split(r"[\r\n]|(?<=[.!?]) ", text)}
    ranked = sorted(
        (-sum(map(weights.get, set(words(each)))), each)
        for each in sentences
        if words(each)
    )
    return "\n".join(sentence for _, sentence in ranked[:3])


def test_ranking_takes_copies_and_null_empty_or_wordless_lines(spark, either_scale):
    lines = {
        1: [
            "Harbour vote. Vote VOTE now!",
            "Harbour vote.",
            "Harbour vote.",
            None,
            "",
            " \r\n",
            "So be it",
        ],
        2: [None, ""],
        3: ["d. c. b. a. a."],
        None: ["Harbour vote. Budget vote.", "Harbour vote."],
    }
    rows = spark.createDataFrame(
        [(key, line) for key in lines for line in lines[key]], "key int, line string"
    )
    expected = [
        *[
            (1, 1, "Harbour vote.", 8),
            (1, 2, "Vote VOTE now!", 5),
            (1, 3, "So be it", 0),
        ],
        *[(3, 1, "a.", 0), (3, 2, "b.", 0), (3, 3, "c.", 0)],
        *[(None, 1, "Budget vote.", 0), (None, 2, "Harbour vote.", 0)],
    ]
    assert_same_rows(rank_sentences(rows, by=["key"]), expected)
    assert_same_rows(rank_sentences(rows.limit(0), by=["key"]), [])


@pytest.mark.parametrize("hot_key_rows", ["100", "1000000"], ids=["split", "whole"])
def test_a_busy_interval_is_ranked_by_the_words_of_all_its_lines(spark, hot_key_rows):
    draw = random.Random(0)
    vocabulary = [f"word{number}" for number in range(200)]
    sayings = [" ".join(draw.choices(vocabulary, k=6)) for _ in range(80)]
    lines = {
        at(minutes=2 * place): draw.choices(sayings, k=size)
        for place, size in enumerate([400, 60, 5])
    }
    expected = []
    for start, said in lines.items():
        weights = Counter(" ".join(said).split())
        ranked = sorted(
            (-sum(map(weights.get, set(each.split()))), each) for each in set(said)
        )
        expected += [
            (start, position, each, -score)
            for position, (score, each) in enumerate(ranked[:3], 1)
        ]
    rows = [(start, line) for start in lines for line in lines[start]]
    with configured(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        assert_same_rows(
            rank_sentences(
                spark.createDataFrame(rows, "window_start timestamp, line string")
            ),
            expected,
        )


def test_without_a_chat_model_a_summary_depends_on_all_the_text(spark, tmp_path):
    titles = [
        "Arden waves",
        *[f"Arden backs the harbour budget, part {part}" for part in "abc"],
    ]
    folder = write_tables(
        tmp_path,
        submissions=[make_post(*each) for each in enumerate(titles)],
        **STATIC_TABLES,
    )
    assert_same_rows(
        summaries.chat_model_summaries(spark, folder),
        [(at(), 4, "\n".join(titles[1:]), "extractive")],
    )


def test_a_daily_briefing_summarises_pieces_and_then_their_summaries(spark, any_dir):
    days = defaultdict(list)
    for window_start, _, n_posts, text in collect_sorted_tuples(
        sql(any_dir, summaries_sql.PROMPT_CHUNKS)
    ):
        days[window_start.date()].append((n_posts, text))
    expected = []
    for day, pieces in days.items():
        left, rounds = [best_sentences(text) for _, text in pieces], 1
        while len(left) > 1:
            left = [
                best_sentences("\n".join(left[start : start + 10]))
                for start in range(0, len(left), 10)
            ]
            rounds += 1
        expected.append(
            (day, sum(n_posts for n_posts, _ in pieces), len(pieces), rounds, *left)
        )
    assert_same_rows(summaries.daily_briefing(spark, any_dir), expected)


def test_a_callers_summariser_writes_every_stage_of_a_briefing_in_instalments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(answer_store, "PROMPTS_PER_COMMIT", 2)
    posts = [
        make_post(hour, f"Arden <{hour}>", created_at=at(hours=hour))
        for hour in range(1, 6)
    ]
    folder = write_tables(tmp_path / "input", submissions=posts, **STATIC_TABLES)
    adder = make_recording_summariser(
        tmp_path / "calls",
        lambda prompt: f"<{sum(map(int, re.findall('<([0-9]+)>', prompt)))}>",
    )
    briefing = summaries.daily_briefing(spark, folder, Settings(summariser=adder))
    assert_same_rows(briefing, [(at().date(), 5, 5, 2, "<15>")])
    assert len(calls(tmp_path / "calls")) == 6


def test_an_open_interval_waits_and_each_prompt_reaches_the_summariser_once(
    spark, tmp_path
):
    def run(feed_complete, *posts):
        folder = write_tables(tmp_path / "input", submissions=posts)
        summariser = make_recording_summariser(
            tmp_path / "calls", lambda prompt: str(prompt.count("Arden"))
        )
        settings = Settings(
            output=str(tmp_path / "output"),
            feed_complete=feed_complete,
            summariser=summariser,
        )
        return summaries.summarize_intervals(spark, folder, settings).select(
            "serial", "summary"
        )

    write_tables(tmp_path / "input", **STATIC_TABLES)
    assert_same_rows(
        run(
            False,
            make_post(1, "Arden a"),
            make_post(2, "Arden b", created_at=at(minutes=10)),
        ),
        [(1, "1")],
    )
    assert_same_rows(
        run(True, make_post(3, "Arden c", created_at=at(minutes=11))),
        [(1, "1"), (2, "2")],
    )
    assert_same_rows(run(True), [(1, "1"), (2, "2")])
    assert calls(tmp_path / "calls") == [
        f"{PROMPT_PREFIX}Arden a \n",
        f"{PROMPT_PREFIX}Arden b \nArden c \n",
    ]


def test_a_summariser_needs_a_template_with_the_marker(spark, tmp_path):
    templates = [{"template_id": 1, "template": "paragraphs to summarise"}]
    folder = write_tables(
        tmp_path,
        submissions=[],
        tracked_keywords=awkward.KEYWORDS,
        prompt_templates=templates,
    )
    with pytest.raises(ValueError, match="marker"):
        summaries.summarize_intervals(
            spark, folder, Settings(summariser=Summariser(str.upper))
        )


def test_a_long_interval_is_summarised_in_stages_that_read_every_post(spark, tmp_path):
    def add_up(prompt):
        assert len(prompt) < 12_100
        return f"<{sum(map(int, re.findall('<([0-9]+)>', prompt)))}>"

    posts = [
        make_post(number, f"Arden <{number}>", selftext="x" * 5_000)
        for number in range(40)
    ]
    folder = write_tables(
        tmp_path,
        submissions=[*posts, make_post(99, "Arden <5>", created_at=at(hours=1))],
        **STATIC_TABLES,
    )
    settings = Settings(summariser=Summariser(add_up, "adder", attempts=1))
    written = summaries.chat_model_summaries(spark, folder, settings)
    assert_same_rows(
        written,
        [(at(), 40, f"<{sum(range(40))}>", "adder"), (at(hours=1), 1, "<5>", "adder")],
    )


def test_a_second_run_asks_only_what_failed(spark, tmp_path, caplog):
    def unreliable(prompt):
        if "second" in prompt:
            raise TimeoutError
        return "early"

    def run(answer):
        settings = Settings(
            output=str(tmp_path / "output"),
            summariser=make_recording_summariser(tmp_path / "calls", answer),
        )
        return summaries.chat_model_summaries(spark, folder, settings).select("summary")

    posts = [
        make_post(1, "Arden first"),
        make_post(2, "Arden second", created_at=at(hours=1)),
    ]
    folder = write_tables(tmp_path / "input", submissions=posts, **STATIC_TABLES)
    assert_same_rows(run(unreliable), [("early",), (None,)])
    assert "1 prompts got no answer" in caplog.text
    assert_same_rows(run(lambda prompt: "late"), [("early",), ("late",)])
    assert (
        calls(tmp_path / "calls")
        == [f"{PROMPT_PREFIX}Arden first \n"] + [f"{PROMPT_PREFIX}Arden second \n"] * 3
    )


@pytest.mark.parametrize("pieces_per_block", [1, 3, 1_000])
def test_pieces_filled_block_by_block_equal_pieces_filled_in_one_pass(
    spark, either_scale, pieces_per_block
):
    lengths = random.Random(pieces_per_block).choices(
        [0, 1, 4, 9, 9, 19, 38, 39, 40, 130], k=900
    )
    lines = [
        (at(hours=place > 800), place, "🙂" * length)
        for place, length in enumerate(lengths)
    ]
    pieces = []
    for hour, _, line in lines:
        same_hour = bool(pieces) and pieces[-1][0] == hour
        if not same_hour or len(pieces[-1][3]) + len(line) + 1 > 40:
            pieces.append([hour, pieces[-1][1] + 1 if same_hour else 1, 0, ""])
        pieces[-1][2] += 1
        pieces[-1][3] += line + "\n"
    rows = spark.createDataFrame(
        lines, "window_start timestamp, place int, line string"
    )
    assert_same_rows(split_into_chunks(rows, ["place"], 40, pieces_per_block), pieces)


def test_a_days_pieces_are_numbered_through_copies_empty_lines_and_null_times(
    spark, either_scale
):
    lines = {
        at(hours=1): [(1, "one"), (1, "one"), (2, "two"), (3, ""), (4, "far too long")],
        at(hours=5): [(5, "five"), (6, "six")],
        at(hours=25): [(7, "seven")],
        None: [(8, "eight"), (9, "nine")],
    }
    rows = [(hour, *line) for hour in lines for line in lines[hour]]
    rows = spark.createDataFrame(rows, "window_start timestamp, place int, line string")
    texts = {
        at(): ["one\none\n", "two\n\n", "far too long\n", "five\n", "six\n"],
        at(days=1): ["seven\n"],
        None: ["eight\n", "nine\n"],
    }
    expected = [
        (day, place, text.count("\n"), text)
        for day in texts
        for place, text in enumerate(texts[day], 1)
    ]
    assert_same_rows(
        renumber_chunks(split_into_chunks(rows, ["place"], 8, 1), DAY), expected
    )
    assert_same_rows(
        renumber_chunks(split_into_chunks(rows.limit(0), ["place"], 8, 1), DAY), []
    )


def test_the_chat_client_retries_only_what_can_succeed(monkeypatch):
    statuses, requests = [429, 503, 200, 400], []

    def respond(request, timeout):
        requests.append(request)
        if (status := statuses.pop(0)) != 200:
            raise urllib.error.HTTPError(
                request.full_url, status, "refused", None, None
            )
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": "In short."}}]})
        )

    monkeypatch.setattr(urllib.request, "urlopen", respond)
    monkeypatch.setenv("CHAT_API_KEY", "made-up-key")
    summariser = Summariser(
        ChatModel("https://chat.example/completions", "small"), first_pause=0
    )
    assert summariser.ask("Sum up") == ("In short.", 3, None)
    summary, attempts, error = summariser.ask("Sum up")
    assert (summary, attempts) == (None, 1) and PermanentFailure.__name__ in error
    assert requests[0].get_header("Authorization") == "Bearer made-up-key"
    message = {"role": "user", "content": "Sum up"}
    assert json.loads(requests[0].data) == {
        "model": "small",
        "temperature": 0.7,
        "messages": [message],
    }
