"""Test the full scoring rules against a token-by-token reference implementation, using synthetic text."""

from __future__ import annotations

import random
import unicodedata
from collections import defaultdict
from math import copysign, sqrt
from string import punctuation

from tapetalk.operators import full_scoring as rules
from tapetalk.operators.scoring import with_score
from tapetalk.plans import forum, forum_sql
from tapetalk.schemas import LEXICON
from tests.builders import frame
from tests.compare import assert_rows, collect_rows

CUSTOM_VALENCES = {
    "good": 1.9,
    "bad": -2.5,
    "no": -1.2,
    "kind": 2.4,
    "bomb": -2.2,
    "die": -2.9,
    "joy": 1.0,
}
VALENCES = rules.EMOTICONS | rules.EMOJI_WORDS | CUSTOM_VALENCES
DEGREE_MODIFIERS = dict.fromkeys(rules.INTENSIFIERS, 0.293) | dict.fromkeys(
    rules.DAMPENERS, -0.293
)
EMOJI = "🙂😂🚀"
PHRASES = [
    *"good GOOD good!! (bad) BAD? no nor or not isn't never so this very VERY barely least at but BUT".split(),
    *[
        "without doubt",
        "kind of",
        "the bomb",
        "to die for",
        "bad ass",
        ":)",
        ":(.",
        "??",
        "a.",
        "stock",
        *EMOJI,
    ],
]


def reference_valence(index: int, tokens: list[str]) -> float:
    def get_token(offset: int) -> str:
        return (
            tokens[index + offset].lower() if 0 <= index + offset < len(tokens) else ""
        )

    def get_phrase(first: int, last: int) -> str:
        return " ".join(map(get_token, range(first, last + 1)))

    def get_caps_boost(offset: int, valence: float) -> float:
        is_emphasized = tokens[index + offset].isupper() and not all(
            map(str.isupper, tokens)
        )
        return is_emphasized * (0.733 if valence > 0 else -0.733)

    if get_token(0) not in VALENCES or get_phrase(0, 1) == "kind of":
        return 0.0
    valence = VALENCES[get_token(0)]
    if "no" in (get_token(-1), get_token(-2)) or (
        get_token(-3) == "no" and get_token(-1) in ("or", "nor")
    ):
        valence *= -0.74
    elif get_token(0) == "no" and get_token(1) in VALENCES:
        valence = 0.0
    valence += get_caps_boost(0, valence)

    modifier_distances = [
        distance
        for distance in (1, 2, 3)
        if get_token(-distance) and get_token(-distance) not in VALENCES
    ]
    for distance in modifier_distances:
        modifier, tokens_between = get_token(-distance), [
            get_token(-step) for step in range(1, distance)
        ]
        if modifier in DEGREE_MODIFIERS:
            boost = (
                -DEGREE_MODIFIERS[modifier]
                if valence < 0
                else DEGREE_MODIFIERS[modifier]
            )
            valence += (boost + get_caps_boost(-distance, valence)) * (1, 0.95, 0.9)[
                distance - 1
            ]
        emphasis_flags = [token in ("so", "this") for token in tokens_between]
        if (modifier == "never" and any(emphasis_flags[-1:])) or (
            distance == 3 and emphasis_flags[0]
        ):
            valence *= 1.25
        elif (modifier in rules.NEGATIONS or "n't" in modifier) and not (
            modifier == "without" and "doubt" in tokens_between
        ):
            valence *= -0.74

    if 3 in modifier_distances:
        for span in ((-3, -2), (-3, -1), (-2, -1), (-2, 0), (-1, 0), (0, 1), (0, 2)):
            valence = rules.IDIOMS.get(get_phrase(*span), valence)
        valence -= 0.293 * any(
            get_phrase(first, first + 1) in rules.DAMPENING_PHRASES
            for first in (-3, -2)
        )
    return (
        valence * -0.74
        if get_token(-1) == "least" and get_token(-2) not in ("at", "very")
        else valence
    )


def reference_score(text: str) -> float:
    demojized_text = "".join(
        f" {unicodedata.name(char).lower()}" if char in EMOJI else char for char in text
    )
    tokens = [
        word.strip(punctuation) if len(word.strip(punctuation)) > 2 else word
        for word in demojized_text.split()
    ]
    valences = [reference_valence(index, tokens) for index in range(len(tokens))]
    but_index = next(
        (index for index, token in enumerate(tokens) if token.lower() == "but"), None
    )
    total = (
        sum(valences)
        if but_index is None
        else 0.5 * sum(valences[:but_index]) + 1.5 * sum(valences[but_index:])
    )
    if abs(total) <= 1e-9:
        return 0.0
    magnitude = (
        abs(total)
        + 0.292 * min(text.count("!"), 4)
        + (0, 0, 0.36, 0.54, 0.96)[min(text.count("?"), 4)]
    )
    return round(copysign(magnitude, total) / sqrt(magnitude * magnitude + 15), 4)


def test_scores_match_reference_implementation(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choices(PHRASES, k=rng.randrange(10))) for _ in range(3_000)]
    lexicon_df = frame(
        spark,
        LEXICON,
        [(token, "word", valence) for token, valence in CUSTOM_VALENCES.items()],
    )
    scored_df = rules.score_comments_fully(
        frame(spark, "text string, body string", list(zip(texts, texts))), lexicon_df
    )
    assert_rows(
        with_score(scored_df).select("text", "score"),
        [(text, reference_score(text)) for text in set(texts)],
    )


def test_daily_sentiment_is_mention_weighted_mean_of_scores(
    spark, duck, awkward_folder
):
    scores = dict(
        collect_rows(
            forum.comment_scores_full_rules(spark, awkward_folder),
            "comment_id",
            "score",
        )
    )
    scores_by_stock_day = defaultdict(list)
    for comment_id, stock, day, *_, mention_count in (
        duck(awkward_folder).sql(forum_sql.COMMENT_MENTIONS).fetchall()
    ):
        scores_by_stock_day[stock, day] += [scores[comment_id]] * mention_count

    daily_df = forum.daily_sentiment_full_rules(spark, awkward_folder).drop(
        "comment_count"
    )
    assert_rows(
        daily_df,
        [
            (*key, sum(values) / len(values), len(values))
            for key, values in scores_by_stock_day.items()
            if key[1]
        ],
    )
