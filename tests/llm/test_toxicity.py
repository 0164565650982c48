"""Test fuzzy lexicon matching and context-aware toxicity scoring. All abusive text is synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmart.llm.lexicon import Lexicon, LexiconMatcher, max_edit_distance
from reviewmart.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.builders import make_df
from tests.llm.corpora import by_id, documents, generate_text


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(deadline=None)
@given(st.frozensets(st.text("abé", min_size=1, max_size=11), max_size=8), st.randoms())
def test_matcher_finds_closest_term(terms, rng):
    matcher = LexiconMatcher(Lexicon(terms))
    for term in sorted(terms) * 4:
        word = "".join(rng.choice([char] * 9 + ["", "b", char + "a"]) for char in term)
        matches = [
            (d, candidate)
            for candidate in terms
            if (d := levenshtein(word, candidate)) <= max_edit_distance(candidate)
        ]
        assert matcher.match(word) == min(matches, default=None)


def test_matcher_handles_stems_leetspeak_and_allowlist():
    matcher = LexiconMatcher(
        Lexicon(frozenset({"loser"}), frozenset({"dumb"}), frozenset({"closer"}))
    )
    words = ["l0s3r", "looser", "closer", "dumbest", "dum", "lobster"]
    expected = [(0, "loser"), (1, "loser"), None, (0, "dumb"), None, None]
    assert list(map(matcher.match, words)) == expected


def test_quotation_scores_lower_than_abuse(spark):
    model = ToxicityModel(Lexicon(frozenset({"idiot", "moron"})))
    texts = {
        1: "You are an IDIOT, a m0r0n!",
        2: "You are an idiiot, a moorn, you big moronn!",
        3: 'The sign read "you are an idiot, a moron" and was removed.',
        4: "The word idiot comes from Greek.",
        5: 'He read "Emma". What an idiot, that "critic".',
        6: "Nothing to see, thank you",
        7: "idiot",
        8: None,
    }
    rows = by_id(model.score(documents(spark, texts).orderBy("doc_id").coalesce(1)))
    contexts = {
        doc_id: {hit.context for hit in row.hits}
        for doc_id, row in rows.items()
        if row.hits
    }
    assert contexts == {
        1: {"addressed"},
        2: {"addressed"},
        3: {"quoted"},
        4: {"reported"},
        5: {"plain"},
        7: {"plain"},
    }
    assert [hit[:3] for hit in rows[2].hits] == [(3, "idiot", 1), (8, "moron", 1)]
    assert min(rows[1].score, rows[2].score) > 0.9
    assert max(rows[3].score, rows[4].score) < 0.2
    assert rows[6].score == rows[8].score < 0.05


def test_long_text_scores_high_for_clustered_hits_and_low_for_sparse_hits(spark):
    sparse_text = " idiot ".join(generate_text(seed, 1500) for seed in range(20))
    clustered_text = f"{generate_text(1, 30_000)} You idiot, you idiot, you utter idiot, you complete idiot."
    docs_df = documents(spark, {1: sparse_text, 2: clustered_text})
    rows = by_id(ToxicityModel(Lexicon(frozenset({"idiot"}))).score(docs_df))
    assert rows[1].evidence > rows[2].evidence
    assert rows[1].score < 0.2 and rows[2].score > 0.7


def test_trained_model_detects_held_out_misspellings(spark):
    insults = ["grobnark", "zwibblefug", "snurgle"]

    def make_text(seed, terms):
        words = generate_text(seed, 120).split() + random.Random(seed).choices(
            terms, k=3
        )
        return " ".join(random.Random(seed).sample(words, len(words)))

    def select_terms(doc_id, toxic_terms):
        return toxic_terms if doc_id % 5 == 0 else ["snuggle"]

    texts = {n: make_text(n, select_terms(n, insults)) for n in range(200)}
    texts |= {
        n: make_text(n, select_terms(n, ["grobnarck", "zwiblefugg", "snurg1e"]))
        for n in range(200, 260)
    }
    label_rows = [
        *((n, int(n % 5 == 0)) for n in range(200)),
        (0, 0),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    labels_df = make_df(spark, "doc_id bigint, toxic bigint", label_rows)
    model = train_toxicity_model(documents(spark, texts), labels_df)
    assert set(insults) <= model.lexicon.terms and "snuggle" in model.lexicon.harmless
    scores = by_id(model.score(documents(spark, texts)))
    assert all((scores[n].score >= 0.7) == (n % 5 == 0) for n in range(200, 260))
