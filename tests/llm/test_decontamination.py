"""Made-up questions planted in made-up documents, verbatim and with other values, against what was planted."""

import random

import pytest

from shipyard.llm.decontamination import contaminated

PLAIN = [a + b for a in ["bra", "cle", "dro", "fli", "gru", "hul", "jin", "kas", "lom", "mip", "nav", "pro"] for b in ["sel", "ton", "ver", "zig", "mer", "lat", "dow"]]
NAMES = ["Tom", "Ada", "Mia", "Leo", "Zoe", "Max", "Eva", "Ben", "Ida", "Kim"]


def _question(rng, kind):
    """Prose with a few numbers and names, or mostly numbers, or mostly names."""
    share = {"prose": (0.1, 0.2), "numbers": (0.7, 0.75), "names": (0.0, 0.8)}[kind]
    words = []
    for _ in range(rng.randrange(16, 40)):
        x = rng.random()
        words.append(str(rng.randrange(1000)) if x < share[0] else rng.choice(NAMES) if x < share[1] else rng.choice(PLAIN))
    return words


def _doc(rng, inside=()):
    prose = lambda: [rng.choice(PLAIN) for _ in range(rng.randrange(20, 80))]
    return " ".join([*prose(), *inside, *prose()])


@pytest.fixture(scope="module")
def questions():
    rng = random.Random(8)
    return {i: _question(rng, kind) for i, kind in enumerate(["prose", "numbers", "names"] * 12)}


def _found(spark, docs, questions):
    items = spark.createDataFrame([(i, " ".join(q)) for i, q in questions.items()], "item_id long, text string")
    rows = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    return {(r.doc_id, r.item_id): r for r in rows}


def test_verbatim_copies_are_found_and_nothing_else(spark, questions):
    rng = random.Random(9)
    docs = [(i, _doc(rng, q)) for i, q in questions.items()] + [(1000 + i, _doc(rng)) for i in range(100)]
    docs += [(2000 + i, _doc(rng, _question(rng, kind))) for i, kind in enumerate(["prose", "numbers", "names"] * 20)]
    got = _found(spark, docs, questions)
    assert set(got) == {(i, i) for i in questions} and all(r.covered > 0.7 and not r.reparameterised for r in got.values())


def test_other_values_inserted_words_and_one_wrong_name(spark, questions):
    rng, docs = random.Random(10), []
    prose = {i: q for i, q in questions.items() if i % 3 == 0}
    for i, q in prose.items():
        order = NAMES[1:] + NAMES[:1]
        other = [str(int(w) + 7) if w.isdigit() else order[NAMES.index(w)] if w in NAMES else w for w in q]
        docs.append((i, _doc(rng, other)))
        docs.append((100 + i, _doc(rng, [x for w in other for x in (["Mary", "Ann"] if w == order[0] else [w])])))  # a longer name
        docs.append((200 + i, _doc(rng, q[: len(q) // 2] + ["indeed"] + q[len(q) // 2 :])))
        at = next((k for k in range(len(q) - 1, -1, -1) if q[k] in NAMES), 0)
        docs.append((300 + i, _doc(rng, q[:at] + ["Otto"] + q[at + 1 :])))
    got = _found(spark, docs, prose)
    assert {k for k in got if k[0] < 100} >= {(i, i) for i, q in prose.items() if any(w.isdigit() or w in NAMES for w in q)}
    missed = [k for k, _ in docs if (k, k % 100) not in got]
    assert len(missed) <= 2 and all(item == doc % 100 for doc, item in got)  # a short question may lose half its windows


def test_repeated_passages_and_sentences_that_begin_with_names(spark):
    passage = "the miller counts 12 sacks of grain before he walks home to his brother and his two dogs"
    questions = {1: (passage + " ").split() * 3, 2: "Janet sells 16 fresh eggs daily. Janet eats 3 of them for breakfast. How many remain on the table?".split()}
    docs = [(1, f"so it goes {passage} {passage} {passage} and on"), (2, "so it goes. " + " ".join(questions[2]).replace("Janet", "Maria").replace("16", "20")),
            (3, None), (4, ""), (None, passage), (5, "so it goes and on")]
    got = _found(spark, docs, questions)
    assert set(got) == {(1, 1), (2, 2)} and got[1, 1].covered == 1 and got[2, 2].reparameterised


def test_short_questions_of_numbers_and_names(spark):
    questions = {1: ["What", "is", "12", "+", "45?"], 2: ["Who", "met", "Ada", "Lovelace?"]}
    docs = [(1, "I asked: What is 12 + 45? Nobody knew."), (2, "then someone asked who met ada lovelace? yes"), (3, "what is it")]
    assert set(_found(spark, docs, questions)) == {(1, 1), (2, 2)}
