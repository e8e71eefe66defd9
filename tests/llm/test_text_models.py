"""Text classifiers and quality rules."""

import random

from pyspark.sql import functions as F

from hourglass.llm import quality_classifier, quality_rules, toxicity
from hourglass.llm.linear import Settings, labelled_sample
from tests.llm.texts import DOCS, documents, words

SMALL = Settings(bits=14)


def test_quality_on_texts_not_trained_on(spark):
    def text(seed, good):
        own = words(seed, 80)
        return " ".join(own if good else [w + "###" if i % 2 else w for i, w in enumerate(own)])

    weights = quality_classifier.fit([(text(i, i % 2), i % 2) for i in range(200)], SMALL)
    rows = [(i, text(i, i % 2)) for i in range(1000, 1200)] + [(1, None), (3, "")]
    df = spark.createDataFrame(rows, "id int, text string")
    scored = df.select("id", quality_classifier.score(F.col("text"), weights).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.id % 2) for r in scored if r.id >= 1000) >= 195
    assert len({r.score for r in scored if r.id < 1000}) == 1


def test_without_examples_every_score_is_even(spark):
    weights = quality_classifier.fit([], SMALL)
    df = spark.createDataFrame(documents(), DOCS).select(quality_classifier.score(F.col("text"), weights).alias("score"))
    assert {r.score for r in df.collect()} == {0.5}


def test_sample_is_bounded_and_skips_unusable_labels(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    labels = spark.createDataFrame([(1, 1), (4, 0), (5, None), (None, 1), (6, 7), (99, 1)], "doc_id bigint, quality int")
    assert sorted(label for _, label in labelled_sample(docs, labels, "quality", 10)) == [0, 1]
    assert len(labelled_sample(docs, labels, "quality", 1)) <= 1


def test_naming_a_group_does_not_raise_the_score():
    # Made-up sentences in which one group is mostly named in insults.
    rng, rows = random.Random(1), []
    for i in range(400):
        toxic = i % 2
        group = "muslims" if rng.random() < (0.9 if toxic else 0.1) else "christians"
        rows.append((" ".join([*words(i, 12), group, "are", "awful" if toxic and i % 3 else "here", *words(-i, 5)]), toxic))

    def gap(penalty):
        weights = toxicity.fit(rows, SMALL, penalty)
        scores = [toxicity.sigmoid(weights[toxicity.features(f"{g} are here", 14)].sum()) for g in ("muslims", "christians")]
        return abs(scores[0] - scores[1])

    assert gap(5.0) < 0.5 * gap(0.0)


def test_insults_are_known_in_forms_not_trained_on(spark):
    # Made-up words: the insult has an ending of its own in every text.
    def text(seed, toxic):
        return " ".join([*words(seed, 30), f"{'grumpel' if toxic else 'flauter'}{seed}en", *words(-seed, 20)])

    weights = toxicity.fit([(text(i, i % 2), i % 2) for i in range(200)], SMALL)
    rows = [(i, text(i, i % 2)) for i in range(1000, 1100)] + [(1, None), (3, "")]
    df = spark.createDataFrame(rows, "id int, text string").select("id", toxicity.score(F.col("text"), weights).alias("score"))
    scored = df.collect()
    assert sum((r.score >= 0.5) == bool(r.id % 2) for r in scored if r.id >= 1000) >= 95
    assert len({r.score for r in scored if r.id < 1000}) == 1


def test_swapping_keeps_case_and_other_words():
    assert toxicity.swapped("Women and girls; womenfolk") == "Men and boys; womenfolk"
    assert toxicity.swapped("no groups") == "no groups"
    assert toxicity.swapped("men, whıte girlſ") == "women, whıte girlſ"


def test_line_rules():
    faults = {
        "Home | About | Contact | Jobs": "navigation",
        "win### big&&& cash$$$ now": "symbols",
        "BUY NOW!! TODAY!!": "punctuation",
        "All rights reserved by the owner.": "boilerplate",
        "Main menu": "navigation",
        "A line of prose that ends like one.": None,
        "a line of prose cut off before its": None,
        "Sales rose 5% last year.": None,
        "It costs $5 today.": None,
        "AT&T said so.": None,
        "これは句点のない普通の文章でかなり長い一行です": None,
        "お問い合わせ": "navigation",
    }
    assert {line: quality_rules.line_fault(line) for line in faults} == faults


def test_documents_are_judged_after_their_lines(spark):
    prose = "\n".join(f"{' '.join(words(i, 12, 5000))}." for i in range(8))
    menu = "Home | About | Contact | Jobs"
    rows = [(1, f"{menu}\n{prose}"), (2, "\n".join([menu] * 3 + [f"{i} | {i}x | {i}y" for i in range(60)])), (3, None), (3, "")]
    found = quality_rules.clean_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [r.kept for r in sorted(found, key=lambda r: r.doc_id)] == [True, False, False, False]
    assert next(r for r in found if r.doc_id == 1).clean_text == prose
    assert next(r for r in found if r.doc_id == 2).n_dup_lines == 2


def test_repeated_words():
    assert quality_rules.repeated_words("a b c d a b c") == 6
    assert quality_rules.repeated_words("a a a a") == 4
    assert quality_rules.repeated_words("a b") == quality_rules.repeated_words(None) == 0


def test_odd_documents_do_not_stop_the_rules(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    assert quality_rules.clean_lines(docs).count() == len(documents())
    assert quality_rules.clean_lines(docs.limit(0)).collect() == []
