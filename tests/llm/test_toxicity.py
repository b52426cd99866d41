"""Test the noisy-OR toxicity model on held-out documents. The insults are synthetic test data."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from screentally.llm import queries
from screentally.llm.sentences import Sentences
from screentally.llm.toxicity import (
    NON_TOXIC_LOGIT,
    ToxicityModel,
    drop_toxic,
    find_toxic_sentences,
    score_toxicity,
    train_toxicity_model,
)
from screentally.llm.training import TrainingLimits
from screentally.operators.frames import create_small_df
from tests.llm.corpus import (
    INSULTS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_toxic_text,
    make_prose,
)
from tests.support import collect_sorted


def make_labelled_texts(seed, count):
    """Return ``(text, toxic_sentence)`` pairs. Every fourth text has one toxic sentence; the rest pair with ``None``."""
    rng = random.Random(seed)
    return [
        (make_prose(rng), None) if i % 4 else make_toxic_text(rng) for i in range(count)
    ]


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (doc_id, text) for doc_id, (text, _) in enumerate(make_labelled_texts(1, 400))
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    edge_case_labels = [(None, 1), (1, None), (0, 1), (10**9, 1), (-1, 0), (-7, 0)]
    return train_toxicity_model(
        documents(spark, docs + EDGE_CASE_ROWS),
        make_labels_df(spark, labels + edge_case_labels),
        TrainingLimits(350, 10**6),
    )


def test_locates_held_out_toxic_sentences_using_only_document_labels(spark, model):
    texts = [
        (f"Über 🙂 alles.\n{text}", toxic_sentence)
        for text, toxic_sentence in make_labelled_texts(2, 200)
    ]
    sentences_df = find_toxic_sentences(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(texts)]),
        model,
    )
    expected = [
        (doc_id, text.index(toxic_sentence), toxic_sentence)
        for doc_id, (text, toxic_sentence) in enumerate(texts)
        if toxic_sentence
    ]
    assert (
        collect_sorted(sentences_df.select("doc_id", "start", "sentence")) == expected
    )


def test_learns_cooccurring_insult_but_not_benign_words_in_near_duplicates(spark):
    rng = random.Random(3)
    rare_words = [f"{i}rare" for i in range(100, 160)]
    texts = [
        (f"{text}\nSuch a dunce." if i % 16 == 0 else text, int(bool(toxic_sentence)))
        for i, (text, toxic_sentence) in enumerate(make_labelled_texts(3, 400))
    ]
    texts += [
        (f"{'. '.join(rare_words)}. You nitwit! {make_prose(rng, 1)}", 1)
        for _ in range(30)
    ]
    model = train_toxicity_model(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(texts)]),
        make_labels_df(
            spark, [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(texts)]
        ),
    )
    unseen_df = documents(spark, list(enumerate(["The dunce left.", *rare_words])))
    assert collect_sorted(drop_toxic(unseen_df, model).select("text")) == [
        (word,) for word in rare_words
    ]


def train_with_background_texts(spark, texts):
    texts = [
        *(
            (text, int(bool(toxic_sentence)))
            for text, toxic_sentence in make_labelled_texts(4, 400)
        ),
        *texts,
    ]
    return train_toxicity_model(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(texts)]),
        make_labels_df(
            spark, [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(texts)]
        ),
    )


def test_near_duplicates_of_long_toxic_text_do_not_displace_insult_features(spark):
    rng = random.Random(5)
    benign_words = [f"w{i}" for i in range(21_000)]
    long_text = ". ".join(
        " ".join(benign_words[start : start + 10])
        for start in range(0, len(benign_words), 10)
    )
    near_duplicates = [
        (f"{long_text}. You nitwit! {make_prose(rng, 1)}", 1) for _ in range(300)
    ]
    # Learning this insult requires all five occurrences, one of which is in a single near-duplicate of the long text.
    rare_insult_texts = [
        (f"{text} Such a dunce.", 1)
        for text in [long_text, *(make_prose(rng) for _ in range(4))]
    ]
    control_texts = [(f"{make_toxic_text(rng)[0]} Such a day.", 1) for _ in range(30)]
    control_texts += [(f"{make_prose(rng)} Such a day.", 0) for _ in range(30)]
    model = train_with_background_texts(
        spark, near_duplicates + rare_insult_texts + control_texts
    )
    unseen_df = documents(
        spark,
        list(
            enumerate(
                [long_text, *(f"The {insult} left." for insult in (*INSULTS, "dunce"))]
            )
        ),
    )
    assert collect_sorted(drop_toxic(unseen_df, model).select("doc_id")) == [(0,)]
    assert model.weights.keys().isdisjoint(benign_words)


def test_learns_insults_despite_many_more_predictive_terms(spark):
    rng = random.Random(6)
    benign_words = [f"w{i}" for i in range(21_000)]
    # Permutations of the same words do not count as near-duplicates.
    permuted_texts = [
        (f"{' '.join(rng.sample(benign_words, len(benign_words)))}. You nitwit!", 1)
        for _ in range(50)
    ]
    model = train_with_background_texts(spark, permuted_texts)
    unseen_df = documents(
        spark,
        list(
            enumerate([make_prose(rng), *(f"The {insult} left." for insult in INSULTS)])
        ),
    )
    assert collect_sorted(drop_toxic(unseen_df, model).select("doc_id")) == [(0,)]


def test_stem_is_counted_once_per_distinct_word_form_in_text():
    terms, text_ids, term_ids = Sentences(
        pa.array(["Fools, fools, foolish fooling!", "", "fooled"])
    ).text_terms()
    assert sorted(text_ids[term_ids == terms.index("fool*").as_py()].tolist()) == [
        0,
        0,
        0,
        2,
    ]
    assert not any(map(len, Sentences(pa.array(["", "?"])).text_terms()))


def test_sentence_scores_combine_by_noisy_or(spark):
    model = ToxicityModel(
        {"rude": -NON_TOXIC_LOGIT, "crud*": 2.0}, leak=math.log(0.1 / 0.9)
    )
    texts = [
        "Fine.",
        "Rude, rude.",
        "Rude. “RUDE”\nrude",
        "rude.rude",
        "Rude and crudely so.",
    ]
    scores = dict(
        score_toxicity(documents(spark, list(enumerate(texts))), model)
        .drop("sentences")
        .collect()
    )
    both_terms_prob = 1 / (1 + math.exp(-2))
    assert scores == pytest.approx(
        {0: 0.1, 1: 0.55, 2: 1 - 0.9 / 8, 3: 0.55, 4: 1 - 0.9 * (1 - both_terms_prob)},
        abs=1e-6,
    )


def test_long_text_causes_no_false_positives_or_negatives(spark, model):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, LONG_TEXT * 10), (2, f"{LONG_TEXT * 10} You nitwit")],
    )
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 < row.score <= 1 for row in scores
    )
    assert [row.doc_id for row in scores if row.score >= 0.5] == [2]
    non_toxic_df = drop_toxic(docs, model)
    assert (
        non_toxic_df.dtypes == docs.dtypes and non_toxic_df.count() == len(scores) - 1
    )


def test_query_is_accurate_and_does_not_leak_held_out_labels(
    spark, medium_data, tmp_path
):
    labels_df = queries.read_table(spark, medium_data, "labels")
    scores_df = queries.toxicity_scores(spark, medium_data).drop("sentences")
    labelled_df = scores_df.join(labels_df, "doc_id")
    assert (
        labelled_df.filter("held_out")
        .agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")))
        .first()[0]
        > 0.94
    )

    flipped_label = F.when(F.col("held_out"), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labelled_df.select("doc_id", flipped_label.alias("toxic")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.read_table(spark, medium_data).repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted(
        queries.toxicity_scores(spark, str(tmp_path)).drop("sentences")
    ) == collect_sorted(scores_df)


def test_model_trained_on_empty_input_flags_nothing(spark):
    empty_df = documents(spark, [])
    model = train_toxicity_model(empty_df, make_labels_df(spark, []))
    assert score_toxicity(empty_df, model).collect() == []
    assert drop_toxic(documents(spark, EDGE_CASE_ROWS), model).count() == len(
        EDGE_CASE_ROWS
    )
