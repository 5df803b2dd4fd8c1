"""Toxicity scoring tests. All insults and their obfuscated variants are synthetic."""

import pytest
from pyspark.sql import functions as F

from gridcast.llm import queries
from gridcast.llm.corpus import in_fold, read_table
from gridcast.llm.folding import fold
from gridcast.llm.toxicity import Lexicon
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    TextGenerator,
    collect_by_doc_id,
    texts_frame,
)
from tests.support import create_df, collect_sorted_tuples


@pytest.mark.parametrize(
    "disguise",
    [
        "SNORTAPE",
        "5n0r74p3",
        "$nort@pe",
        "ѕnоrtаре",
        "ｓｎｏｒｔａｐｅ",
        "snört​ape",
        "snortape!!",
    ],
)
def test_fold_normalizes_obfuscated_words(disguise):
    assert fold(disguise) == "snortape"


def test_fold_treats_other_characters_as_separators():
    assert fold("  one,two\n\nthree$$$ (four)… 🌞 ") == "one two three four"


def test_scoring_applies_weights_allowlist_and_length_normalization(spark):
    weights = {"grub": 1.0, "snort*": 0.5, "snortape": 2.0, "bog off": 3.0}
    cases = {
        "You GRUB, you gru8 grub": 3.0,
        "grubby shrub": 0.0,
        "snorting unsnort": 0.5,
        "$n0rtape": 2.0,
        "bog,\n off": 3.0,
        "a grub screw": 0.0,
        "grub screw grub screwed grub-screw": 1.0,
        "bog": 0.0,
        "off": 0.0,
        "fine " * 30_000 + "grub": 1.0,
    }
    scored = collect_by_doc_id(
        Lexicon(weights, ("grub screw",)).score(texts_frame(spark, cases))
    )
    weight_sums = [
        row.density * (row.n_words + 50) for _, row in sorted(scored.items())
    ]
    assert weight_sums == pytest.approx(list(cases.values()))
    assert (scored[0].n_words, scored[0].n_matches) == (5, 3)
    assert scored[0].score > 0.5 > scored[9].score > scored[1].score


def test_lexicon_learned_from_labels_detects_obfuscated_terms(spark):
    generator = TextGenerator()
    insults = [
        "snortape",
        *(f"grubb{suffix}" for suffix in "ax ex ox ux ay oy".split()),
    ]

    def generate_text(is_toxic):
        return " ".join(
            [generator.prose(60), *generator.chance.choices(insults, k=3 * is_toxic)]
        )

    train_texts = [generate_text(n % 5 == 0) for n in range(300)]
    docs = texts_frame(spark, train_texts + [f"{train_texts[0]} bystander"] * 100)
    label_rows = [(n, None, int(n % 5 == 0 or n >= 300)) for n in range(400)]
    lexicon = Lexicon.learn(docs, create_df(spark, label_rows, SCHEMAS["labels"]))
    assert {term[:4] for term in lexicon.weights} == {"snor", "grub"}

    eval_texts = [
        f"{generator.prose(60)} 5N0RTAPE grubbnew Ѕnortape",
        generate_text(False),
        *EDGE_CASE_TEXTS,
    ]
    predictions = collect_sorted_tuples(
        lexicon.score(texts_frame(spark, eval_texts)), "doc_id", F.col("score") >= 0.5
    )
    assert [is_toxic for _, is_toxic in predictions] == [True] + [False] * (
        len(eval_texts) - 1
    )


@pytest.mark.parametrize("marks", [[], [(3, None, 1)], [(3, None, 0), (4, None, None)]])
def test_flags_nothing_when_a_label_class_is_missing(spark, marks):
    docs = texts_frame(spark, EDGE_CASE_TEXTS)
    lexicon = Lexicon.learn(docs, create_df(spark, marks, SCHEMAS["labels"]))
    assert lexicon.score(docs).filter("score < 0.5").count() == len(EDGE_CASE_TEXTS)


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    folder = sample_tables.replace("sf0.01", "sf0.1")
    labels = read_table(spark, folder, "labels")
    flipped = F.when(in_fold(5, 0), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    scored = queries.toxicity_scores(spark, str(tmp_path))
    held_out = scored.filter("held_out").join(labels, "doc_id")
    positive_rates = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9
    assert positive_rates[0] < 0.02
