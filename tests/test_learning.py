"""Tests for the ML models: prediction coverage, beating baselines given enough data, and no label leakage."""

from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit, transform, when

from certifeed.learning.employment import estimate_employment_rate, estimate_rates
from certifeed.learning.evaluation import is_in_training_split
from certifeed.learning.recommendations import recommend, recommend_fiches_to_partners
from certifeed.learning.text_labels import (
    predict_fiche_level,
    suggest_labels,
    suggest_occupation_codes,
)
from certifeed.learning.themes import skill_block_themes
from certifeed.registry.relations import occupation_codes
from certifeed.sources.tables import read_table
from tests.support.compare import assert_rows, collect_rows
from tests.support.folders import write_folder
from tests.support.plain_reading import group_by, open_folder, normalize_siret


def trains(fiche) -> bool:
    return fiche.numero_fiche[-1] not in "05"


def rome_codes(fiche) -> set[str]:
    return {entry["code"] for entry in fiche.codes_rome or [] if entry} - {None}


def split_pairs(data_dir) -> tuple[set, set]:
    pairs = {
        (normalize_siret(row.siret_partenaire), row.numero_fiche)
        for row in open_folder(data_dir).partenaires
    }
    training = {
        pair for pair in pairs if None not in pair and pair[0][7] != pair[1][-1]
    }
    return training, {pair for pair in pairs - training if None not in pair}


def test_non_training_fiches_get_a_level_seen_in_training(spark, data_dir):
    fiches = open_folder(data_dir).fiches
    training_levels = {
        fiche.nomenclature_europe_niveau for fiche in fiches if trains(fiche)
    } - {None}
    to_score = [
        fiche
        for fiche in fiches
        if not trains(fiche) or fiche.nomenclature_europe_niveau is None
    ]
    result = predict_fiche_level(spark, data_dir)
    assert_rows(
        result.drop("predicted_level"),
        [(fiche.numero_fiche, fiche.nomenclature_europe_niveau) for fiche in to_score],
    )
    assert {row[2] for row in collect_rows(result)} <= training_levels


def test_predictions_are_null_without_training_data(spark, tmp_path):
    held_out = {
        "numero_fiche": "RS5",
        "nomenclature_europe_niveau": "NIV3",
        "statistiques": [{"insertion_2ans": 50}],
    }
    folder = write_folder(tmp_path, fiches=[held_out])
    assert_rows(predict_fiche_level(spark, folder), [("RS5", "NIV3", None)])
    assert_rows(estimate_employment_rate(spark, folder), [("RS5", 1, 50, None)])


def test_level_predictions_beat_majority_class_baseline(spark, large_dir):
    counts = Counter(
        fiche.nomenclature_europe_niveau
        for fiche in open_folder(large_dir).fiches
        if trains(fiche)
    )
    majority_level = max(counts.keys() - {None}, key=counts.get)
    held_out = [
        row for row in collect_rows(predict_fiche_level(spark, large_dir)) if row[1]
    ]
    assert (
        mean(row[1] == row[2] for row in held_out)
        >= mean(row[1] == majority_level for row in held_out) + 0.25
    )


def test_non_training_fiches_get_three_distinct_occupation_codes(spark, data_dir):
    fiches = open_folder(data_dir).fiches
    training_codes = {
        code for fiche in fiches if trains(fiche) for code in rome_codes(fiche)
    }
    to_score = [fiche for fiche in fiches if not (trains(fiche) and rome_codes(fiche))]
    result = suggest_occupation_codes(spark, data_dir)
    ranks = range(1, min(3, len(training_codes)) + 1)
    assert_rows(
        result.drop("rome_code"),
        [
            (fiche.numero_fiche, rank, bool(rome_codes(fiche)))
            for fiche in to_score
            for rank in ranks
        ],
    )
    suggested = collect_rows(result.select("numero_fiche", "rome_code"))
    assert (
        len(set(suggested)) == len(suggested)
        and {row[1] for row in suggested} <= training_codes
    )


def test_occupation_suggestions_beat_most_frequent_codes_baseline(spark, large_dir):
    suggestions, evaluation = suggest_labels(
        read_table(spark, large_dir, "fiches"), occupation_codes(), 3
    )
    suggested = set(collect_rows(suggestions.select("numero_fiche", "label")))
    held_out = [
        fiche
        for fiche in open_folder(large_dir).fiches
        if rome_codes(fiche) and not trains(fiche)
    ]
    hit_rate = mean(
        any((fiche.numero_fiche, code) in suggested for code in rome_codes(fiche))
        for fiche in held_out
    )
    assert (evaluation.held_out, evaluation.model) == (
        len(held_out),
        pytest.approx(hit_rate),
    )
    assert hit_rate > max(0.9, 2 * evaluation.baseline)


def test_held_out_labels_do_not_change_suggestions(spark, sample_dir):
    fiches = read_table(spark, sample_dir, "fiches")
    altered = when(is_in_training_split(), occupation_codes()).otherwise(lit(["Z9999"]))
    expected, actual = (
        suggest_labels(fiches, labels, 3)[0].drop("labels")
        for labels in (occupation_codes(), altered)
    )
    assert_rows(actual, collect_rows(expected))


def test_non_training_entries_get_an_estimated_rate(spark, data_dir):
    expected = [
        (
            fiche.numero_fiche,
            position,
            entry["insertion_2ans"] if entry["insertion_2ans"] in range(101) else None,
        )
        for fiche in open_folder(data_dir).fiches
        for position, entry in enumerate(fiche.statistiques or [], start=1)
        if entry and not (trains(fiche) and entry["insertion_2ans"] in range(101))
    ]
    result = estimate_employment_rate(spark, data_dir)
    assert_rows(result.drop("estimated_rate"), expected)
    assert all(0 <= row[3] <= 100 for row in collect_rows(result))


def test_rate_estimates_beat_mean_baseline_without_label_leakage(spark, large_dir):
    fiches = read_table(spark, large_dir, "fiches")
    estimates, evaluation = estimate_rates(fiches)
    assert evaluation.model == pytest.approx(
        mean(
            abs(row[2] - row[3])
            for row in collect_rows(estimates)
            if row[2] is not None
        )
    )
    assert evaluation.model < 0.7 * evaluation.baseline

    altered = transform(
        "statistiques",
        lambda entry: entry.withField("insertion_2ans", lit(1).cast("bigint")),
    )
    retrained_estimates, _ = estimate_rates(
        fiches.withColumn(
            "statistiques",
            when(is_in_training_split(), col("statistiques")).otherwise(altered),
        )
    )
    assert {
        row[:2]: row[3] for row in collect_rows(retrained_estimates)
    } == pytest.approx({row[:2]: row[3] for row in collect_rows(estimates)}, abs=1e-6)


def test_each_establishment_gets_up_to_five_new_certifications(spark, data_dir):
    training, _ = split_pairs(data_dir)
    numbers = {pair[1] for pair in training}
    pairs_by_siret = group_by(training, lambda pair: pair[0])
    recs = group_by(
        collect_rows(recommend_fiches_to_partners(spark, data_dir)), lambda row: row[0]
    )
    assert recs.keys() <= pairs_by_siret.keys()
    for siret, pairs in pairs_by_siret.items():
        eligible = numbers - {pair[1] for pair in pairs}
        assert sorted(row[1] for row in recs[siret]) == list(
            range(1, min(5, len(eligible)) + 1)
        )
        assert len({row[2] for row in recs[siret]} & eligible) == len(recs[siret])


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    training, held_out = split_pairs(large_dir)
    popularity = Counter(pair[1] for pair in training)
    ranked = sorted(popularity, key=lambda number: (-popularity[number], number))
    baseline = set()
    for siret, pairs in group_by(training, lambda pair: pair[0]).items():
        baseline.update(
            [
                (siret, number)
                for number in ranked[: len(pairs) + 5]
                if (siret, number) not in training
            ][:5]
        )
    recs, evaluation = recommend(read_table(spark, large_dir, "partenaires"))
    hits = len(held_out & set(collect_rows(recs.drop("place"))))
    assert evaluation[1:] == (len(held_out), hits, len(held_out & baseline))
    assert hits > 3 * evaluation.baseline


def test_held_out_pairs_do_not_change_recommendations(spark, sample_dir):
    training = spark.createDataFrame(
        sorted(split_pairs(sample_dir)[0]),
        "siret_partenaire string, numero_fiche string",
    )
    assert_rows(
        recommend(training)[0],
        collect_rows(recommend_fiches_to_partners(spark, sample_dir)),
    )


def test_large_establishment_gets_recommendations_from_similar_establishments(spark):
    shared = [(siret, f"RS{number}1") for siret in range(3) for number in range(60)]
    rare = [(siret, "RS991") for siret in (1, 2)]
    popular = [(siret, "RNCP1") for siret in range(10, 30)]
    rows = [(f"{siret:014}", number) for siret, number in shared + rare + popular]
    recs, _ = recommend(
        spark.createDataFrame(rows, "siret_partenaire string, numero_fiche string"),
        count=2,
    )
    assert_rows(
        recs.where(col("siret") == "0" * 14).drop("siret"), [(1, "RS991"), (2, "RNCP1")]
    )


def test_rate_estimate_uses_occupation_codes_beyond_the_first(spark, tmp_path):
    fiches = [
        {
            "numero_fiche": f"RS{number}",
            "codes_rome": [{"code": "A1"}, {"code": f"B{number % 2}"}],
            "statistiques": [{"insertion_2ans": 20 + 60 * (number % 2)}],
        }
        for number in range(40)
    ]
    estimates = collect_rows(
        estimate_employment_rate(spark, write_folder(tmp_path, fiches=fiches))
    )
    assert len(estimates) == 8 and all(abs(row[2] - row[3]) < 2 for row in estimates)


def test_every_block_gets_a_theme_with_large_vocabulary(spark, tmp_path):
    blocks = [
        {"id": i, "bloc_competences_libelle": f"mot{i // 2}"} for i in range(40_001)
    ]
    result = skill_block_themes(spark, write_folder(tmp_path, bloc_competences=blocks))
    assert result.where("theme_id > 0 AND theme_words IS NOT NULL").count() == len(
        blocks
    )


def test_every_block_gets_exactly_one_theme(spark, data_dir):
    result = skill_block_themes(spark, data_dir)
    assert_rows(
        result.select("id"),
        [(block.id,) for block in open_folder(data_dir).bloc_competences],
    )
    assert all(
        (theme > 0) == bool(words)
        for theme, words in collect_rows(result.select("theme_id", "theme_words"))
    )


def test_themes_separate_unrelated_occupations(spark, tmp_path):
    topics = [
        ["pétrir", "pâte", "cuire", "levain"],
        ["serveur", "réseau", "déployer", "logiciel"],
    ]
    labels = [
        " les ".join(words[:skipped] + words[skipped + 1 :])
        for skipped in range(4)
        for words in topics
    ]
    blocks = [
        {"id": i, "bloc_competences_libelle": label}
        for i, label in enumerate([*labels, None])
    ]
    themes = sorted(
        collect_rows(
            skill_block_themes(
                spark, write_folder(tmp_path, bloc_competences=blocks), theme_count=2
            )
        )
    )
    assert [set(row[4].split(", ")) for row in themes[:-1]] == [
        set(words) for words in topics
    ] * 4
    assert themes[-1][3:] == (0, None)
