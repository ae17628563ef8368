"""Check that approximate queries stay within their error bounds."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from certifeed.operators.similarity import find_similar_sets
from certifeed.reports.export_quality import approx_heavy_partner_keys
from certifeed.reports.feed_quality import approx_record_size_quantiles
from certifeed.reports.organisations import (
    approx_partners_per_certifier,
    partner_siret_suggestions,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.plain_reading import (
    cells,
    group_by,
    normalize_name,
    open_folder,
    normalize_siret,
)


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    rows = open_folder(data_dir).csv_partenaires
    counts = Counter(
        (name, getattr(row, name))
        for row in rows
        for name in ("numero_fiche", "siret_partenaire", "nom_partenaire")
    )
    actual = {
        row[:2]: row[2]
        for row in collect_rows(approx_heavy_partner_keys(spark, data_dir))
    }
    assert actual.keys() >= {
        key
        for key, count in counts.items()
        if count >= 0.002 * len(rows) and key[1] is not None
    }
    assert all(
        key[1] is not None and estimate == counts[key] >= 0.001 * len(rows)
        for key, estimate in actual.items()
    )


def test_size_quantiles_are_within_rank_error(spark, data_dir):
    exports = group_by(
        open_folder(data_dir).feed_records,
        lambda row: (row.snapshot_date, row.registry),
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(approx_record_size_quantiles(spark, data_dir))
    }
    assert actual.keys() == exports.keys()
    for export_key, (count, total_size, max_size, *quantiles) in actual.items():
        sizes = sorted(len(row.xml.encode()) for row in exports[export_key])
        assert (count, total_size, max_size) == (len(sizes), sum(sizes), sizes[-1])
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            assert size in sizes
            assert bisect_left(sizes, size) <= (probability + 0.005) * count + 1
            assert bisect_right(sizes, size) >= (probability - 0.005) * count - 1


def test_distinct_partner_counts_are_within_relative_error(spark, data_dir):
    data = open_folder(data_dir)
    partners = group_by(data.partenaires, lambda row: row.numero_fiche)
    certifiers = group_by(
        data.certificateurs, lambda row: normalize_siret(row.siret_certificateur)
    )
    actual = collect_rows(approx_partners_per_certifier(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(certifiers.keys() - {None})
    for siret, fiche_count, estimate in actual:
        fiches = {row.numero_fiche for row in certifiers[siret]}
        expected = len(
            {
                normalize_siret(row.siret_partenaire)
                for fiche in fiches
                for row in partners[fiche]
            }
            - {None}
        )
        assert fiche_count == len(fiches)
        assert abs(estimate - expected) <= 0.05 * expected


def test_siret_suggestions_have_high_recall_and_no_false_positives(spark, data_dir):
    rows = [
        (
            row.id,
            normalize_siret(row.siret_partenaire),
            normalize_name(row.nom_partenaire) or "",
        )
        for row in open_folder(data_dir).partenaires
    ]
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for _, _, name in rows
    }
    without_siret, with_siret = (
        group_by(
            [row for row in rows if bool(row[1]) == has_siret and trigrams[row[2]]],
            lambda row: row[2],
        )
        for has_siret in (False, True)
    )
    expected = {}
    for name in without_siret:
        for candidate in with_siret:
            overlap = len(trigrams[name] & trigrams[candidate])
            if (
                similarity := overlap
                / (len(trigrams[name]) + len(trigrams[candidate]) - overlap)
            ) >= 0.8:
                for pair in {
                    (row[0], match[1])
                    for row in without_siret[name]
                    for match in with_siret[candidate]
                }:
                    expected[pair] = max(similarity, expected.get(pair, 0))
    actual = collect_rows(partner_siret_suggestions(spark, data_dir))
    assert len({row[:2] for row in actual}) == len(actual) >= 0.98 * len(expected)
    assert all(row[2] == pytest.approx(expected[row[:2]]) for row in actual)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(1)])
def test_find_similar_sets_returns_all_pairs_meeting_threshold(
    spark, as_if_large, threshold
):
    rng = random.Random(3)
    sets = [{0, *rng.sample(range(14), rng.randint(1, 12))} for _ in range(70)]
    sets += [sets[0], set(range(300)), set(range(40, 310))]
    members_df = spark.createDataFrame(
        [(set_id, member) for set_id, members in enumerate(sets) for member in members],
        "set_id int, member int",
    )
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 3
        and Fraction(len(left & right), len(left | right)) >= threshold
    ]
    assert_rows(find_similar_sets(members_df, threshold, min_size=3), expected)
